"""Texts of common licenses and their notices, by SPDX identifier.

They are what a scan looks for, so they stand as their licenses word them.
Full texts lie in ``license_texts``.  Licenses that differ in a few words only
are all listed, so that the best match tells them apart.
"""

from pathlib import Path

NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}

_GNU = {
    "GPL": ("General", "program", ("1", "2", "3")),
    "LGPL": ("Lesser General", "library", ("2.1", "3")),
    "AGPL": ("Affero General", "program", ("3",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _add(name: str, *texts: str) -> None:
    known = NOTICES.setdefault(name, [])
    known.extend(text for text in texts if text not in known)


for _short, (_kind, _work, _versions) in _GNU.items():
    for _version in _versions:
        _add(f"{_short}-{_version if '.' in _version else _version + '.0'}",
             f"This work is licensed under the GNU {_kind} Public License, version {_version}.",
             *(f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
               f"{_kind} Public License as published by the Free Software Foundation, either version {_version} of the "
               "License, or (at your option) any later version." for work in dict.fromkeys((_work, "program"))))
_add("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "Library General Public License as published by the Free Software Foundation; either version 2 of the License, or "
     "(at your option) any later version.")
_add("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
     "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/")
for _version, _port in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
    for _short, _long in _CREATIVE_COMMONS.items():
        _add(f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}.",
             f"This work is licensed under a Creative Commons {_long} {_version} {_port} License.")
for _file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
    _add(_file.stem, _file.read_text(encoding="utf-8"))
