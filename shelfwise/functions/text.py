"""Text scrubbing and comparison expressions (all JVM-side, no UDFs)."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: the Unicode White_Space
# set plus the four information separators U+001C..U+001F, i.e. what
# Python's str.strip() removes, in code-point order.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Collation used wherever the catalogue compares text ignoring case and accents.
# Setting SHELFWISE_COLLATION=UTF8_BINARY in the environment makes grouping
# exact (and hash-based) instead.
CI_AI = os.environ.get("SHELFWISE_COLLATION", "UNICODE_CI_AI")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim,
    no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c) -> Column:
    """True when the text is null or only white space."""
    c = _col(c)
    return c.isNull() | (F.length(ustrip(c)) == 0)


def normalize_keyword(c) -> Column:
    """Keyword as users mean it: stripped and lower-cased, accents kept."""
    return F.lower(ustrip(c))


def ci(c) -> Column:
    """The text under the case- and accent-insensitive collation."""
    return F.collate(_col(c), CI_AI)


def ci_equals(c, literal: str) -> Column:
    return ci(c) == F.lit(literal)


def clean_title(c) -> Column:
    """Drop '#', quotes, then every '...', then strip."""
    return ustrip(F.replace(F.translate(_col(c), "#'\"", ""), F.lit("..."), F.lit("")))


def clean_subtitle(c) -> Column:
    """As a title, then drop parentheses and hyphens, then strip again."""
    return ustrip(F.translate(clean_title(c), "()-", ""))


def clean_description(c) -> Column:
    """Drop '#' and '"', then '...', then brackets; strip; then trim runs of
    "'", then '*', then '-' from both ends, in that order."""
    x = F.translate(_col(c), "#\"", "")
    x = F.replace(x, F.lit("..."), F.lit(""))
    x = ustrip(F.translate(x, "[]", ""))
    for ch in ("'", "*", "-"):
        x = F.btrim(x, F.lit(ch))
    return x


def clean_publisher(c) -> Column:
    """Drop double quotes only; surrounding white space is kept."""
    return F.translate(_col(c), "\"", "")


def leading_number(c) -> Column:
    """Number formed by the leading ASCII digits, 0 if there are none.

    '2014' gives 2014, '201?' gives 201, 'NA' and '' give 0.
    """
    digits = F.regexp_extract(_col(c), r"^([0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))


def is_four_digit_year(c) -> Column:
    return _col(c).rlike(r"^[0-9]{4}\z")
