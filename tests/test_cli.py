"""The command-line runner finds jobs by name and writes their results."""

import pytest

from tests_support import sf
from shelfwise.__main__ import find_job, main


def test_find_job_by_name():
    assert find_job("prolific_publishers").__name__ == "prolific_publishers"
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_writes_a_result(spark, tmp_path):
    out = str(tmp_path / "out")
    main(["format_counts", sf("0.001"), "--out", out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() >= 1
