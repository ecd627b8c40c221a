"""The command line: job lookup and writing a result."""

from __future__ import annotations

import os

from tripwx.__main__ import find_job, main


def test_find_job():
    assert find_job("demand_by_borough").__name__ == "demand_by_borough"
    assert find_job("streaming_quality_counts") is not None
    assert find_job("no_such_job") is None
    assert find_job("raw_trips").__name__ == "raw_trips"


def test_main_writes_output(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "shape")
    assert main(["table_shape", sf001, "--output", target]) == 0
    assert spark.read.parquet(target).count() == 3
