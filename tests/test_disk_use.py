"""Tests that long-running jobs free disk space as they run."""

import time
from pathlib import Path

from shelfgraph.plans.scratch import materialize


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    deadline = time.monotonic() + 30
    materialize(spark.range(1000).repartition(4))
    # Shuffle files are deleted asynchronously.
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= files_before
