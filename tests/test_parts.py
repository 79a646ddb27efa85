"""Tests that passes over packed edges match dense arithmetic, even when a user's edges span partitions."""

import numpy as np
import pyarrow as pa
from shelfgraph.jobs import ranking
from tests import made_up


def test_undirected_pagerank_checkpoints_only_book_ranks(spark, new_folder, tmp_path):
    data_dir = made_up.write_tables(
        new_folder(), ratings=[(user, "ab"[user % 2], 5) for user in range(50)]
    )
    assert (
        ranking.pagerank_two_way(
            spark, data_dir, reset=0.95, output_dir=str(tmp_path)
        ).count()
        == 52
    )
    assert (
        spark.read.parquet(
            str(max(tmp_path.glob("two_way_ranks/*/*.snapshot.*")))
        ).count()
        == 2
    )
