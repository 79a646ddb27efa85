"""Tests that rows are emitted only for band keys shared by multiple nodes."""

import numpy as np
import pyarrow as pa

from shelfgraph.llm.shared_buckets import partition_bucket_keys, find_shared_buckets
from tests.comparing import assert_same_rows


def test_keeps_only_keys_shared_within_or_across_partitions(spark):
    bucket_expr = "case when id in (1, 2) then -1 when id in (3, 999) then -2 when id in (4, 5, 500) then -3 end"
    buckets_df = spark.range(0, 1000, 1, 4).selectExpr(
        f"coalesce({bucket_expr}, id) as bucket", "id as node"
    )
    expected = [(-1, 1), (-1, 2), (-2, 3), (-2, 999), (-3, 4), (-3, 5), (-3, 500)]
    assert_same_rows(find_shared_buckets(buckets_df, iter, 1000), expected)


def test_skewed_bucket_is_packed_into_few_rows_across_all_partitions():
    skewed_batch = pa.record_batch(
        {"bucket": np.full(8_000, 7), "node": np.arange(8_000)}
    )
    (partitioned_batch,) = partition_bucket_keys([skewed_batch], 8)
    nodes = [
        np.frombuffer(packed, np.int64)
        for packed in partitioned_batch["node"].to_pylist()
    ]
    assert len(nodes) == 8 and max(map(len, nodes)) < 1_200
    assert sorted(np.concatenate(nodes)) == list(range(8_000))
