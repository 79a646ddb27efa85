"""Tests that query plan helpers are correct and keep tasks balanced when one key has a third of the rows."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfgraph.jobs import filtering
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import (
    join_top_entries,
    number_rows,
    top_overall,
    top_per_group,
)
from shelfgraph.plans.scratch import (
    IterationCheckpoints,
    discard_intermediates,
    materialize,
    scratch_folder,
)
from shelfgraph.sources.sinks import output_folder, write_table
from tests.comparing import assert_same_rows, create_df, collect_rows

NUM_ROWS = 30_000


def generate_skewed_df(hot_key: int | None, spark):
    """Return a DataFrame in which every third row has the key ``hot_key``."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 5000)
    return spark.range(NUM_ROWS, numPartitions=64).select(key.alias("key"))


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def fixed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.together
@pytest.mark.parametrize(
    ("how", "hot"), [("inner", 2), ("left", None), ("left_semi", 2), ("left_anti", 1)]
)
def test_shuffle_lookup_join_spreads_hot_key_across_partitions(
    fixed_partitions, how, hot
):
    skewed_df = generate_skewed_df(hot, fixed_partitions)
    lookup_df = fixed_partitions.range(0, 5000, 2).selectExpr(
        "int(id) as key", "-id as value"
    )
    joined_rows = collect_rows(
        join_lookup(skewed_df, lookup_df, "key", how).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )
    partition_ids = [row[-1] for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < NUM_ROWS / 4


@pytest.mark.together
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_handles_small_input_with_large_lookup(spark, how):
    df = create_df(spark, [(3,), (3,), (-1,), (None,)], "key bigint")
    lookup_df = spark.range(2_000_000).selectExpr("id as key", "-id as value")
    assert_same_rows(
        join_lookup(df, lookup_df, "key", how),
        collect_rows(df.join(lookup_df.limit(9), "key", how)),
    )


@pytest.mark.together
def test_rows_are_numbered_across_partitions(fixed_partitions):
    df = fixed_partitions.range(3000).selectExpr("id % 3 as kind", "id")
    expected = sorted(collect_rows(df), key=lambda row: (-row[0], row[1]))
    numbered_df = number_rows(df, [F.desc("kind"), "id"], "number")
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(expected, start=1)],
    )


@pytest.mark.together
def test_top_overall_ranks_all_rows_when_limit_exceeds_row_count(fixed_partitions):
    expected = [(19 - index, index + 1) for index in range(20)]
    assert_same_rows(
        top_overall(fixed_partitions.range(20), [F.desc("id")], 50), expected
    )


@pytest.mark.together
def test_join_top_entries_limits_each_request_to_its_depth(spark):
    depths = [1, 2, 7, 1023, 1024, 2500, 9999]
    requests_df = create_df(
        spark, [(depth, depth) for depth in depths], "asked int, depth int"
    )
    joined_df = join_top_entries(requests_df, spark.range(1, 3001).toDF("position"))
    assert_same_rows(
        joined_df,
        [(depth, rank) for depth in depths for rank in range(1, min(depth, 3000) + 1)],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(9).selectExpr("id % 2 as odd", "id")
    plan = get_query_plan(top_per_group(df, ["odd"], ["id"], 3), capsys)
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_popular_books_prunes_user_id_column(spark, small_data, capsys):
    plan = get_query_plan(filtering.popular_books(spark, small_data), capsys)
    assert (
        "PushedFilters: [IsNotNull(isbn)], ReadSchema: struct<isbn:string,rating:int>"
        in plan
    )


def test_intermediates_use_checkpoint_dir_and_cleanup_preserves_outputs(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    output_df = write_table(session.range(1), output_folder(session, None))
    checkpoints = IterationCheckpoints(keep=2)
    df = materialize(session.range(1))
    for _ in range(4):
        df = checkpoints.save(df.selectExpr("id + 1 as id"))
    assert collect_rows(df) == [(4,)] and len(list(tmp_path.rglob("_SUCCESS"))) == 4
    discard_intermediates(session)
    assert (
        collect_rows(output_df) == [(0,)] and len(list(tmp_path.rglob("_SUCCESS"))) == 1
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_spark, "table")
