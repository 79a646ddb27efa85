"""Test that updates to stored tables are atomic and idempotent."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelfgraph.jobs import ranking, updating
from shelfgraph.operators.changes import RATING_FEED, MergedTable
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources import files, keyed_table, schemas
from shelfgraph.sources.keyed_table import KeyedTable
from shelfgraph.streaming.runner import consume
from tests.comparing import (
    assert_job_matches_sql,
    assert_same_rows,
    fetch_rows,
    create_df,
    collect_rows,
)
from tests.made_up import START
from tests.stopping import Stopped, stop

SCHEMA = "name string, amount int"


@pytest.mark.together
@pytest.mark.parametrize(
    "job",
    [
        updating.refresh_recommendations,
        updating.refresh_filtered_ratings,
        updating.merge_rating_events,
        updating.merge_book_changes,
    ],
)
def test_replaying_feed_writes_no_rows(spark, odd_data, new_folder, job):
    output_dir = new_folder()
    job(spark, odd_data, output_dir=output_dir)
    existing_change_dirs = set(Path(output_dir).rglob("0*.change.*/"))
    job(spark, odd_data, output_dir=output_dir)
    new_change_dirs = set(Path(output_dir).rglob("0*.change.*/")) - existing_change_dirs
    assert (
        new_change_dirs and spark.read.parquet(*map(str, new_change_dirs)).count() == 0
    )


@pytest.mark.together
@pytest.mark.parametrize("batches", [1, 6])
def test_merge_result_is_independent_of_batch_count(
    spark, odd_data, new_folder, batches
):
    output_dir = new_folder()
    assert_job_matches_sql(
        updating.merge_rating_events,
        spark,
        odd_data,
        batches=batches,
        output_dir=output_dir,
    )
    invalid_events_sql = """
        SELECT event_id FROM rating_events
        WHERE op NOT IN ('rate', 'remove') OR user_id IS NULL OR isbn IS NULL OR rated_at IS NULL"""
    quarantined_df = spark.read.parquet(f"{output_dir}/merged_ratings_unusable").select(
        "event_id"
    )
    assert_same_rows(quarantined_df, fetch_rows(odd_data, invalid_events_sql))


@pytest.mark.together
def test_out_of_order_rating_does_not_undo_delete(spark, new_folder):
    table = MergedTable(spark, new_folder(), RATING_FEED)
    table.load(
        create_df(spark, [(1, "a", 5), (1, "a", 6), (2, "a", 7)], schemas.RATINGS)
    )
    delete_event = (1, "a", None, 1, "remove", START + timedelta(hours=1))
    late_event = (1, "a", 9, 2, "rate", START)
    for version, event in enumerate([delete_event, late_event], start=1):
        table.merge(version, create_df(spark, [event], schemas.RATING_EVENTS))
    assert collect_rows(table.read()) == [(2, "a", 7, None)]


@pytest.mark.together
def test_backfill_rewrites_only_requested_and_incomplete_weeks(
    spark, odd_data, new_folder
):
    job = ranking.weekly_rank_history
    output_dir = new_folder()
    job(spark, odd_data, output_dir=output_dir)
    week_dirs = sorted(Path(output_dir, "rank_history").iterdir())
    files_before = [set(week.glob("*.parquet")) for week in week_dirs]
    (week_dirs[-1] / "_COMPLETE").unlink()
    assert_job_matches_sql(
        job, spark, odd_data, redo=[START.date()], output_dir=output_dir
    )
    rewritten = [
        week.name
        for week, old in zip(week_dirs, files_before)
        if set(week.glob("*.parquet")) != old
    ]
    assert rewritten == [f"week_start={START.date()}", week_dirs[-1].name]


def test_interrupted_write_leaves_previous_version_readable(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(0, create_df(spark, [("a", 1)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "touch", stop)
        table.upsert(1, create_df(spark, [("a", 2)], SCHEMA))
    assert (table.version, collect_rows(table.read())) == (0, [("a", 1)])
    table.upsert(1, create_df(spark, [("a", 3)], SCHEMA))
    assert collect_rows(table.read()) == [("a", 3)]


def test_compaction_creates_snapshot_and_keeps_previous_version_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(
        0, create_df(spark, [("a", 1), ("a", 1), ("b", 1), (None, 1)], SCHEMA)
    )
    table.add_up(1, create_df(spark, [("a", 5), ("c", 1)], SCHEMA))
    table.delete_and_insert(
        2, create_df(spark, [("b", 0)], SCHEMA), create_df(spark, [(None, 2)], SCHEMA)
    )
    assert_same_rows(table.read(as_of=1), [("a", 7), ("b", 1), ("c", 1), (None, 1)])
    table.upsert(3, create_df(spark, [("c", 4)], SCHEMA))
    assert list(tmp_path.glob("*2.snapshot.*"))
    assert_same_rows(table.read(), [("a", 7), ("c", 4), (None, 2)])
    assert_same_rows(table.read(as_of=2), [("a", 7), ("c", 1), (None, 2)])
    assert_same_rows(table.read(as_of=0), [("a", 1), ("a", 1), ("b", 1), (None, 1)])


def test_lookup_prunes_partitions_and_small_changes_do_not_rewrite_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BYTES_PER_CELL", 20_000)
    monkeypatch.setattr(keyed_table, "CHANGES_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), schemas.RATINGS, ["user_id", "isbn"])
    table.replace(
        0,
        spark.range(50_000).selectExpr(
            "id as user_id", "string(id % 100) as isbn", "1 as rating"
        ),
    )
    table.upsert(1, create_df(spark, [(7, "7", 2)], schemas.RATINGS))
    table.delete_and_insert(
        2,
        create_df(spark, [(107, "7")], schemas.RATINGS),
        create_df(spark, [(7, "8", 3)], schemas.RATINGS),
    )
    assert (
        list(tmp_path.glob("*2.merged.*"))
        and len(list(tmp_path.glob("*.snapshot.*/cell=*"))) == 16
    )

    def count_rows_and_partitions(key: tuple, key_schema: str) -> tuple[int, int]:
        matched_df = table.read(matching=create_df(spark, [key], key_schema))
        return matched_df.count(), len(
            {
                Path(file).parent
                for file in matched_df.inputFiles()
                if "snapshot" in file
            }
        )

    assert count_rows_and_partitions((7, "7"), "user_id int, isbn string") == (1, 1)
    assert count_rows_and_partitions((7,), "user_id bigint") == (2, 4)
    assert count_rows_and_partitions(("7",), "isbn string") == (499, 4)


def test_merged_ratings_match_sql_with_many_partitions(spark, odd_data, monkeypatch):
    monkeypatch.setattr(keyed_table, "BYTES_PER_CELL", 500)
    assert_job_matches_sql(updating.refresh_filtered_ratings, spark, odd_data)


def test_versions_and_intermediate_tables_stay_bounded_over_forty_batches(
    spark, tmp_path
):
    amounts_df = spark.range(40, numPartitions=40).selectExpr(
        "string(id % 3) as name", "1 as amount"
    )
    amounts_df.write.parquet(feed_dir := str(tmp_path / "feed"))
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"])
    scratch_files = []

    def upsert_batch(version: int, batch_df) -> None:
        table.upsert(version, materialized_df := materialize(batch_df))
        scratch_files.extend(materialized_df.inputFiles())
        assert len(list(tmp_path.glob("table/0*"))) <= keyed_table.CHANGES_PER_MERGE + 2

    consume(
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(feed_dir),
        upsert_batch,
        str(tmp_path),
    )
    assert (table.version, table.read().count()) == (40, 3)
    assert scratch_files and not any(
        files.exists(spark, file) for file in scratch_files
    )
