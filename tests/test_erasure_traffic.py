"""Tests that user erasure shuffles only potentially affected rows rather than entire tables."""

from shelfgraph.jobs import updating
from shelfgraph.operators.erasure import ErasableTables
from shelfgraph.sources.dataset import read_table
from tests import made_up
from tests.comparing import assert_same_rows, fetch_rows, get_reference_sql
from tests.traffic import counting, instrument_joins_and_tables

NUM_USERS = 2_500


def test_erasure_does_not_shuffle_unaffected_neighbour_lists(
    spark, shuffling_spark, new_folder, monkeypatch
):
    # Synthetic groups of 25 users, plus a book that drops below the minimum rating count without user 0.
    ratings = [(user, f"circle {user // 25}", 7) for user in range(NUM_USERS)]
    ratings += [(user, "rare", 7) for user in (0, 100, 200, 300, 400)]
    ratings += [(100, "circle 4", 7)]
    data_dir = made_up.write_tables(new_folder(), ratings=ratings, target_list=[(0,)])
    output_dir = new_folder()
    ErasableTables(spark, output_dir, 5, 20).open(
        read_table(spark, data_dir, "ratings")
    )
    tables = ErasableTables(shuffling_spark, output_dir, 5, 20)
    instrument_joins_and_tables(monkeypatch)
    with counting() as shuffle_metrics:
        result_df = tables.erase(read_table(shuffling_spark, data_dir, "target_list"))
    assert_same_rows(
        result_df, fetch_rows(data_dir, get_reference_sql(updating.erase_users))
    )
    assert spark.read.parquet(f"{output_dir}/neighbours").count() == 20 * (
        NUM_USERS - 1
    )
    assert shuffle_metrics.joined < 10 * NUM_USERS
