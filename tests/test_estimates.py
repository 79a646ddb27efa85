"""Tests that samples and approximate results stay within their error bounds."""

import math
import random
from collections import Counter

import pytest

from shelfgraph.jobs import filtering, profiling
from shelfgraph.jobs.filtering_sql import FILTER_RATINGS
from shelfgraph.jobs.serving_sql import USER_NEIGHBOUR_GRAPH
from shelfgraph.jobs.shared_sql import AUTHORS, FILTERED_RATINGS
from tests.comparing import assert_same_rows, fetch_rows, collect_rows

pytestmark = pytest.mark.together


def assert_exact_counts_and_near_optimal_neighbours(
    neighbours_df, data_dir: str
) -> float:
    """Validate ``neighbours_df`` and return its total common books as a fraction of the optimum."""
    neighbours_table = neighbours_df.toArrow()
    counts_sql = f"""
        WITH {FILTERED_RATINGS}
        SELECT common_books, count(theirs.isbn) FROM found
        JOIN kept ours USING (user_id)
        LEFT JOIN kept theirs ON theirs.user_id = similar_user_id AND theirs.isbn = ours.isbn
        WHERE found.user_id <> similar_user_id GROUP BY found.user_id, similar_user_id, common_books"""
    counts = fetch_rows(data_dir, counts_sql, found=neighbours_table)
    assert len(counts) == len(neighbours_table) and all(
        0 < actual == expected for actual, expected in counts
    )

    totals_sql = "SELECT user_id, count(*), sum(common_books) FROM {} GROUP BY user_id ORDER BY user_id"
    totals = fetch_rows(data_dir, totals_sql.format("found"), found=neighbours_table)
    optimal = fetch_rows(data_dir, totals_sql.format(f"({USER_NEIGHBOUR_GRAPH})"))
    ratio = sum(row[2] for row in totals) / sum(row[2] for row in optimal)
    assert [row[:2] for row in totals] == [row[:2] for row in optimal] and ratio >= 0.95
    assert sum(
        actual[2] >= 0.9 * exact[2] for actual, exact in zip(totals, optimal)
    ) >= 0.9 * len(optimal)
    return ratio


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_quantiles_are_within_rank_error_bounds(spark, data, tables):
    estimates = collect_rows(profiling.approx_activity_quantiles(spark, data[tables]))
    for vertex_type, key in (("user", "user_id"), ("book", "isbn")):
        counts_sql = f"SELECT count(*) FROM ratings WHERE {key} NOT NULL GROUP BY {key}"
        counts = [count for (count,) in fetch_rows(data[tables], counts_sql)]
        quantiles = dict(row[1:] for row in estimates if row[0] == vertex_type)
        assert sorted(quantiles) == [25, 50, 75, 90, 95, 99] and set(
            quantiles.values()
        ) <= set(counts)
        for percentile, estimate in quantiles.items():
            assert (
                sum(count < estimate for count in counts)
                <= (percentile + 0.1) / 100 * len(counts) + 1
            )
            assert (
                sum(count <= estimate for count in counts)
                >= (percentile - 0.1) / 100 * len(counts) - 1
            )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_author_readers_deduplicates_users_across_sources(spark, data, tables):
    exact_sql = f"""
        WITH {AUTHORS}
        SELECT author, count(DISTINCT user_id) FROM authors JOIN (
            SELECT user_id, isbn FROM ratings UNION SELECT user_id, isbn FROM rating_events WHERE op = 'rate'
        ) USING (isbn)
        WHERE user_id NOT NULL GROUP BY author"""
    estimates = dict(collect_rows(profiling.approx_author_readers(spark, data[tables])))
    assert estimates == pytest.approx(
        dict(fetch_rows(data[tables], exact_sql)), rel=0.03, abs=1
    )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_sample_contains_about_ten_percent_of_each_large_group(spark, data, tables):
    population = fetch_rows(data[tables], FILTER_RATINGS)
    sample = collect_rows(filtering.sample_filtered_ratings(spark, data[tables]))
    assert not Counter(sample) - Counter(population)
    for key_fn in (
        lambda row: "all",
        lambda row: row[0],
        lambda row: row[2],
        lambda row: row,
    ):
        sample_sizes = Counter(map(key_fn, sample))
        for group, group_size in Counter(map(key_fn, population)).items():
            assert group_size < 200 or abs(
                sample_sizes[group] - group_size / 10
            ) <= 1.5 * math.sqrt(group_size)


def test_sample_depends_on_seed_but_not_partitioning(spark, small_data):
    small_partition_spark = spark.newSession()
    small_partition_spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    sample = collect_rows(filtering.sample_filtered_ratings(spark, small_data, seed=7))
    assert_same_rows(
        filtering.sample_filtered_ratings(small_partition_spark, small_data, seed=7),
        sample,
    )
    assert Counter(
        collect_rows(filtering.sample_filtered_ratings(spark, small_data, seed=8))
    ) != Counter(sample)
