"""Test shuffle volume and materialized table counts when no table is small enough to broadcast."""

import random

import pytest

from shelfgraph.graph import two_way
from shelfgraph.graph.pagerank import RankSettings, filter_edges_by_vertices
from shelfgraph.jobs.inputs import read_graph_by_user, read_filtered_ratings
from shelfgraph.jobs.registry import discover_jobs
from shelfgraph.jobs.shared_sql import FILTERED_RATINGS
from shelfgraph.operators import near_copies
from shelfgraph.plans.scratch import materialize
from tests import made_up
from tests.comparing import (
    assert_same_rows,
    fetch_rows,
    collect_rows,
    get_reference_sql,
)
from tests.test_graph import (
    add_reverse_edges,
    power_iteration_pagerank,
    load_filtered_edges,
)
from tests.traffic import TrafficMetrics, counting, instrument_joins_and_tables

pytestmark = pytest.mark.together

USERS, BOOKS, RATINGS = 6_000, 300, 36_000


@pytest.fixture(scope="module", autouse=True)
def _watched():
    with pytest.MonkeyPatch.context() as patch:
        instrument_joins_and_tables(patch)
        yield


@pytest.fixture(scope="module")
def tables(new_folder):
    """Write synthetic ratings: one hot book, uniformly sampled books, a few rare books and some nulls."""
    rng = random.Random(1)
    ratings = [
        (
            rng.randrange(USERS),
            str(rng.randrange(BOOKS) if i % 10 else 0),
            rng.randrange(11),
        )
        for i in range(RATINGS)
    ]
    ratings += [(user, f"rare {user // 4}", 7) for user in range(40)]
    ratings += [
        (user, isbn, None) for user in range(6) for isbn in ("unrated", "1", None)
    ]
    return made_up.write_tables(new_folder(), ratings=[*ratings, (None, "rare 0", 3)])


@pytest.fixture(scope="module")
def traffic_of(shuffling_spark, tables):
    """Provide a function that runs a job, checks it against any reference SQL, and returns its metrics."""

    def run_job(job_name: str) -> TrafficMetrics:
        job = discover_jobs()[job_name]
        with counting() as metrics:
            rows = collect_rows(job(shuffling_spark, tables))
        if reference_sql := get_reference_sql(job):
            assert_same_rows(rows, fetch_rows(tables, reference_sql))
        return metrics

    return run_job


def test_community_labels_and_sizes_use_one_join(traffic_of):
    assert traffic_of("reading_communities").joined < 1.5 * USERS


def test_edge_filter_shuffles_only_potentially_dangling_edges(shuffling_spark):
    edge_exprs = "nullif(id % 201, 7) as src", "id % 203 as dst", "id as weight"
    edges_df = materialize(shuffling_spark.range(RATINGS).selectExpr(*edge_exprs))
    with counting() as metrics:
        valid_edges = collect_rows(
            filter_edges_by_vertices(edges_df, shuffling_spark.range(200)).select(
                *edges_df.columns
            )
        )
    assert_same_rows(
        valid_edges, collect_rows(edges_df.filter("src < 200 and dst < 200"))
    )
    assert metrics.joined < RATINGS / 10


def test_refresh_shuffles_stored_ratings_only_to_join_counts(traffic_of):
    assert traffic_of("refresh_filtered_ratings").joined < 1.5 * RATINGS


def test_hits_does_not_materialize_user_scores_every_iteration(traffic_of):
    assert traffic_of("hubs_and_authorities").tables_per_user == 1


def test_popularity_rank_joins_only_oversized_sets(shuffling_spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BOOKS_PER_TASK", 10)
    small_sets_df = shuffling_spark.range(2, 4002).selectExpr(
        "id div 2 as set_id", "2 as size", "id as isbn"
    )
    entries_df = materialize(
        small_sets_df.union(shuffling_spark.range(20).selectExpr("0", "20", "id"))
    )
    with counting() as metrics:
        ranked_rows = collect_rows(
            near_copies._with_popularity_rank(entries_df).select(
                "set_id", "isbn", "rest"
            )
        )
    oversized_set_rows = [
        (0, isbn, rank) for rank, isbn in enumerate([*range(2, 20), 0, 1], start=1)
    ]
    assert_same_rows(
        ranked_rows,
        oversized_set_rows
        + [(isbn // 2, isbn, isbn % 2 + 1) for isbn in range(2, 4002)],
    )
    assert metrics.joined == len(oversized_set_rows)


def test_rating_filter_shuffles_only_ratings_of_rare_books(shuffling_spark, tables):
    with counting() as metrics:
        filtered_rows = collect_rows(
            read_filtered_ratings(shuffling_spark, tables, 5).select(
                "user_id", "isbn", "rating"
            )
        )
    assert_same_rows(
        filtered_rows,
        fetch_rows(
            tables, f"WITH {FILTERED_RATINGS} SELECT user_id, isbn, rating FROM kept"
        ),
    )
    assert metrics.joined < RATINGS / 10


@pytest.mark.parametrize("iterations", [4, 5])
def test_pagerank_does_not_materialize_user_ranks_every_iteration(
    spark, odd_data, iterations
):
    with read_graph_by_user(spark, odd_data, 5) as graph, counting() as metrics:
        ranks_df = two_way.user_ranks(graph, RankSettings(iterations=iterations))
    expected = power_iteration_pagerank(
        add_reverse_edges(load_filtered_edges(odd_data)), 0.15, iterations
    )
    assert_same_rows(
        ranks_df,
        [
            (int(vertex_id), rank)
            for (kind, vertex_id), rank in expected.items()
            if kind == "user"
        ],
    )
    assert metrics.tables_per_user == 2 - iterations % 2


def test_connected_components_joins_only_edges_between_groups(traffic_of):
    assert traffic_of("rating_graph_components").joined < 0.8 * RATINGS


def test_k_core_shuffles_only_edges_of_pruned_vertices_per_iteration(traffic_of):
    assert traffic_of("dense_rating_core").joined < 3 * RATINGS


def test_influencer_recommendations_shuffle_only_neighbourhood_ratings(traffic_of):
    assert traffic_of("recommend_for_influencers").joined < 2 * RATINGS
