"""Tests for graph algorithms against dense NumPy and pure Python reference implementations."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from shelfgraph.graph import core
from shelfgraph.graph.components import connected_components
from shelfgraph.graph.pagerank import RankSettings, pagerank
from shelfgraph.graph.personalised import personalised_ranks
from shelfgraph.jobs import ranking, structure
from shelfgraph.jobs.inputs import read_graph
from shelfgraph.jobs.shared_sql import FILTERED_RATINGS
from shelfgraph.sources.keyed_table import KeyedTable
from tests import made_up
from tests.comparing import (
    assert_job_matches_sql,
    assert_same_rows,
    fetch_rows,
    create_df,
    collect_rows,
)
from tests.stopping import Stopped, inject_failure_once_per_table


def load_filtered_edges(data_dir: str) -> list[tuple]:
    rows = fetch_rows(
        data_dir, f"WITH {FILTERED_RATINGS} SELECT user_id, isbn FROM kept"
    )
    return [(("user", str(user)), ("book", isbn)) for user, isbn in rows]


def add_reverse_edges(edges: list[tuple]) -> list[tuple]:
    return edges + [(dst, src) for src, dst in edges]


def build_transition_matrix(edges: list[tuple]) -> tuple[list, np.ndarray]:
    """Return the sorted vertices and their column-normalised transition matrix."""
    vertex_index = {
        vertex: index
        for index, vertex in enumerate(sorted({end for edge in edges for end in edge}))
    }
    adjacency = np.zeros((len(vertex_index), len(vertex_index)))
    for src, dst in edges:
        adjacency[vertex_index[dst], vertex_index[src]] += 1
    return list(vertex_index), adjacency / np.maximum(adjacency.sum(axis=0), 1)


def power_iteration_pagerank(edges: list[tuple], reset: float, iterations: int) -> dict:
    vertices, matrix = build_transition_matrix(edges)
    ranks = np.ones(len(vertices))
    for _ in range(iterations):
        ranks = reset + (1 - reset) * matrix @ ranks
    return dict(zip(vertices, ranks / ranks.mean()))


def assert_matches_exact_undirected_pagerank(
    ranks_df, data_dir: str, reset: float = 0.15, tolerance: float = 1e-3
) -> None:
    vertices, matrix = build_transition_matrix(
        add_reverse_edges(load_filtered_edges(data_dir))
    )
    expected = np.linalg.solve(
        np.eye(len(vertices)) - (1 - reset) * matrix, np.full(len(vertices), reset)
    )
    actual = {
        (vertex_type, raw_id): rank
        for vertex_type, raw_id, rank in collect_rows(ranks_df)
    }
    assert actual == pytest.approx(dict(zip(vertices, expected)), rel=tolerance)


def components_of(edges: list[tuple]) -> set[frozenset]:
    component_by_vertex = {}
    for src, dst in edges:
        merged = component_by_vertex.get(src, {src}) | component_by_vertex.get(
            dst, {dst}
        )
        component_by_vertex |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_vertex.values()))


@pytest.mark.together
@pytest.mark.parametrize(
    ("tables", "reset", "tolerance"), [("small", 0.15, 1e-3), ("odd", 0.5, 1e-6)]
)
def test_undirected_pagerank_converges_within_tolerance(
    spark, data, tables, reset, tolerance
):
    ranks_df = ranking.pagerank_two_way(
        spark, data[tables], reset=reset, tolerance=tolerance
    )
    assert_matches_exact_undirected_pagerank(ranks_df, data[tables], reset, tolerance)


@pytest.mark.together
def test_k_core_handles_long_removal_cascade(spark, new_folder):
    # Each user in the chain rates five consecutive books, so peeling proceeds gradually from both ends.
    length = 20 * core.SIMPLE_PEELING_PASSES
    chain = [
        (user, f"chain {user + offset}", 5)
        for user in range(length)
        for offset in range(5)
    ]
    dense_block = [
        (1000 + user, f"block {book}", 5) for user in range(5) for book in range(5)
    ]
    data_dir = made_up.write_tables(
        new_folder(), ratings=[*chain, *dense_block, (1000, "chain 50", 5)]
    )
    assert assert_job_matches_sql(
        structure.dense_rating_core, spark, data_dir
    ).count() == len(dense_block)


@pytest.mark.together
def test_long_path_forms_single_component(spark):
    path = random.Random(1).sample(range(600), 600)
    edges = [*zip(path, path[1:]), (700, 701), (701, 700), (702, 703)]
    actual = collect_rows(
        connected_components(create_df(spark, edges, "src int, dst int"))
    )
    assert components_of(actual) == components_of(edges)
    assert len({component for _, component in actual}) == 3


@pytest.mark.together
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_components_are_labelled_by_min_user_id(spark, data, tables):
    expected = []
    for members in components_of(load_filtered_edges(data[tables])):
        type_counts = Counter(vertex_type for vertex_type, _ in members)
        component_id = min(
            int(raw_id) for vertex_type, raw_id in members if vertex_type == "user"
        )
        expected += [
            (*vertex, component_id, type_counts["user"], type_counts["book"])
            for vertex in members
        ]
    assert_same_rows(structure.rating_graph_components(spark, data[tables]), expected)


@pytest.mark.together
@pytest.mark.parametrize(("reset", "iterations"), [(0.15, 1), (0.4, 7)])
def test_pagerank_handles_cycles_self_loops_parallel_edges_and_dangling_vertices(
    spark, reset, iterations
):
    rng = random.Random(1)
    edges = [(rng.randrange(12), rng.randrange(2, 16)) for _ in range(80)]
    ranks_df = pagerank(
        create_df(spark, [*edges, (None, 3)], "src int, dst int"),
        RankSettings(reset, iterations),
    )
    assert_same_rows(
        ranks_df, list(power_iteration_pagerank(edges, reset, iterations).items())
    )


@pytest.mark.together
def test_pagerank_accepts_arbitrary_edge_table(spark, new_folder):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b")]
    edges_dir = f"{new_folder()}/edges"
    create_df(spark, edges, "src string, dst string").write.parquet(edges_dir)
    ranks_df = ranking.pagerank_edge_table(
        spark, "unused", edges_dir=edges_dir, iterations=2
    )
    assert_same_rows(ranks_df, list(power_iteration_pagerank(edges, 0.15, 2).items()))


@pytest.mark.together
def test_edge_weights_are_equivalent_to_parallel_edges(spark):
    rows = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "a", 0)]
    edges_df = create_df(spark, rows, "src string, dst string, n int")
    expected = power_iteration_pagerank(
        [("a", "b")] * 3 + [("a", "c"), ("b", "a")], 0.15, 3
    )
    assert_same_rows(
        pagerank(edges_df, RankSettings(iterations=3), weight="n"),
        list(expected.items()),
    )


@pytest.mark.together
@pytest.mark.parametrize(("reset", "iterations"), [(0.15, 1), (0.3, 2), (1.0, 9)])
def test_closed_form_directed_pagerank_matches_power_iteration(
    spark, odd_data, reset, iterations
):
    expected = power_iteration_pagerank(
        load_filtered_edges(odd_data), reset, iterations
    )
    ranks_df = ranking.pagerank_vertices(
        spark, odd_data, reset=reset, iterations=iterations
    )
    assert_same_rows(ranks_df, [(*vertex, rank) for vertex, rank in expected.items()])


@pytest.mark.together
def test_personalised_pagerank_with_many_sources_and_even_iteration_count(
    spark, odd_data
):
    vertices, matrix = build_transition_matrix(
        add_reverse_edges(load_filtered_edges(odd_data))
    )
    scores = restart = np.eye(len(vertices))
    for _ in range(4):
        scores = 0.3 * restart + 0.7 * matrix @ scores
    expected = [
        (int(vertices[src][1]), vertices[dst][1], scores[dst, src])
        for dst, src in zip(*scores.nonzero())
        if (vertices[src][0], vertices[dst][0]) == ("user", "book")
    ]
    with read_graph(spark, odd_data, 5) as graph:
        all_users_df = graph.links.select("user_id").distinct()
        assert_same_rows(
            personalised_ranks(graph, all_users_df, RankSettings(0.3, 4)), expected
        )


def test_personalised_pagerank_batches_sources_when_score_limit_is_exceeded(
    shuffling_spark, odd_data, monkeypatch
):
    with read_graph(shuffling_spark, odd_data, 5) as graph:
        sources_df = (
            graph.links.select("user_id").distinct().orderBy("user_id").limit(11)
        )
        unbatched_rows = personalised_ranks(
            graph, sources_df, RankSettings(iterations=3)
        ).collect()
        monkeypatch.setattr("shelfgraph.graph.personalised.SCORES_PER_PASS", 1)
        monkeypatch.setattr(graph, "send", Mock(wraps=graph.send))
        batched_df = personalised_ranks(graph, sources_df, RankSettings(iterations=3))
    assert_same_rows(batched_df, [tuple(row) for row in unbatched_rows])
    batch_sizes = [
        len(call.args[0].drop("user_id", "isbn", "convoy").columns)
        for call in graph.send.mock_calls
    ]
    assert batch_sizes == [5, 5, 5, 6, 6, 6]


@pytest.mark.parametrize("settings", [{"reset": 0}, {"reset": 1.5}, {"iterations": 0}])
def test_rejects_invalid_rank_settings(settings):
    with pytest.raises(ValueError):
        RankSettings(**settings)


def test_undirected_pagerank_resumes_without_repeating_iterations(
    spark, odd_data, tmp_path, monkeypatch, reported
):
    inject_failure_once_per_table(monkeypatch, version=3)
    with pytest.raises(Stopped):
        ranking.pagerank_two_way(spark, odd_data, output_dir=str(tmp_path))
    saved_versions = []
    original_replace = KeyedTable.replace
    monkeypatch.setattr(
        KeyedTable,
        "replace",
        lambda *args: (saved_versions.append(args[1]), original_replace(*args)),
    )
    assert_matches_exact_undirected_pagerank(
        ranking.pagerank_two_way(spark, odd_data, output_dir=str(tmp_path)), odd_data
    )
    assert (
        saved_versions == list(range(4, reported()["iterations"] + 1))
        and 0 < reported()["last_change"] < 0.01
    )
    retained_versions = sorted(
        int(path.name[:10]) for path in tmp_path.glob("two_way_ranks/*/*.snapshot.*")
    )
    assert retained_versions == [0, 1, 2, 3, *saved_versions[-2:]]


@pytest.mark.together
def test_undirected_pagerank_handles_reused_output_dir_with_new_ratings_or_settings(
    spark, new_folder
):
    output_dir = new_folder()
    for users, reset in (
        (range(12), 0.6),
        (range(17), 0.6),
        (range(4, 17), 0.6),
        (range(4, 17), 0.8),
    ):
        ratings = [
            (user, str(book), 5) for user in users for book in range(user % 3 + 1)
        ]
        data_dir = made_up.write_tables(new_folder(), ratings=ratings)
        ranks_df = ranking.pagerank_two_way(
            spark, data_dir, reset=reset, output_dir=output_dir
        )
        assert_matches_exact_undirected_pagerank(ranks_df, data_dir, reset)
