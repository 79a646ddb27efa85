"""Small cases with hand-computed results, for jobs otherwise checked only against their reference SQL."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfgraph.jobs import cleaning, ranking, recommending, streams, updating
from shelfgraph.operators import erasure
from tests import made_up
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.made_up import START
from tests.stopping import Stopped

# With min_ratings=2, erasing user 1 drops book "pair", and user 4 loses their only neighbour.
_ERASURE_RATINGS = [
    (1, "all", 5),
    (2, "all", 5),
    (3, "all", 5),
    (1, "pair", 5),
    (4, "pair", 5),
    (5, "apart", 5),
    (6, "apart", 5),
]
_EXPECTED_AFTER_ERASURE = [(2, 3, 1, 1), (3, 2, 1, 1), (5, 6, 1, 1), (6, 5, 1, 1)]


@pytest.mark.together
def test_isbns_are_normalized(spark, new_folder):
    expected_isbns = {
        "0-306-40615-2": "0306406152",
        "9780306406157": "0306406152",
        "034545104x": "034545104X",
        "n/a": None,
    }
    data_dir = made_up.write_tables(
        new_folder(), ratings=[(1, isbn, 5) for isbn in [*expected_isbns, "0306406153"]]
    )
    actual_isbns = {
        row[0]: row[1] for row in collect_rows(cleaning.repair_isbns(spark, data_dir))
    }
    assert actual_isbns == expected_isbns | {"0306406153": None}


@pytest.mark.together
def test_edition_grouping_normalizes_case_whitespace_and_unicode(spark, new_folder):
    books = [
        ("1", "Café  Noir", "A. Roe"),
        ("2", " CAFÉ NOIR", "a. roe"),
        ("3", "Café Noir", "B. Roe"),
    ]
    data_dir = made_up.write_tables(
        new_folder(), books=[*books, ("4", "", "A. Roe"), ("5", "", "A. Roe")]
    )
    groups_df = cleaning.edition_groups(spark, data_dir).select("isbn", "work_isbn")
    assert_same_rows(
        groups_df, [("1", "1"), ("2", "1"), ("3", "3"), ("4", "4"), ("5", "5")]
    )


@pytest.mark.together
def test_session_splits_only_when_gap_exceeds_thirty_minutes(spark, new_folder):
    times = [START + timedelta(seconds=seconds) for seconds in (0, 1800, 3601)]
    events = [
        (event_id, 1, "a", 5, "rate", time, time) for event_id, time in enumerate(times)
    ]
    sessions_df = streams.stream_rating_sessions(
        spark, made_up.write_tables(new_folder(), rating_events=events)
    )
    assert_same_rows(
        sessions_df.select("first_at", "last_at"),
        [(times[0], times[1]), (times[2], times[2])],
    )


@pytest.mark.together
def test_weekly_ranks_use_ratings_as_of_week_end(spark, new_folder):
    next_week = START + timedelta(days=7)
    events = [
        (1, 6, "b", 5, "rate", START, next_week - timedelta(seconds=1)),
        (2, 1, "a", None, "remove", START, next_week),
    ]
    data_dir = made_up.write_tables(
        new_folder(),
        ratings=[(user, isbn, 5) for user in range(1, 6) for isbn in "ab"],
        books=[("a", "A", "Roe"), ("b", "B", "Roe")],
        rating_events=events,
    )
    history_df = ranking.weekly_rank_history(spark, data_dir).select(
        "week_start", "isbn", "place"
    )
    assert_same_rows(
        history_df,
        [(START.date(), "b", 1), (START.date(), "a", 2), (next_week.date(), "b", 1)],
    )


@pytest.mark.together
def test_custom_graph_keeps_isolated_vertices_and_ignores_dangling_edges(
    spark, empty_data, new_folder
):
    graph_dirs = {
        "vertices_dir": f"{new_folder()}/vertices",
        "edges_dir": f"{new_folder()}/edges",
    }
    vertices = [("a", "x"), ("b", "x"), ("c", "y"), ("d", "y")]
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", -2), ("a", "z", 9)]
    create_df(spark, vertices, "id string, type string").write.parquet(
        graph_dirs["vertices_dir"]
    )
    create_df(spark, edges, "src string, dst string, weight int").write.parquet(
        graph_dirs["edges_dir"]
    )
    # Before rescaling, one iteration gives 1, 0.75, 0.75, 0.5 unweighted and 0.5, 0.875, 0.625, 0.5 weighted.
    expected = [
        ("x", "a", 3, 4 / 3, 0.8),
        ("x", "b", 2, 1.0, 1.4),
        ("y", "c", 1, 1.0, 1.0),
        ("y", "d", 0, 2 / 3, 0.8),
    ]
    options = {"reset": 0.5, "iterations": 1, **graph_dirs}
    assert_same_rows(
        ranking.pagerank_given_graph(spark, empty_data, **options), expected
    )
    weighted_df = ranking.pagerank_edge_table(
        spark, empty_data, weight="weight", **options
    )
    assert_same_rows(weighted_df, [(row[1], row[0], row[4]) for row in expected])


@pytest.mark.together
def test_lower_min_ratings_links_users_through_rare_books(spark, new_folder):
    ratings = [
        (1, "rare", 5),
        (2, "rare", 5),
        (2, "good", 9),
        (3, "good", 9),
        (4, "good", 9),
    ]
    data_dir = made_up.write_tables(
        new_folder(),
        ratings=ratings,
        books=[("good", "Good", "Roe")],
        target_list=[(1,)],
    )
    impact_df = recommending.min_support_impact(
        spark, data_dir, minimums=[1, 3], min_ratings=2, min_support=1
    )
    assert_same_rows(
        impact_df, [(1, 1, 1, 1, 1, 1, 1, 1, "good"), (3, 1, 0, 0, 0, 0, 0, 0, None)]
    )
    options = {"min_ratings": 2, "min_support": 1}
    assert collect_rows(recommending.batch_coverage(spark, data_dir, **options)) == [
        (1, 1, 1, 1, 1, True)
    ]
    assert collect_rows(
        recommending.recommend_single(spark, data_dir, user_id="1", **options)
    ) == [("good", "Good", "Roe", 9.0, 1)]
    assert collect_rows(
        recommending.explain_recommendations(spark, data_dir, **options).select("isbn")
    ) == [("good",)]
    # The neighbour rates the book 2 above their own mean of 7, and the target's mean is 5.
    assert collect_rows(recommending.recommend_weighted(spark, data_dir, **options))[0][
        :3
    ] == (1, "good", 7.0)


def _assert_erased(spark, output_dir: str) -> None:
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/erasable/neighbours"), _EXPECTED_AFTER_ERASURE
    )
    for file in Path(output_dir).rglob("*.parquet"):
        assert all(
            1 not in ids
            for column, ids in pq.read_table(file).to_pydict().items()
            if column.endswith("user_id")
        )


@pytest.mark.together
def test_erasure_updates_neighbours_purges_user_and_is_idempotent(spark, new_folder):
    data_dir = made_up.write_tables(new_folder(), ratings=_ERASURE_RATINGS)
    output_dir = new_folder()
    options = {"users": ["1", "1", "99"], "min_ratings": 2, "output_dir": output_dir}
    assert_same_rows(
        updating.erase_users(spark, data_dir, **options),
        [*_EXPECTED_AFTER_ERASURE[:2], (4, None, None, None)],
    )
    _assert_erased(spark, output_dir)
    paths_before = set(Path(output_dir).rglob("*"))
    assert collect_rows(updating.erase_users(spark, data_dir, **options)) == []
    assert set(Path(output_dir).rglob("*")) == paths_before


def test_erasure_resumes_after_failure_during_table_replacement(
    spark, new_folder, monkeypatch
):
    data_dir = made_up.write_tables(new_folder(), ratings=_ERASURE_RATINGS)
    output_dir = new_folder()
    original_touch = erasure.files.touch

    def fail_on_ratings_marker(session, path: str) -> None:
        if path.endswith("erasable/ratings/_GENERATION_1"):
            raise Stopped
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(erasure.files, "touch", fail_on_ratings_marker)
        updating.erase_users(
            spark, data_dir, users=["1"], min_ratings=2, output_dir=output_dir
        )
    updating.erase_users(
        spark, data_dir, users=[], min_ratings=2, output_dir=output_dir
    )
    _assert_erased(spark, output_dir)
