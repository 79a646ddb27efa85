"""Test filtering, ranking and recommendations on sixteen ratings against hand-computed results."""

import pytest

from shelfgraph.jobs import filtering, ranking, recommending
from shelfgraph.operators import support
from shelfgraph.operators.targeted import TargetedRecommender, targets_from_text
from shelfgraph.sources.dataset import read_table
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.together

RATINGS = [
    *[(1, "0001", 8), (1, "0002", 6), (1, "0002", 4)],
    *[(2, "0001", 5), (2, "0002", 0), (2, "034X", 10)],
    *[(3, "0002", 7), (3, "034X", 9), (3, "0005", 10)],
    *[(4, "0001", 3), (4, "0005", 8), (4, "0006", None)],
    *[(5, "034X", None), (5, "0006", 2)],
    *[(6, "0007", 10), (6, None, 9)],
]
BOOKS = [
    ("0001", "Alpha", "Ann"),
    ("0002", "Beta", "Bob"),
    ("034X", "Gamma", "Cid"),
    ("0005", "Delta", "Dee"),
]

# The ranks of the nine vertices sum to 1.9875 before rescaling.
SCALE = 9 / 1.9875


@pytest.fixture(scope="module")
def example(new_folder):
    return made_up.write_tables(new_folder(), ratings=RATINGS, books=BOOKS)


def build_recommender(spark, data_dir, *user_ids):
    ratings_df = read_table(spark, data_dir, "ratings")
    return TargetedRecommender(
        ratings_df, targets_from_text(spark, user_ids), min_ratings=2, neighbours=2
    )


def test_null_ratings_are_retained_but_not_counted(spark, example):
    counts = {"0001": 3, "0002": 4, "0005": 2, "034X": 2}
    expected = [
        (isbn, user, rating, counts[isbn])
        for user, isbn, rating in RATINGS
        if isbn in counts
    ]
    assert_same_rows(filtering.filter_ratings(spark, example, min_ratings=2), expected)


def test_filtering_is_idempotent(spark, example):
    filtered_df = filtering.filter_ratings(spark, example, min_ratings=2)
    ratings_df = filtered_df.drop("rating_count")
    assert_same_rows(
        support.filter_to_popular_books(
            ratings_df, support.popular_books(ratings_df, 2)
        ),
        collect_rows(filtered_df),
    )


def test_top_books(spark, example):
    assert_same_rows(
        ranking.top_books_pagerank(spark, example, min_ratings=2, top=3),
        [
            ("034X", "Gamma", "Cid", 0.3625 * SCALE),
            ("0002", "Beta", "Bob", 0.32 * SCALE),
            ("0001", "Alpha", "Ann", 0.29875 * SCALE),
        ],
    )


def test_top_users_breaks_ties_by_lowest_user_id(spark, example):
    expected = [(user, 0.15 * SCALE) for user in (1, 2, 3)]
    assert_same_rows(
        ranking.top_users_pagerank(spark, example, min_ratings=2, top=3), expected
    )


def test_neighbours_count_duplicate_rows_and_break_ties_by_lowest_user_id(
    spark, example
):
    expected = [(1, 2, 3, 1), (1, 3, 2, 2), (4, 1, 1, 1), (4, 2, 1, 2)]
    assert_same_rows(build_recommender(spark, example, "1", "4").neighbours, expected)


def test_recommendations_require_two_ratings_and_include_zeros_in_mean(spark, example):
    recommendations_df = recommending.recommend_batch(
        spark,
        example,
        targets=["1", "4", "6", "99"],
        min_ratings=2,
        neighbours=2,
        length=3,
    )
    assert_same_rows(
        recommendations_df,
        [(1, "034X", "Gamma", "Cid", 9.5, 2), (4, "0002", "Beta", "Bob", 10 / 3, 3)],
    )


def test_coverage_reports_counts_per_recommendation_stage(spark, example):
    coverage_df = build_recommender(spark, example, "1", "6", "99").coverage(
        read_table(spark, example, "books")
    )
    assert_same_rows(
        coverage_df,
        [(1, 3, 2, 1, 1, True), (6, 0, 0, 0, 0, False), (99, 0, 0, 0, 0, False)],
    )


def test_single_user_recommendations_match_batch(spark, example):
    recommendations_df = recommending.recommend_single(
        spark, example, user_id="4", min_ratings=2, neighbours=2
    )
    assert_same_rows(recommendations_df, [("0002", "Beta", "Bob", 10 / 3, 3)])


@pytest.mark.parametrize(
    ("user_id", "ansi"), [("99", True), ("abc", True), ("1.5", False), ("9" * 24, True)]
)
def test_unknown_or_malformed_user_id_returns_no_recommendations(
    spark, example, user_id, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    recommendations_df = recommending.recommend_single(
        session, example, user_id=user_id, min_ratings=2
    )
    assert recommendations_df.columns == [
        "isbn",
        "title",
        "author",
        "avg_rating",
        "rating_count",
    ]
    assert collect_rows(recommendations_df) == []
