"""Test that skew handling for hot books and users does not change results.

The skew thresholds are lowered so that a few thousand synthetic rows trigger every optimization.
"""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shelfgraph.jobs import recommending
from shelfgraph.operators import near_copies
from shelfgraph.operators.crowds import Crowds
from tests import made_up
from tests.comparing import assert_job_matches_sql, assert_same_rows, create_df

pytestmark = pytest.mark.together

USERS, BOOKS, ROWS = 300, 90, 2400


def generate_skewed_ratings(skew_type: str) -> list[tuple]:
    """Generate long-tailed ratings, with a third concentrated on one book, user or duplicated row."""
    rng = random.Random(skew_type)

    def generate_row() -> tuple:
        user = int(USERS * rng.random() ** 2)
        book = int(BOOKS * rng.random() ** 2)
        return user, f"{book:03d}", rng.choice([*range(11), -3, None])

    apply_skew = {
        "book": lambda user, _, rating: (user, "050", rating),
        "user": lambda _, isbn, rating: (200, isbn, rating),
        "row": lambda *_: (200, "001", 8),
    }[skew_type]
    return [generate_row() for _ in range(2 * ROWS // 3)] + [
        apply_skew(*generate_row()) for _ in range(ROWS // 3)
    ]


@pytest.fixture(scope="module")
def skewed(new_folder):
    books = [
        (f"{book:03d}", "Title", "Author") for book in range(BOOKS) if book % 9 != 2
    ]
    targets = [(user,) for user in range(0, USERS, 8)]
    return {
        hot: made_up.write_tables(
            new_folder(),
            ratings=generate_skewed_ratings(hot),
            books=books,
            target_list=targets,
        )
        for hot in ("book", "user", "row")
    }


@pytest.mark.parametrize("hot", ["book", "user", "row"])
@pytest.mark.parametrize(
    "job",
    [
        recommending.similar_users,
    ],
)
def test_job_matches_sql_on_skewed_data(spark, skewed, job, hot):
    assert_job_matches_sql(job, spark, skewed[hot])


def test_hot_book_is_limited_to_top_representatives(spark):
    rows = [(user, "bestseller", 3 if user == 900 else 1) for user in range(1000)] + [
        (5, "rare", 1)
    ]
    links_df = create_df(spark, rows, "entity bigint, feature string, weight bigint")
    hot_features = Crowds.find(links_df)
    profiled_df = links_df.join(
        links_df.groupBy("entity").agg(hot_features.profile()), "entity"
    )
    assert hot_features == Crowds(("bestseller",), (2,))
    assert_same_rows(
        hot_features.representatives(profiled_df, 2, ["entity"]).select("entity"),
        [(900,), (0,), (1,)],
    )


def test_prefix_matches_scale_linearly_when_users_share_hot_books(spark):
    def count_matches(num_users: int) -> int:
        books_expr = (
            f"array('x', 'y', 'z', 'a' || (id div 5), 'b' || (id % {num_users // 5}))"
        )
        entries_df = spark.range(num_users).selectExpr(
            "id as set_id", "5L as size", f"explode({books_expr}) as isbn"
        )
        return near_copies.find_prefix_matches(entries_df, 5, Fraction(3, 5)).count()

    assert count_matches(10_000) <= 2 * count_matches(5_000) < 50 * 10_000
