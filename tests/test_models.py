"""Tests that trained models cover all users, including edge cases, and beat baselines on later ratings."""

import numpy as np
import pytest

from shelfgraph.jobs import recommending
from shelfgraph.jobs.shared_sql import FILTERED_RATINGS
from tests.comparing import assert_same_rows, fetch_rows

# Ratings in the "odd" dataset are random and carry no signal, so accuracy is measured only on "medium".
parametrize_datasets = pytest.mark.parametrize("tables", ["medium", "odd"])

COMMON_CTES = f"""
WITH {FILTERED_RATINGS},
shelves AS (SELECT DISTINCT user_id, isbn FROM kept),
readers AS (SELECT isbn, count(*) AS readers FROM shelves GROUP BY isbn),
scored AS (SELECT * FROM ratings WHERE user_id NOT NULL AND isbn NOT NULL AND rating BETWEEN 1 AND 10),
rated AS (SELECT DISTINCT event_id, user_id, isbn, rating FROM rating_events WHERE op = 'rate'),
later AS (
    SELECT * FROM rated ANTI JOIN ratings USING (user_id, isbn) WHERE user_id NOT NULL AND isbn NOT NULL
)
"""

RMSE_RATIO_SQL = "sqrt(avg((rating - prediction) ** 2) / avg((rating - (SELECT avg(rating) FROM scored)) ** 2))"

POPULARITY_BASELINE_SQL = """(
    SELECT user_id, unnest(list_filter(ranking[:len(own) + 15], lambda book: book NOT IN own)[:15]) AS isbn
    FROM (
        SELECT user_id, list(isbn) AS own,
            (SELECT list(isbn ORDER BY readers DESC, isbn)[:200] FROM readers) AS ranking
        FROM shelves GROUP BY user_id
    )
)"""


class JobResult:
    """Runs a job and exposes its output as the SQL table ``result`` for assertions."""

    def __init__(self, job, spark, data_dir: str, **options) -> None:
        self._data_dir = data_dir
        self._result = job(spark, data_dir, **options).toArrow()

    def rows(self, query: str, **tables) -> list[tuple]:
        return fetch_rows(
            self._data_dir, COMMON_CTES + query, result=self._result, **tables
        )

    def value(self, query: str):
        return self.rows(query)[0][0]

    def assert_ordered_lists(self, partition_col: str, score_col: str) -> None:
        rank_sql = f"row_number() OVER (PARTITION BY {partition_col} ORDER BY {score_col} DESC, place)"
        assert (
            self.rows(
                f"SELECT * FROM result QUALIFY place <> {rank_sql} OR NOT isfinite({score_col})"
            )
            == []
        )

    def assert_full_lists_of_unread_books(self, candidates_sql: str) -> None:
        self.assert_ordered_lists("user_id", "score")
        assert (
            self.rows("SELECT * FROM result SEMI JOIN shelves USING (user_id, isbn)")
            == []
        )
        assert (
            self.rows(f"SELECT * FROM result ANTI JOIN ({candidates_sql}) USING (isbn)")
            == []
        )
        assert (
            self.rows(
                "SELECT user_id, isbn FROM result GROUP BY ALL HAVING count(*) > 1"
            )
            == []
        )
        lengths_sql = f"""
            SELECT user_id, least(15, (SELECT count(*) FROM ({candidates_sql})) - count(offer.isbn))
            FROM shelves LEFT JOIN ({candidates_sql}) offer ON offer.isbn = shelves.isbn GROUP BY user_id"""
        expected = [(user, length) for user, length in self.rows(lengths_sql) if length]
        assert_same_rows(
            self.rows("SELECT user_id, count(*) FROM result GROUP BY user_id"), expected
        )


def count_long_tail_hits(result: JobResult, recommendations_sql: str) -> int:
    """Count recommendations that the user later rated, excluding the 15 most popular books."""
    top_books_sql = "SELECT isbn FROM readers ORDER BY readers DESC, isbn LIMIT 15"
    hits_sql = f"SELECT count(*) FROM {recommendations_sql} SEMI JOIN rated USING (user_id, isbn) WHERE isbn NOT IN ({top_books_sql})"
    return result.value(hits_sql)


@pytest.mark.parametrize(
    ("job", "figures"),
    [
        (
            recommending.recommend_batch,
            {"targets_asked", "targets_served", "recommendations"},
        ),
        (
            recommending.batch_coverage,
            {"targets_asked", "targets_served", "recommendations"},
        ),
    ],
)
def test_jobs_report_expected_metrics(spark, small_data, reported, job, figures):
    job(spark, small_data)
    assert set(reported()) == figures and min(reported().values()) > 0
