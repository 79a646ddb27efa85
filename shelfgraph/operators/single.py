"""On-demand recommendations for a single user.

The user id and the few neighbour ids are literals, so their predicates are pushed down to the scans.
Only the neighbour search scans all ratings, and it shuffles only the per-user overlap counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import LIST_LENGTH, MIN_SUPPORT, NEIGHBOURS
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import materialize


def get_user_books(
    ratings: DataFrame, user_ids: Sequence[int | None], popular: DataFrame
) -> DataFrame:
    """Return these users' ``popular`` books with row count (``copies``), mean rating and rating count."""
    ratings_by_book = ratings.filter(F.col("user_id").isin(*user_ids)).groupBy("isbn")
    agg_exprs = (
        F.count("*").alias("copies"),
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("rating_count"),
    )
    return ratings_by_book.agg(*agg_exprs).join(
        popular.select("isbn"), "isbn", "left_semi"
    )


def recommend_for_user(
    ratings: DataFrame,
    popular: DataFrame,
    books: DataFrame,
    user_id: int | None,
    *,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the same recommendations as a batch run would, given the materialized ``popular`` books."""
    user_books = materialize(
        get_user_books(ratings, [user_id], popular).select("isbn", "copies")
    )
    overlap_by_user = join_lookup(
        ratings.filter(F.col("user_id") != F.lit(user_id)), user_books, "isbn"
    ).groupBy("user_id")
    top_neighbours = (
        overlap_by_user.agg(F.sum("copies").alias("common"))
        .orderBy(F.desc("common"), "user_id")
        .take(neighbours)
    )
    neighbour_books = get_user_books(
        ratings, [row.user_id for row in top_neighbours], popular
    ).drop("copies")
    candidates = materialize(
        neighbour_books.filter(F.col("rating_count") >= min_support).join(
            user_books, "isbn", "left_anti"
        )
    )
    enriched_candidates = join_lookup(
        books.select("isbn", "title", "author"), candidates, "isbn"
    )
    return enriched_candidates.orderBy(
        F.desc("avg_rating"), "isbn", "title", "author"
    ).limit(length)
