"""Descriptive statistics of users, books and authors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import MIN_RATINGS, TARGETS, TOP_N
from shelfgraph.functions.nulls import all_not_null
from shelfgraph.functions.ratings import UNSCORED, is_score, score
from shelfgraph.functions.ties import tie_key
from shelfgraph.operators.catalogue import book_authors, listed_isbns
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import first_per_group, top_overall
from shelfgraph.plans.scratch import materialize

# A sketch keeps the 2**13 smallest hashes: at most 64 KiB, for a standard error of 1.1%.
_SKETCH_BITS = 13

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def most_active_users(ratings: DataFrame, count: int = TARGETS) -> DataFrame:
    """Return the top ``count`` users by row count, breaking ties by ascending user id."""
    row_counts = (
        ratings.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("row_count"))
    )
    return top_overall(row_counts, [F.desc("row_count"), "user_id"], count)


def best_rated_books(
    ratings: DataFrame,
    books: DataFrame,
    *,
    min_scores: int = MIN_RATINGS,
    damping: float = 5,
    count: int = TOP_N,
) -> DataFrame:
    """Return the top catalogued books by Bayesian average score.

    The prior is the global mean score, weighted as ``damping`` additional scores per book.
    """
    score_stats = materialize(
        ratings.filter(all_not_null("isbn") & is_score())
        .groupBy("isbn")
        .agg(F.count("*").alias("score_count"), F.sum("rating").alias("score_sum"))
    )
    global_mean = score_stats.agg(F.sum("score_sum") / F.sum("score_count")).scalar()
    damped_score = (F.col("score_sum") + damping * global_mean) / (
        F.col("score_count") + damping
    )
    scored_books = (
        score_stats.filter(F.col("score_count") >= min_scores)
        .join(listed_isbns(books), "isbn", "left_semi")
        .select(
            "isbn",
            "score_count",
            (F.col("score_sum") / F.col("score_count")).alias("avg_score"),
            damped_score.alias("damped_score"),
        )
    )
    return top_overall(scored_books, [tie_key("damped_score").desc(), "isbn"], count)


def user_profiles(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return each user's activity counts, score mean and standard deviation, and most-read author."""
    user_ratings = ratings.filter(all_not_null("user_id"))
    user_stats = user_ratings.groupBy("user_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("rating") == UNSCORED).alias("zero_count"),
        F.avg(score()).alias("avg_score"),
        F.stddev_pop(score()).alias("score_spread"),
    )
    user_books = materialize(
        user_ratings.filter(all_not_null("isbn")).select("user_id", "isbn").distinct()
    )
    book_counts = user_books.groupBy("user_id").agg(F.count("*").alias("books_read"))
    author_counts = (
        join_lookup(user_books, book_authors(books), "isbn")
        .groupBy("user_id", "author")
        .count()
    )
    top_authors = first_per_group(
        author_counts, ["user_id"], [F.desc("count"), "author"]
    )
    return (
        user_stats.join(book_counts, "user_id", "left")
        .join(top_authors, "user_id", "left")
        .fillna(0, "books_read")
        .select(
            "user_id",
            "row_count",
            "books_read",
            "zero_count",
            "avg_score",
            "score_spread",
            F.col("author").alias("top_author"),
        )
    )


def activity_percentiles(ratings: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate percentiles of the row counts per user and per book, using mergeable summaries."""
    fractions = [percentile / 100 for percentile in percentiles]

    def compute_percentiles(vertex_type: str, key: str) -> DataFrame:
        row_counts = ratings.filter(all_not_null(key)).groupBy(key).count()
        return (
            row_counts.agg(
                F.percentile_approx("count", fractions, _PERCENTILE_ACCURACY).alias(
                    "sizes"
                )
            )
            .select(F.posexplode("sizes").alias("index", "row_count"))
            .select(
                F.lit(vertex_type).alias("vertex_type"),
                F.get(F.lit(list(percentiles)), "index").alias("percentile"),
                "row_count",
            )
        )

    return compute_percentiles("user", "user_id").union(
        compute_percentiles("book", "isbn")
    )


def reader_sketches(ratings: DataFrame, authors: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of each author's readers, unaffected by row order or duplicates."""
    user_books = ratings.filter(all_not_null("user_id", "isbn")).select(
        "user_id", "isbn"
    )
    return (
        join_lookup(user_books, authors, "isbn")
        .groupBy("author")
        .agg(F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
    )


def estimated_readers(sketches: DataFrame) -> DataFrame:
    """Merge each author's sketches and estimate the number of distinct ``readers``."""
    return sketches.groupBy("author").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "readers"
        )
    )
