"""The popularity filter: books need a minimum number of ratings to be ranked or recommended.

ISBNs are compared without normalisation. Every non-null rating counts, including zeros,
out-of-range values, duplicate rows and rows with a null user id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import MIN_RATINGS
from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.plans.joins import join_for_reuse, join_lookup
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.screens import anti_join_lookup
from shelfgraph.plans.sizing import fits_broadcast


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count rows (``row_count``) and non-null ratings (``rating_count``) per ISBN, including null."""
    return ratings.groupBy("isbn").agg(
        F.count("*").alias("row_count"), F.count("rating").alias("rating_count")
    )


def _is_popular(min_ratings: int) -> Column:
    return all_not_null("isbn") & (F.col("rating_count") >= min_ratings)


def popular_books(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return the :func:`rating_counts` of books with at least ``min_ratings`` ratings."""
    return rating_counts(ratings).filter(_is_popular(min_ratings))


def filter_to_popular_books(ratings: DataFrame, popular: DataFrame) -> DataFrame:
    """Filter ratings to the ``popular`` books and add each book's ``rating_count``."""
    ratings_with_counts = join_lookup(
        ratings, popular.select("isbn", "rating_count"), "isbn"
    )
    return ratings_with_counts.select("isbn", "user_id", "rating", "rating_count")


def filter_attributed_ratings(ratings: DataFrame, popular: DataFrame) -> DataFrame:
    """Filter ratings to non-null user ids and the materialized ``popular`` books.

    The result is cheap to read repeatedly.
    """
    return join_for_reuse(
        ratings.filter(all_not_null("user_id")),
        popular.select("isbn"),
        "isbn",
        "left_semi",
    )


def filter_ratings_by_support(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return ratings of popular books with a non-null user id, the input to ranking and recommendation.

    Rare books account for few rows, so if the book table is too large to broadcast, only their
    rows are shuffled.
    """
    books = materialize(
        rating_counts(ratings).select(
            "isbn", _is_popular(min_ratings).alias("is_popular")
        )
    )
    if fits_broadcast(books):
        return filter_attributed_ratings(ratings, books.filter("is_popular"))
    rare_books = materialize(books.filter("not is_popular").select("isbn"))
    return anti_join_lookup(
        ratings.filter(all_not_null("user_id", "isbn")), rare_books, "isbn"
    )


def aggregate_user_books(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``copies``, ``rating_count``, ``rating_sum`` and any ``extra_aggs`` per user and book."""
    return ratings.groupBy("user_id", "isbn").agg(
        F.count("*").alias("copies"),
        F.count("rating").alias("rating_count"),
        null_to_zero(F.sum("rating")).alias("rating_sum"),
        *extra_aggs,
    )


def summarise_popularity_filter(popular: DataFrame) -> DataFrame:
    """Return one row counting the ``filtered_ratings`` and ``popular_books`` that pass the filter."""
    return popular.agg(
        null_to_zero(F.sum("row_count")).alias("filtered_ratings"),
        F.count("*").alias("popular_books"),
    )


def dataset_totals(
    ratings: DataFrame, books: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return one row of counts for both inputs and the filtered ratings, scanning each input once."""
    is_popular = _is_popular(min_ratings)
    rating_stats = rating_counts(ratings).select(
        F.col("row_count").alias("total_ratings"),
        F.when(is_popular, F.col("row_count")).alias("filtered_ratings"),
        F.when(is_popular, 1).alias("popular_books"),
    )
    partial_counts = books.select(F.lit(1).alias("total_books")).unionByName(
        rating_stats, allowMissingColumns=True
    )
    return partial_counts.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in partial_counts.columns)
    )


def sample_file_rows(scan: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan independently with probability ``fraction``.

    Sampling hashes the row's position in its file, so unlike ``DataFrame.sample`` the result
    doesn't depend on how the files are split across tasks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    num_buckets = 2**53
    row_hash = F.xxhash64(
        F.lit(seed), "_metadata.file_name", "_metadata.row_index", *scan.columns
    )
    return scan.filter(
        F.pmod(row_hash, F.lit(num_buckets)) < round(fraction * num_buckets)
    )


def book_summaries(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return each book's row, rating and distinct reader counts, mean rating and popularity flag."""
    return (
        ratings.filter(all_not_null("isbn"))
        .groupBy("isbn")
        .agg(
            F.count("*").alias("row_count"),
            F.count("rating").alias("rating_count"),
            F.count_distinct("user_id").alias("readers"),
            F.avg("rating").alias("avg_rating"),
        )
        .withColumn("popular", _is_popular(min_ratings))
    )


def sweep_min_ratings(ratings: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the rows, books and users retained at each threshold, without rerunning the filter.

    A book is retained if its rating count meets the threshold, and a user is retained if their
    most-rated book is.
    """
    user_books = materialize(
        aggregate_user_books(ratings.filter(all_not_null("isbn"))).drop("rating_sum")
    )
    book_stats = materialize(
        user_books.groupBy("isbn").agg(
            F.sum("rating_count").alias("stays_until"),
            F.sum("copies").alias("kept_rows"),
            F.count("user_id").alias("pairs"),
        )
    )
    user_stats = (
        join_lookup(
            user_books.filter(all_not_null("user_id")),
            book_stats.select("isbn", "stays_until"),
            "isbn",
        )
        .groupBy("user_id")
        .agg(F.max("stays_until").alias("stays_until"), F.lit(1).alias("kept_users"))
    )

    def count_retained(threshold: int) -> Column:
        is_retained = F.col("stays_until") >= threshold
        return F.struct(
            F.lit(threshold).alias("min_ratings"),
            *(
                null_to_zero(F.sum(F.when(is_retained, F.col(name)))).alias(name)
                for name in ("kept_rows", "kept_books", "kept_users", "pairs")
            ),
        )

    possible_pairs = F.col("kept_users").cast("double") * F.col("kept_books")
    return (
        book_stats.withColumn("kept_books", F.lit(1))
        .unionByName(user_stats, allowMissingColumns=True)
        .agg(F.array(*map(count_retained, thresholds)).alias("sweep"))
        .select(F.inline("sweep"))
        .withColumn("density", F.try_divide("pairs", possible_pairs))
        .drop("pairs")
    )
