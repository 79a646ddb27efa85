"""Popularity filter jobs and related statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.defaults import MIN_RATINGS, SEED
from shelfgraph.operators import support
from shelfgraph.plans.scratch import materialize
from shelfgraph.reporting import log_metrics
from shelfgraph.sources.dataset import read_table


def filter_ratings(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Filter to books with at least ``min_ratings`` ratings, and log the remaining row and book counts."""
    ratings = read_table(spark, data_dir, "ratings")
    popular = materialize(support.popular_books(ratings, min_ratings))
    log_metrics(
        "popularity filter",
        **support.summarise_popularity_filter(popular).first().asDict(),
    )
    return support.filter_to_popular_books(ratings, popular)


def sample_filtered_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random sample of the filtered ratings for cheap trial runs.

    Book popularity is computed on the full dataset, but only the sampled rows are joined.
    """
    ratings = read_table(spark, data_dir, "ratings")
    sampled = support.sample_file_rows(ratings, fraction, seed)
    return support.filter_to_popular_books(
        sampled, support.popular_books(ratings, min_ratings)
    )


def popular_books(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """List the books that pass the popularity filter, with their row and rating counts."""
    return support.popular_books(read_table(spark, data_dir, "ratings"), min_ratings)


def dataset_stats(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return catalogue and ratings row counts, plus the counts after the popularity filter."""
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    return support.dataset_totals(ratings, books, min_ratings)


def book_rating_counts(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Count and average each book's ratings, and flag the books that pass the popularity filter."""
    return support.book_summaries(read_table(spark, data_dir, "ratings"), min_ratings)


def min_support_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    minimums: Sequence[int] = (1, 2, 3, 5, 10, 20, 50, 100),
) -> DataFrame:
    """Return the remaining row, book and user counts and the density at each rating count threshold."""
    return support.sweep_min_ratings(read_table(spark, data_dir, "ratings"), minimums)
