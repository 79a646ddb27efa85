"""Jobs that compute summary statistics for users, books and authors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.defaults import MIN_RATINGS, TARGETS, TOP_N
from shelfgraph.operators import profiles
from shelfgraph.operators.catalogue import book_authors
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.sinks import output_folder, write_table


def most_active_users(
    spark: SparkSession, data_dir: str, *, top: int = TARGETS
) -> DataFrame:
    """Return the users with the most rating rows, who are the default recommendation targets."""
    return profiles.most_active_users(read_table(spark, data_dir, "ratings"), top)


def top_rated_books(
    spark: SparkSession,
    data_dir: str,
    *,
    min_scores: int = MIN_RATINGS,
    damping: float = 5,
    top: int = TOP_N,
) -> DataFrame:
    """Return the top books by damped mean rating, which shrinks small samples towards the global mean."""
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    return profiles.best_rated_books(
        ratings, books, min_scores=min_scores, damping=damping, count=top
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity, rating statistics and most-read author."""
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    return profiles.user_profiles(ratings, books)


def approx_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the row counts per user and per book to help tune thresholds."""
    return profiles.activity_percentiles(
        read_table(spark, data_dir, "ratings"), percentiles
    )


def approx_author_readers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct readers per author from saved sketches of the ratings table and event feed."""
    authors = materialize(book_authors(read_table(spark, data_dir, "books")))
    sketches_dir = f"{output_folder(spark, output_dir)}/reader_sketches"

    def write_sketches(source: str, df: DataFrame) -> DataFrame:
        return write_table(
            profiles.reader_sketches(df, authors), f"{sketches_dir}/source={source}"
        )

    rate_events = read_table(spark, data_dir, "rating_events").filter(
        F.col("op") == "rate"
    )
    rating_sketches = write_sketches("ratings", read_table(spark, data_dir, "ratings"))
    return profiles.estimated_readers(
        rating_sketches.union(write_sketches("feed", rate_events))
    )
