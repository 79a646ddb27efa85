"""Data quality checks and ISBN normalisation for the ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import MIN_RATINGS
from shelfgraph.functions.isbn import has_isbn10_format, standard_isbn, strip_separators
from shelfgraph.functions.nulls import all_not_null
from shelfgraph.functions.ratings import is_valid_rating
from shelfgraph.operators.catalogue import listed_isbns
from shelfgraph.operators.support import book_summaries
from shelfgraph.plans.joins import join_lookups, join_lookup
from shelfgraph.plans.scratch import materialize


def _build_quality_checks() -> dict[str, Column]:
    """Return a mapping from check name to its row-level failure condition."""
    return {
        "null_user": F.col("user_id").isNull(),
        "null_isbn": F.col("isbn").isNull(),
        "null_rating": F.col("rating").isNull(),
        "rating_range": ~is_valid_rating(),
        "isbn_form": ~has_isbn10_format(F.col("isbn")),
        "not_in_catalogue": all_not_null("isbn") & ~all_not_null("listed"),
        "repeated_pair": all_not_null("copies"),
    }


def failing_rows(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return the ratings that fail any check, with the check names in ``failed_checks``."""
    key_cols = ("user_id", "isbn")
    catalogue_isbns = listed_isbns(books).withColumn("listed", F.lit(True))
    duplicate_keys = (
        ratings.filter(all_not_null(*key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    failed_checks = F.array(
        *(
            F.when(condition, name)
            for name, condition in _build_quality_checks().items()
        )
    )
    return (
        join_lookups(
            ratings, {"isbn": catalogue_isbns, key_cols: duplicate_keys}, "left"
        )
        .filter(F.greatest(*_build_quality_checks().values()))
        .select(*ratings.columns, F.array_compact(failed_checks).alias("failed_checks"))
    )


def failures_per_check(failed_ratings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``failed_rows`` and ``total_rows`` for each check, including checks with no failures."""
    failure_counts = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(F.array_contains("failed_checks", name)).alias("failed_rows"),
        )
        for name in _build_quality_checks()
    )
    return (
        failed_ratings.agg(F.array(*failure_counts).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("total_rows", ratings.agg(F.count("*")).scalar())
    )


def isbn_repairs(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return each distinct raw ISBN with its ``standard_isbn``, ``status`` and ``rating_rows``."""
    raw_isbns = ratings.select("isbn", F.lit(1).alias("rows")).union(
        books.select("isbn", F.lit(0))
    )
    status = (
        F.when(F.col("standard_isbn").isNull(), "invalid")
        .when(F.col("standard_isbn") == F.col("isbn"), "valid")
        .otherwise("repaired")
    )
    return (
        raw_isbns.filter(all_not_null("isbn"))
        .groupBy("isbn")
        .agg(F.sum("rows").alias("rating_rows"))
        .withColumn("bare", strip_separators(F.col("isbn")))
        .withColumn("standard_isbn", standard_isbn(F.col("bare")))
        .select("isbn", "standard_isbn", status.alias("status"), "rating_rows")
    )


def unlisted_popular_books(
    ratings: DataFrame, books: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return popular books missing from the catalogue, and therefore from any output with titles."""
    return (
        book_summaries(ratings, min_ratings)
        .filter("popular")
        .join(listed_isbns(books), "isbn", "left_anti")
        .select("isbn", "rating_count", "avg_rating", "readers")
    )


def cleaned_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings by user and normalised ISBN, keeping the highest rating.

    ``source_rows`` counts the input rows merged into each output row. Rows without a user id,
    a repairable ISBN or an in-range rating are dropped.
    """
    raw_isbns = (
        ratings.select("isbn")
        .distinct()
        .withColumn("bare", strip_separators(F.col("isbn")))
    )
    isbn_mapping = materialize(
        raw_isbns.select("isbn", standard_isbn(F.col("bare")).alias("standard"))
    )
    valid_ratings = ratings.filter(all_not_null("user_id") & is_valid_rating())
    return (
        join_lookup(
            valid_ratings, isbn_mapping.filter(all_not_null("standard")), "isbn"
        )
        .groupBy("user_id", F.col("standard").alias("isbn"))
        .agg(F.max("rating").alias("rating"), F.count("*").alias("source_rows"))
    )
