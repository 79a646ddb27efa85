"""Data quality checks and cleaning jobs for the ratings and the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.defaults import MIN_RATINGS
from shelfgraph.operators import catalogue, quality
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.sinks import output_folder, write_table


def validate_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid ratings with their failure reasons and return the failure count per check."""
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    quarantine_dir = f"{output_folder(spark, output_dir)}/quarantine"
    quarantine = write_table(quality.failing_rows(ratings, books), quarantine_dir)
    return quality.failures_per_check(quarantine, ratings)


def repair_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ISBN to its canonical form so that ratings can be joined to the catalogue."""
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    return quality.isbn_repairs(ratings, books)


def clean_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a ``ratings`` table with normalised ISBNs and valid values, deduplicated by user and book."""
    cleaned = quality.cleaned_ratings(read_table(spark, data_dir, "ratings"))
    return write_table(
        cleaned, f"{output_folder(spark, output_dir)}/cleaned/ratings.parquet"
    )


def uncatalogued_popular_books(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """List popular books dropped from top lists and recommendations because they have no catalogue entry."""
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    return quality.unlisted_popular_books(ratings, books, min_ratings)


def dedupe_catalogue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue deduplicated by ISBN so that no book appears twice in a ranking."""
    deduplicated = catalogue.deduplicate_listings(read_table(spark, data_dir, "books"))
    return write_table(
        deduplicated, f"{output_folder(spark, output_dir)}/reduced_catalogue"
    )


def edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editions of the same work across ISBNs and spelling variants, and sum their rating counts."""
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    return catalogue.edition_groups(books, ratings)
