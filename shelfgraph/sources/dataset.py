"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.sources import schemas

_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "books": schemas.BOOKS,
    "target_list": schemas.TARGET_LIST,
    "rating_events": schemas.RATING_EVENTS,
    "book_changes": schemas.BOOK_CHANGES,
    "rating_lines": schemas.ARCHIVED_LINES,
    "book_lines": schemas.ARCHIVED_LINES,
}

FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table stored as a single file or a folder of files."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream_options(files_per_batch: int) -> dict:
    """Return options for a file stream that ingests every file, regardless of its age on arrival."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(_SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # The braces make the path a glob, which matches a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
