"""Jobs that ingest delivered files into typed tables and export the catalogue to CSV."""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph.operators.catalogue import with_rating_count
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.reporting import log_metrics
from shelfgraph.sources import schemas
from shelfgraph.sources.archive import restore_delivery, restore_with_own_headers
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.delimited import Delivery, Dialect, read_delivery
from shelfgraph.sources.sinks import output_folder, read_csv, write_csv, write_table

_LISTINGS = StructType(
    [field for field in schemas.BOOKS if field.name not in schemas.OPTIONAL_COLUMNS]
)

_ORIGIN = ("source_table", "file_id")
_RESTORED_PATH = r"/source_table=(\w+)/file_id=(-?\d+)/"


def _save_loaded(parsed: DataFrame, table_dir: str) -> DataFrame:
    malformed_lines = parsed.filter("malformed").select("line_text")
    table, _ = run_concurrently(
        parsed.sparkSession,
        lambda: write_table(parsed.drop("file", "line_text"), table_dir),
        lambda: malformed_lines.write.mode("overwrite").text(f"{table_dir}_malformed"),
    )
    return table


def load_delivery(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    table_dir: str,
    dialect: Dialect = Dialect(),
    max_malformed: int | None = None,
) -> DataFrame:
    """Parse the files in ``folder`` with ``schema`` and overwrite the table in ``table_dir``.

    Columns are matched by header name. Malformed rows are kept and flagged ``malformed``; their raw text
    is written to ``<table_dir>_malformed``. If their count exceeds ``max_malformed`` or a file is missing
    a required column, the delivery is rejected and the existing table is left unchanged.
    """
    parsed = read_delivery(spark, folder, schema, dialect)
    if (
        max_malformed is not None
        and (malformed_count := parsed.filter("malformed").count()) > max_malformed
    ):
        raise ValueError(
            f"{folder} has {malformed_count} malformed lines, but only {max_malformed} are allowed"
        )
    return _save_loaded(parsed, table_dir)


def load_rating_files(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    dialect: Dialect = Dialect(),
    max_malformed: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load delivered rating files into a typed table, keeping ISBNs as strings.

    Reads from ``delivery_dir`` if given, otherwise restores the files archived in ``rating_lines``.
    """
    schema = schemas.RATINGS
    input_dir = delivery_dir or restore_delivery(
        read_table(spark, data_dir, "rating_lines"), schema
    )
    table_dir = f"{output_folder(spark, output_dir)}/ratings.parquet"
    return load_delivery(spark, input_dir, schema, table_dir, dialect, max_malformed)


def load_catalogue_files(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    dialect: Dialect = Dialect(),
    max_malformed: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load delivered catalogue files into a typed table, preserving text fields verbatim.

    Reads from ``delivery_dir`` if given, otherwise restores the files archived in ``book_lines``.
    """
    schema = schemas.BOOKS
    input_dir = delivery_dir or restore_delivery(
        read_table(spark, data_dir, "book_lines"), schema
    )
    table_dir = f"{output_folder(spark, output_dir)}/books.parquet"
    return load_delivery(spark, input_dir, schema, table_dir, dialect, max_malformed)


def _restore_both_archives(spark: SparkSession, data_dir: str) -> str:
    archives = (
        read_table(spark, data_dir, table).withColumn("source_table", F.lit(table))
        for table in ("rating_lines", "book_lines")
    )
    return restore_with_own_headers(reduce(DataFrame.union, archives), *_ORIGIN)


def _map_to_source_files(df: DataFrame) -> DataFrame:
    """Replace ``file`` with the ``source_table`` and ``file_id`` parsed from its path.

    Files not restored from an archive get their path as ``source_table`` and a null ``file_id``.
    """
    table, file_id = (
        F.nullif(F.regexp_extract("file", _RESTORED_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    lineage_cols = F.coalesce(table, "file"), file_id.try_cast("long")
    return df.withColumns(dict(zip(_ORIGIN, lineage_cols))).drop("file")


def _reject_unknown_files(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Log files that match neither the ratings nor the catalogue schema, and return one row per file."""
    rejected_files = {
        file: list(layout.headings)
        for layout, files in delivery.layouts.items()
        if layout.lacks(schemas.RATINGS) and layout.lacks(_LISTINGS)
        for file in files
    }
    for file, headers in rejected_files.items():
        log_metrics("refused file", file=file, headings=headers)
    df = spark.createDataFrame(
        pa.table({"file": pa.array(list(rejected_files), pa.string())})
    )
    return (
        _map_to_source_files(df)
        .distinct()
        .withColumns({"kind": F.lit("refused"), "malformed": F.lit(True)})
    )


def load_delivery_by_heading(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    dialect: Dialect = Dialect(),
    output_dir: str | None = None,
) -> DataFrame:
    """Load a mixed delivery, routing each file to the ratings or catalogue table by its header.

    A file matching neither schema is logged and produces one row of kind ``refused``. Reads from
    ``delivery_dir`` if given, recording file paths in ``source_table``; otherwise restores all archived files.
    """
    delivery = Delivery(
        spark, delivery_dir or _restore_both_archives(spark, data_dir), dialect
    )
    output_root = output_folder(spark, output_dir)

    def load_table(
        kind: str, schema: StructType, exclude_schema: StructType | None = None
    ) -> DataFrame:
        parsed = delivery.read(schema, exclude_schema)
        _save_loaded(parsed, f"{output_root}/{kind}.parquet")
        return _map_to_source_files(parsed).withColumn("kind", F.lit(kind))

    loaded = run_concurrently(
        spark,
        lambda: load_table("ratings", schemas.RATINGS),
        lambda: load_table("books", _LISTINGS, exclude_schema=schemas.RATINGS),
    )
    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        loaded,
        _reject_unknown_files(spark, delivery),
    )
    return df.select(
        *_ORIGIN, "kind", *schemas.RATINGS.names, "title", "author", "malformed"
    )


def export_catalogue_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    files: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the catalogue with rating counts to CSV and return the rows read back from the export."""
    catalogue = read_table(spark, data_dir, "books").select("isbn", "title", "author")
    catalogue_with_counts = with_rating_count(
        catalogue, read_table(spark, data_dir, "ratings")
    )
    export_dir = f"{output_folder(spark, output_dir)}/catalogue"
    write_csv(catalogue_with_counts, export_dir, files=files)
    return read_csv(spark, export_dir, catalogue_with_counts.schema)
