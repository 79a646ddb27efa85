"""Output sinks: Parquet tables and CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgraph.plans.scratch import scratch_folder

# Use RFC 4180 quoting so that arbitrary text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new directory in the shared scratch space."""
    return output_dir or scratch_folder(spark, "output")


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` and return a DataFrame that reads from it."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    files: int | None = None,
    order: Sequence[Column | str] = ()
) -> None:
    """Overwrite ``folder`` with CSV files, each with a header row.

    ``files`` sets the number of output files; the default is one per partition. Uses repartition
    rather than coalesce to preserve upstream parallelism.
    """
    if files:
        df = df.repartition(files)
    if order:
        df = df.sortWithinPartitions(*order)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`. Empty strings are read as null."""
    return spark.read.schema(schema).options(multiLine=True, **_CSV_OPTIONS).csv(folder)
