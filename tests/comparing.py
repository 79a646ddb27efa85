"""Helpers for comparing Spark results with DuckDB queries and lists of expected rows."""

import csv
import importlib
import importlib.util
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = (
    "ratings",
    "books",
    "target_list",
    "rating_events",
    "book_changes",
    "rating_lines",
    "book_lines",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(job: Callable) -> str | None:
    """Return the query named after ``job`` in its sibling ``_sql`` module, or None if missing."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return connection


def fetch_rows(data_dir: str, query: str, **extra_tables: pa.Table) -> list[tuple]:
    connection = connect_duckdb(data_dir)
    for name, table in extra_tables.items():
        connection.from_arrow(table).create(name)
    return connection.sql(query).fetchall()


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing trailing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_csv_files(folder: Path | str) -> list[list[list[str]]]:
    """Return the rows of each CSV file in ``folder``, parsed with Python's ``csv`` module."""
    texts = (path.read_text("utf-8") for path in Path(folder).glob("*.csv"))
    return [list(csv.reader(text.splitlines(keepends=True))) for text in texts]


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-14)
    return left == right


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    expected = connect_duckdb(data_dir).sql(query)
    expected_types = [_SPARK_TYPES[str(sql_type)] for sql_type in expected.types]
    assert actual.dtypes == list(zip(expected.columns, expected_types)), (
        actual.dtypes,
        expected.columns,
    )
    assert_same_rows(actual, expected.fetchall())


def assert_job_matches_sql(
    job: Callable, spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run ``job``, assert that it matches its reference SQL and return the result."""
    result = job(spark, data_dir, **options)
    assert_matches_sql(result, data_dir, get_reference_sql(job))
    return result
