"""Null-handling helpers for column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null; unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
