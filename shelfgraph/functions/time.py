"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(19, 6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_seconds`` that contains ``timestamp``."""
    return F.floor(
        seconds_between(F.expr("timestamp_ntz'1970-01-01'"), timestamp) / bucket_seconds
    ).cast("long")
