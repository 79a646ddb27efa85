"""Size estimates for choosing between broadcast and shuffle joins and for setting task counts."""

import math

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_TASK = 32 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: the file size for materialized tables, pessimistic for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the size of the largest table that ``df`` scans, before column pruning."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``frame`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_task_count(
    df: DataFrame, *, growth: int = 1, concurrent_jobs: int = 1
) -> int:
    """Estimate a task count for a materialized table that uses all cores without oversized partitions.

    ``growth`` is the number of output rows per input row; ``concurrent_jobs`` such jobs share the cores.
    """
    spark = df.sparkSession
    tasks_by_size = min(
        estimated_bytes(df) * growth / _BYTES_PER_TASK, shuffle_partitions(spark)
    )
    return math.ceil(
        max(get_default_parallelism(spark) / concurrent_jobs, tasks_by_size)
    )
