"""Restore delivered files from their line-level archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import IDS_PER_PARTITION
from shelfgraph.plans.scratch import scratch_folder
from shelfgraph.plans.sizing import estimate_task_count
from shelfgraph.sources import files
from shelfgraph.sources.delimited import Dialect

_LINES_PER_PART = 100_000


def restore_delivery(
    lines_df: DataFrame, schema: StructType, folder: str | None = None
) -> str:
    """Write the data lines unchanged to files with a header row and return the output folder.

    Each partition becomes one file, which avoids a shuffle and keeps a very large source file from
    being written by a single task. The write is skipped if ``folder`` is already fully restored.
    """
    spark = lines_df.sparkSession
    folder = folder or scratch_folder(spark)
    if not files.exists(spark, f"{folder}/_RESTORED"):
        is_first_in_partition = F.monotonically_increasing_id() % IDS_PER_PARTITION == 0
        text = F.concat_ws(
            "\n", F.when(is_first_in_partition, Dialect().header(schema)), "line_text"
        )
        writer = lines_df.filter(F.col("line_no") != 1).select(text).write
        writer.mode("overwrite").option("maxRecordsPerFile", 0).text(folder)
        files.touch(spark, f"{folder}/_RESTORED")
    return folder


def restore_with_own_headers(lines_df: DataFrame, *file_columns: str) -> str:
    """Restore each archived file with its original header, partitioning the output by ``file_columns``.

    Large files are split into parts that repeat the header. A file with no first line gets an empty header.
    """
    folder = scratch_folder(lines_df.sparkSession)
    num_tasks = estimate_task_count(lines_df)
    task_id = F.pmod(
        F.hash(*file_columns, F.expr(f"line_no div {_LINES_PER_PART}")),
        F.lit(num_tasks),
    )
    assigned_df = lines_df.withColumns(
        {"task": task_id, "is_data": F.col("line_no") != 1}
    ).drop("line_no")
    headers_df = assigned_df.filter("not is_data").select(*file_columns, "line_text")
    part_headers_df = join_lookup(
        assigned_df.select(*file_columns, "task").distinct(),
        headers_df,
        file_columns,
        "left",
    )
    combined_df = assigned_df.filter("is_data").unionByName(
        part_headers_df.fillna("", "line_text").withColumn("is_data", F.lit(False))
    )
    sorted_df = combined_df.repartitionById(num_tasks, "task").sortWithinPartitions(
        *file_columns, "is_data"
    )
    writer = sorted_df.select(*file_columns, "line_text").write.partitionBy(
        *file_columns
    )
    writer.option("maxRecordsPerFile", 0).text(folder)
    return folder
