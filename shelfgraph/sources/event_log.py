"""An append-only Parquet table of deduplicated events, partitioned by day.

A redelivered event is an exact duplicate, so it belongs to the same day. New events are therefore
deduplicated against only the partitions they touch: no state accumulates on the executors, and no
watermark limits how late a duplicate may arrive.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.sizing import estimate_task_count
from shelfgraph.sources import files


class EventLog:
    """Events keyed by ``event_id`` and partitioned as ``<day column>=<date>/batch=<number>``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, day_column: str
    ) -> None:
        self._spark = spark
        self.folder = folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._day = day_column

    def read(self, day_filter: Callable[[date], bool] = lambda day: True) -> DataFrame:
        """Read the events for days that pass ``day_filter``; other partitions are pruned before file listing."""
        return self._scan(day_filter).select(*self._columns)

    def append_new(self, batch_id: int, events_df: DataFrame) -> DataFrame:
        """Deduplicate events against earlier batches, then append and return the new ones.

        Replaying a batch returns the same events and overwrites only that batch's partitions.
        """
        events_df = events_df.select(*self._columns)
        if files.exists(self._spark, self.folder):
            days, min_event_id, max_event_id = events_df.agg(
                F.collect_set(self._day), F.min("event_id"), F.max("event_id")
            ).first()
            existing_df = self._scan(set(days).__contains__).filter(
                (F.col("batch") < batch_id)
                & F.col("event_id").between(min_event_id, max_event_id)
            )
            events_df = events_df.distinct().join(
                existing_df.select("event_id"), "event_id", "left_anti"
            )
        new_events_df = materialize(events_df.distinct())
        (
            new_events_df.repartitionByRange(
                estimate_task_count(new_events_df), self._day, "event_id"
            )
            .withColumn("batch", F.lit(batch_id))
            .write.partitionBy(self._day, "batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder)
        )
        return new_events_df

    def _scan(self, day_filter: Callable[[date], bool]) -> DataFrame:
        prefix = f"{self._day}="
        folders = [
            f"{self.folder}/{name}"
            for name in files.list_names(self._spark, self.folder)
            if name.startswith(prefix)
            and day_filter(date.fromisoformat(name.removeprefix(prefix)))
        ]
        schema = f"{self._schema}, batch bigint"
        return files.read_partitions(self._spark, self.folder, folders, schema)
