"""Rating feed ingestion: deduplicate events, flag late arrivals and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.functions.ratings import is_valid_rating
from shelfgraph.functions.time import HOUR, seconds_between
from shelfgraph.operators.changes import RATING_FEED
from shelfgraph.sources.event_log import EventLog

_SCHEMA = (
    "event_id bigint, user_id bigint, isbn string, rating int, op string, "
    "rated_at timestamp_ntz, received_at timestamp_ntz, received_on date, status string"
)


class LandedEvents:
    """Maintains the ``landed`` and ``quarantine`` event logs, both partitioned by arrival date."""

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        self._late_after = late_after_hours * HOUR
        self.landed = EventLog(spark, f"{folder}/landed", _SCHEMA, "received_on")
        self.quarantine = EventLog(
            spark, f"{folder}/quarantine", _SCHEMA, "received_on"
        )

    def update(self, version: int, events: DataFrame) -> None:
        delay = seconds_between(F.col("rated_at"), F.col("received_at"))
        status = (
            F.when(~RATING_FEED.usable() | ~is_valid_rating(), "rejected")
            .when(delay > self._late_after, "late")
            .otherwise("ok")
        )
        classified_events = events.withColumns(
            {"received_on": F.col("received_at").cast("date"), "status": status}
        )
        self.landed.append_new(
            version, classified_events.filter(F.col("status") != "rejected")
        )
        self.quarantine.append_new(
            version, classified_events.filter(F.col("status") == "rejected")
        )

    def read(self) -> DataFrame:
        return (
            self.landed.read()
            .union(self.quarantine.read())
            .drop("rated_at", "received_at")
        )
