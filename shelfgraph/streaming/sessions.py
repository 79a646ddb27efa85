"""Sessionization of user events. Late events may extend or merge existing sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import all_not_null
from shelfgraph.functions.time import MINUTE, seconds_between, time_bucket
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources.event_log import EventLog
from shelfgraph.sources.keyed_table import KeyedTable

_SESSION_KEYS = ["user_id", "first_at"]


class RatingSessions:
    """Maintains user sessions that end after more than ``gap_minutes`` of inactivity.

    Time buckets are as wide as the gap, so a user's events in one bucket always share a session.
    Events are pre-aggregated by bucket before sorting. This limits skew: the rows one user sends
    to a task are bounded by the time range, regardless of their event count.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        self._gap = gap_minutes * MINUTE
        self._events = EventLog(
            spark,
            f"{folder}/events",
            "event_id bigint, user_id bigint, isbn string, rated_at timestamp_ntz, rated_on date",
            "rated_on",
        )
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            "user_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
            "event_count bigint, book_count bigint",
            _SESSION_KEYS,
        )

    def update(self, version: int, events: DataFrame) -> None:
        valid_events = events.filter(all_not_null("user_id", "rated_at"))
        new_events = self._events.append_new(
            version, valid_events.withColumn("rated_on", F.col("rated_at").cast("date"))
        )
        new_intervals = new_events.groupBy("user_id", self._slot("rated_at")).agg(
            F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")
        )
        merge_cutoff = new_events.agg(
            F.min("rated_at") - F.make_dt_interval(secs=F.lit(self._gap))
        ).scalar()
        existing_sessions = self._sessions.read(
            as_of=version - 1, matching=new_events.select("user_id")
        )
        intervals = new_intervals.select(
            *_SESSION_KEYS, "last_at", F.lit(True).alias("is_new")
        ).union(
            existing_sessions.filter(F.col("last_at") >= merge_cutoff).select(
                *_SESSION_KEYS, "last_at", F.lit(False)
            )
        )
        changed_sessions = materialize(self._unite(intervals))
        superseded_keys = changed_sessions.select(
            "user_id", F.explode("absorbed").alias("first_at")
        )
        self._sessions.delete_and_insert(
            version, superseded_keys, self._count_events(changed_sessions)
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _slot(self, timestamp_col: str) -> Column:
        return time_bucket(F.col(timestamp_col), self._gap)

    def _unite(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into sessions and return those that contain a new interval.

        The ``absorbed`` column lists the start times of the existing sessions merged into each.
        """
        user_window = Window.partitionBy("user_id").orderBy("first_at", "is_new")
        previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "opens", seconds_between(previous_end, F.col("first_at")) > self._gap
            )
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.collect_list(F.when(~F.col("is_new"), F.col("first_at"))).alias(
                    "absorbed"
                ),
                F.bool_or("is_new").alias("has_new"),
            )
            .filter("has_new")
        )

    def _count_events(self, sessions: DataFrame) -> DataFrame:
        """Count events and distinct books per session, reading only the date partitions covered."""
        session_dates = sessions.selectExpr(
            "explode(sequence(date(first_at), date(last_at))) as day"
        )
        partition_dates = set(session_dates.agg(F.collect_set("day")).first()[0])
        events = self._events.read(partition_dates.__contains__).withColumn(
            "slot", self._slot("rated_at")
        )
        buckets = F.explode(F.sequence(self._slot("first_at"), self._slot("last_at")))
        session_buckets = materialize(
            sessions.select(*_SESSION_KEYS, "last_at", buckets.alias("slot"))
        )
        return (
            join_lookup(events, session_buckets, ["user_id", "slot"])
            .groupBy(*_SESSION_KEYS, "last_at")
            .agg(
                F.count("*").alias("event_count"),
                F.count_distinct("isbn").alias("book_count"),
            )
        )
