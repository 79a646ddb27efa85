"""Streaming aggregations of the rating feed for popular, trending and heavy-hitter books."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.defaults import MIN_RATINGS, TOP_N
from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.operators.support import rating_counts
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import top_overall, top_per_group
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources.event_log import EventLog
from shelfgraph.sources.keyed_table import KeyedTable


def _is_valid_rate_event() -> Column:
    return (F.col("op") == "rate") & all_not_null("isbn", "rating")


class _DailyTotals:
    """Deduplicates ratings across batches and aggregates the new ones by day and book."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "event_id bigint, isbn string, rating int, rated_on date"
        self._seen = EventLog(spark, f"{folder}/events", schema, "rated_on")

    def of_new(self, version: int, events: DataFrame) -> DataFrame:
        valid_events = events.filter(_is_valid_rate_event() & all_not_null("rated_at"))
        new_events = self._seen.append_new(
            version, valid_events.withColumn("rated_on", F.col("rated_at").cast("date"))
        )
        return new_events.groupBy("rated_on", "isbn").agg(
            F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
        )


class PopularityAnnouncements:
    """Records one announcement per book when incoming ratings bring its count to ``min_ratings``.

    State holds only the earliest events each book needs to reach the threshold. This deduplicates
    redeliveries and allows an announcement to be corrected if an earlier event arrives in a later
    batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_ratings: int = MIN_RATINGS
    ) -> None:
        self._min_ratings = min_ratings
        count_schema = "isbn string, stored_count bigint"
        event_schema = f"{count_schema}, event_id bigint, reached_at timestamp_ntz"
        self._stored = KeyedTable(
            spark, f"{folder}/stored_counts", count_schema, ["isbn"]
        )
        self._earliest = KeyedTable(
            spark, f"{folder}/earliest", f"{event_schema}, place int", ["isbn"]
        )
        self._announcements = KeyedTable(
            spark, f"{folder}/announcements", event_schema, ["isbn"]
        )

    def load(self, ratings: DataFrame) -> None:
        self._stored.replace(
            0, rating_counts(ratings).withColumnRenamed("rating_count", "stored_count")
        )

    def update(self, version: int, events: DataFrame) -> None:
        ratings = events.filter(_is_valid_rate_event()).selectExpr(
            "isbn", "event_id", "received_at as reached_at"
        )
        candidate_events = materialize(
            join_lookup(ratings, self._stored.read(), "isbn", "left")
            .withColumn("stored_count", null_to_zero("stored_count"))
            .filter(F.col("stored_count") < self._min_ratings)
        )
        affected_isbns = candidate_events.select("isbn")
        previous_events = self._earliest.read(
            as_of=version - 1, matching=affected_isbns
        ).drop("place")
        running_count = F.col("stored_count") + F.col("place")
        ranked = top_per_group(
            previous_events.unionByName(candidate_events).distinct(),
            ["isbn"],
            ["reached_at", "event_id"],
            self._min_ratings,
        )
        self._earliest.upsert(
            version, ranked.filter(running_count <= self._min_ratings)
        )
        threshold_events = (
            self._earliest.written_by(version)
            .filter(running_count == self._min_ratings)
            .drop("place")
        )
        existing_announcements = self._announcements.read(
            as_of=version - 1, matching=affected_isbns
        )
        self._announcements.upsert(
            version, threshold_events.subtract(existing_announcements)
        )

    def read(self) -> DataFrame:
        return self._announcements.read()


class DailyAuthorRatings:
    """Aggregates ratings by author and day. Late events update the totals for their event date."""

    def __init__(self, spark: SparkSession, folder: str, authors: DataFrame) -> None:
        self._authors = authors
        self._totals = _DailyTotals(spark, folder)
        schema = "rated_on date, author string, rating_count bigint, rating_sum bigint"
        self._figures = KeyedTable(
            spark, f"{folder}/figures", schema, ["rated_on", "author"]
        )

    def update(self, version: int, events: DataFrame) -> None:
        book_totals = self._totals.of_new(version, events)
        self._figures.add_up(
            version, join_lookup(book_totals, self._authors, "isbn").drop("isbn")
        )

    def read(self) -> DataFrame:
        return self._figures.read().selectExpr(
            "rated_on",
            "author",
            "rating_count",
            "rating_sum / rating_count as avg_rating",
        )


class TrendingBooks:
    """Ranks the most rated books in sliding windows of ``days`` days, starting each midnight.

    Counts never decrease, so a window's new top N can only come from its previous top N and the
    books updated by the batch. No other books are read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, top: int = TOP_N
    ) -> None:
        self._days, self._top = days, top
        self._totals = _DailyTotals(spark, folder)
        schema = "window_start date, isbn string, rating_count bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["window_start", "isbn"]
        )
        self._rankings = KeyedTable(
            spark, f"{folder}/rankings", f"{schema}, place int", ["window_start"]
        )

    def update(self, version: int, events: DataFrame) -> None:
        window_starts = F.explode(
            F.array(*(F.date_sub("rated_on", offset) for offset in range(self._days)))
        )
        count_deltas = self._totals.of_new(version, events).select(
            window_starts.alias("window_start"), "isbn", "rating_count"
        )
        self._counts.add_up(version, count_deltas)
        updated_counts = self._counts.written_by(version)
        previous_rankings = self._rankings.read(
            as_of=version - 1, matching=updated_counts.select("window_start")
        )
        candidates = (
            updated_counts.union(previous_rankings.drop("place"))
            .groupBy("window_start", "isbn")
            .agg(F.max("rating_count").alias("rating_count"))
        )
        order = [F.desc("rating_count"), "isbn"]
        self._rankings.upsert(
            version, top_per_group(candidates, ["window_start"], order, self._top)
        )

    def read(self) -> DataFrame:
        return self._rankings.read()


class HeavyHitterBooks:
    """A mergeable Misra-Gries summary (Agarwal et al., 2012) of the feed's row count per book.

    It holds at most ``2 / share`` counters, so each estimate undercounts by less than ``share / 2``
    of all rows. The row with a null isbn stores the total row count.
    """

    def __init__(self, spark: SparkSession, folder: str, share: float = 0.001) -> None:
        self._share = share
        self._counters = round(2 / share)
        self.summary = KeyedTable(
            spark, f"{folder}/summary", "isbn string, row_count bigint", ["isbn"]
        )

    def update(self, version: int, events: DataFrame) -> None:
        book_and_total_keys = F.explode(F.array("isbn", F.lit(None))).alias("isbn")
        increments = events.filter(all_not_null("isbn")).select(
            book_and_total_keys, F.lit(1).alias("row_count")
        )
        merged = (
            increments.union(self.summary.read(as_of=version - 1))
            .groupBy("isbn")
            .agg(F.sum("row_count").alias("row_count"))
        )
        # The total row sorts first; the first counter beyond capacity determines the decrement.
        overflow_rank = self._counters + 2
        top_counts = materialize(
            top_overall(merged, [F.desc("row_count"), "isbn"], overflow_rank)
        )
        decrement = (
            top_counts.filter(F.col("place") == overflow_rank)
            .agg(null_to_zero(F.max("row_count")))
            .scalar()
        )
        adjusted_count = F.col("row_count") - F.when(
            all_not_null("isbn"), decrement
        ).otherwise(0)
        self.summary.replace(
            version,
            top_counts.withColumn("row_count", adjusted_count).filter("row_count > 0"),
        )

    def read(self) -> DataFrame:
        """Return the books whose estimated count is at least ``share`` of all rows."""
        summary = self.summary.read()
        total_count = summary.agg(F.max("row_count")).scalar()
        return summary.filter(
            all_not_null("isbn") & (F.col("row_count") >= self._share * total_count)
        )
