"""Snapshots of the top books by PageRank as of the end of each week in the change feed.

Multiple weeks are ranked in one pass over the ratings: each row has a bitmask of the weeks in
which it was active, and each aggregate is computed once per bit.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgraph.defaults import MIN_RATINGS, TOP_N
from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.functions.ties import tie_key
from shelfgraph.graph.pagerank import OneWayScale, RankSettings
from shelfgraph.operators.changes import RATING_FEED
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.plans.joins import join_for_reuse, join_lookup
from shelfgraph.plans.ordering import first_per_group, top_per_group
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources import files

WEEKS_PER_PASS = 16


def _week_received() -> Column:
    return F.trunc(F.col("received_at").cast("date"), "week")


def get_event_weeks(events: DataFrame) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks in which events were received."""
    return sorted(events.agg(F.collect_set(_week_received())).first()[0])


def _clear_bits(mask: Column, bits_to_clear: Column) -> Column:
    return mask.bitwiseAND(F.bitwise_not(null_to_zero(bits_to_clear)))


def _has_week_bit(bit: int) -> Column:
    return F.col("weeks").bitwiseAND(1 << bit) != 0


def _build_bitmask(conditions: Iterable[Column]) -> Column:
    """Build a bitmask with bit ``i`` set when condition ``i`` is true."""
    return sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )


def _build_week_masks(
    ratings: DataFrame, events: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Union base ratings and upserts, setting bit ``i`` of ``weeks`` on rows active at the end of ``weeks[i]``.

    An event is active in a week if it is the latest event for its key received (``known``) by the week's
    end. A base row is active until any event for its key is received.
    """
    keys = RATING_FEED.keys
    latest_first = RATING_FEED.latest_first()
    columns = [*keys, "rating", "weeks"]
    received_mask = _build_bitmask(_week_received() <= week for week in weeks)
    valid_events = events.filter(RATING_FEED.usable()).withColumn(
        "known", received_mask
    )
    # Deduplicate to one event per key and week to keep the window partitions small.
    latest_events = materialize(
        first_per_group(valid_events, [*keys, "known"], latest_first)
    )

    newer_window = (
        Window.partitionBy(*keys)
        .orderBy(*latest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    feed_rows = latest_events.withColumn(
        "weeks", _clear_bits(F.col("known"), F.bit_or("known").over(newer_window))
    )
    feed_rows = materialize(
        feed_rows.filter(F.col("op") == RATING_FEED.put).select(*columns)
    )

    superseded = materialize(
        latest_events.groupBy(*keys).agg(F.bit_or("known").alias("replaced"))
    )
    active_mask = _clear_bits(F.lit((1 << len(weeks)) - 1), F.col("replaced"))
    base_rows = join_for_reuse(ratings, superseded, keys, "left").withColumn(
        "weeks", active_mask
    )
    return base_rows.select(*columns).union(feed_rows)


def _filter_popular_by_week(df: DataFrame, bits: range, min_ratings: int) -> DataFrame:
    """Drop null user ids and restrict each row's mask to weeks when its book had at least ``min_ratings``."""
    popular_mask = _build_bitmask(
        F.count_if(_has_week_bit(bit)) >= min_ratings for bit in bits
    )
    book_masks = (
        df.filter(all_not_null("rating"))
        .groupBy("isbn")
        .agg(popular_mask.alias("popular"))
    )
    filtered = join_for_reuse(
        df.filter(all_not_null("user_id")),
        materialize(book_masks.filter("popular > 0")),
        "isbn",
    )
    return filtered.selectExpr("user_id", "isbn", "weeks & popular as weeks")


def _ranks_by_week(
    edges: DataFrame, weeks: Sequence[date], settings: RankSettings
) -> DataFrame:
    """Compute one-way PageRank from weekly degrees and inflows, returning ``week_start, isbn, pagerank``."""
    bits = range(len(weeks))
    degrees = (F.count_if(_has_week_bit(bit)).alias(f"degree_{bit}") for bit in bits)
    users = materialize(edges.groupBy("user_id").agg(*degrees))
    contributions = (
        F.when(_has_week_bit(bit), F.try_divide(F.lit(1), f"degree_{bit}"))
        for bit in bits
    )
    inflows = (
        F.sum(contribution).alias(f"inflow_{bit}")
        for bit, contribution in enumerate(contributions)
    )
    books = materialize(
        join_lookup(edges, users, "user_id").groupBy("isbn").agg(*inflows)
    )
    user_counts = users.selectExpr(
        *(f"count_if(degree_{bit} > 0)" for bit in bits)
    ).first()
    book_counts = books.selectExpr(*(f"count(inflow_{bit})" for bit in bits)).first()

    def build_rank_struct(bit: int) -> Column:
        scale = OneWayScale(
            settings, user_counts[bit], user_counts[bit], book_counts[bit]
        )
        rank = scale.rank(F.col(f"inflow_{bit}"))
        return F.struct(
            F.lit(weeks[bit]).alias("week_start"), "isbn", rank.alias("pagerank")
        )

    return books.select(F.inline(F.array(*map(build_rank_struct, bits)))).filter(
        all_not_null("pagerank")
    )


def weekly_top_books(
    ratings: DataFrame,
    events: DataFrame,
    weeks: Sequence[date],
    *,
    min_ratings: int = MIN_RATINGS,
    settings: RankSettings = RankSettings(),
    count: int = TOP_N,
) -> DataFrame:
    """Return the top books as ``week_start, isbn, pagerank, place`` for up to ``WEEKS_PER_PASS`` weeks."""
    edges = _filter_popular_by_week(
        _build_week_masks(ratings, events, weeks), range(len(weeks)), min_ratings
    )
    order = [tie_key("pagerank").desc(), "isbn"]
    return top_per_group(
        _ranks_by_week(edges, weeks, settings), ["week_start"], order, count
    )


class RankHistory:
    """A Parquet table partitioned by ``week_start``, with a completion marker per partition."""

    _SCHEMA = "isbn string, pagerank double, place int, week_start date"
    _PREFIX = "week_start="

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def weeks(self) -> list[date]:
        """Return the weeks whose partitions are marked complete."""
        return [
            date.fromisoformat(name.removeprefix(self._PREFIX))
            for name in files.list_names(self._spark, self._folder)
            if files.exists(self._spark, f"{self._folder}/{name}/_COMPLETE")
        ]

    def write(
        self, ratings: DataFrame, events: DataFrame, weeks: Iterable[date], **options
    ) -> None:
        """Rank ``weeks`` and overwrite only their partitions; ``options`` are passed to :func:`weekly_top_books`."""
        weeks = sorted(weeks)
        for start in range(0, len(weeks), WEEKS_PER_PASS):
            week_batch = weeks[start : start + WEEKS_PER_PASS]
            top_books = materialize(
                weekly_top_books(ratings, events, week_batch, **options)
            )
            run_concurrently(
                self._spark,
                *(partial(self._write_week, top_books, week) for week in week_batch),
            )

    def _write_week(self, top_books: DataFrame, week: date) -> None:
        week_rows = top_books.filter(F.col("week_start") == week).drop("week_start")
        week_rows.write.mode("overwrite").parquet(self._path(week))
        files.touch(self._spark, f"{self._path(week)}/_COMPLETE")

    def read(self) -> DataFrame:
        partition_paths = [self._path(week) for week in self.weeks()]
        df = files.read_partitions(
            self._spark, self._folder, partition_paths, self._SCHEMA
        )
        return df.select("week_start", "isbn", "pagerank", "place")

    def _path(self, week: date) -> str:
        return f"{self._folder}/{self._PREFIX}{week}"
