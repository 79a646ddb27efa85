"""Streaming jobs that update a stored result and return it once all available input is processed.

Restarting a job with the same ``output_dir`` resumes from its checkpoint and processes only
new files. Set the trigger interval ``every`` (such as ``"1 minute"``) to keep the job running.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.defaults import LIST_LENGTH, MIN_RATINGS, NEIGHBOURS, TOP_N
from shelfgraph.functions.nulls import all_not_null
from shelfgraph.jobs.updating import open_current_lists
from shelfgraph.operators.catalogue import book_authors, listed_isbns
from shelfgraph.operators.incremental import BookScores
from shelfgraph.operators.support import rating_counts
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources import schemas
from shelfgraph.sources.archive import restore_delivery
from shelfgraph.sources.dataset import FILES_PER_BATCH, read_table, stream_table
from shelfgraph.sources.delimited import Dialect, read_delivery, stream_file_paths
from shelfgraph.sources.keyed_table import KeyedTable
from shelfgraph.sources.sinks import output_folder
from shelfgraph.streaming import popularity
from shelfgraph.streaming.ingest import LandedEvents
from shelfgraph.streaming.runner import consume
from shelfgraph.streaming.sessions import RatingSessions
from shelfgraph.streaming.unlisted import UnlistedRatings, union_feeds


class _Consumer(Protocol):
    def update(self, version: int, events: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def _consume_events(
    spark: SparkSession,
    data_dir: str,
    consumer: _Consumer,
    folder: str,
    files_per_batch: int,
    every: str | None,
) -> DataFrame:
    events = stream_table(spark, data_dir, "rating_events", files_per_batch)
    consume(events, consumer.update, folder, every=every)
    return consumer.read()


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    dialect: Dialect = Dialect(),
    min_ratings: int = MIN_RATINGS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest rating files as they arrive and incrementally update per-book counts.

    Reads from ``delivery_dir``, defaulting to files restored from the ``rating_lines`` archive. Columns
    are matched by header name, and a file missing a required column fails the stream.
    """
    folder = f"{output_folder(spark, output_dir)}/file_counts"
    source_dir = delivery_dir or restore_delivery(
        read_table(spark, data_dir, "rating_lines"),
        schemas.RATINGS,
        f"{folder}/delivery",
    )
    table = KeyedTable(
        spark,
        f"{folder}/counts",
        "isbn string, row_count bigint, rating_count bigint",
        ["isbn"],
    )

    def update_counts(version: int, new_files: DataFrame) -> None:
        ratings = read_delivery(
            spark, [file.path for file in new_files.collect()], schemas.RATINGS, dialect
        )
        table.add_up(
            version, materialize(rating_counts(ratings.filter(all_not_null("isbn"))))
        )

    consume(
        stream_file_paths(spark, source_dir, files_per_batch),
        update_counts,
        folder,
        every=every,
    )
    return table.read().withColumn("popular", F.col("rating_count") >= min_ratings)


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate rating events, flagging late events and quarantining invalid ones."""
    folder = f"{output_folder(spark, output_dir)}/ingest"
    landed_events = LandedEvents(spark, folder, late_after_hours)
    return _consume_events(
        spark, data_dir, landed_events, folder, files_per_batch, every
    )


def stream_book_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each book's rating count and mean as ratings are inserted, updated and deleted."""
    folder = f"{output_folder(spark, output_dir)}/book_scores"
    scores = BookScores(spark, folder)
    scores.load(read_table(spark, data_dir, "ratings"))
    return _consume_events(spark, data_dir, scores, folder, files_per_batch, every)


def stream_popular_books(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit each book once, with the event that brings its rating count to ``min_ratings``."""
    folder = f"{output_folder(spark, output_dir)}/popular_books"
    announcements = popularity.PopularityAnnouncements(spark, folder, min_ratings)
    announcements.load(read_table(spark, data_dir, "ratings"))
    return _consume_events(
        spark, data_dir, announcements, folder, files_per_batch, every
    )


def stream_daily_author_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join incoming ratings to the catalogue and maintain their count and mean per author and day."""
    folder = f"{output_folder(spark, output_dir)}/daily_authors"
    authors = materialize(book_authors(read_table(spark, data_dir, "books")))
    daily_stats = popularity.DailyAuthorRatings(spark, folder, authors)
    return _consume_events(spark, data_dir, daily_stats, folder, files_per_batch, every)


def stream_trending_books(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    top: int = TOP_N,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the most-rated books over a sliding window of ``days`` days with a one-day slide."""
    folder = f"{output_folder(spark, output_dir)}/trending"
    trending = popularity.TrendingBooks(spark, folder, days, top)
    return _consume_events(spark, data_dir, trending, folder, files_per_batch, every)


def approx_heavy_books(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.001,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find heavy-hitter books in the event stream using a fixed-size sketch.

    Returns every book with over 1.5 times ``share`` of the rows, and none with less than ``share``.
    """
    folder = f"{output_folder(spark, output_dir)}/heavy_books"
    heavy_hitters = popularity.HeavyHitterBooks(spark, folder, share)
    return _consume_events(
        spark, data_dir, heavy_hitters, folder, files_per_batch, every
    )


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Group each user's events into sessions to distinguish bulk rating from normal activity."""
    folder = f"{output_folder(spark, output_dir)}/sessions"
    sessions = RatingSessions(spark, folder, gap_minutes)
    return _consume_events(spark, data_dir, sessions, folder, files_per_batch, every)


def stream_unlisted_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    patience_days: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Buffer ratings of uncatalogued books until a catalogue entry arrives, and report the wait times."""
    folder = f"{output_folder(spark, output_dir)}/unlisted"
    catalogue_isbns = materialize(listed_isbns(read_table(spark, data_dir, "books")))
    unlisted = UnlistedRatings(spark, folder, catalogue_isbns, patience_days)
    events = union_feeds(
        stream_table(spark, data_dir, "rating_events", files_per_batch),
        stream_table(spark, data_dir, "book_changes", files_per_batch),
    )
    consume(events, unlisted.update, folder, every=every)
    return unlisted.read()


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    length: int = LIST_LENGTH,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the target users' stored recommendations as rating events arrive."""
    folder = f"{output_folder(spark, output_dir)}/streamed_lists"
    recommendations = open_current_lists(
        spark, data_dir, folder, targets, min_ratings, neighbours, length
    )
    return _consume_events(
        spark, data_dir, recommendations, folder, files_per_batch, every
    )
