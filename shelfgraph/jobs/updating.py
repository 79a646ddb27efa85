"""Batch jobs that incrementally update stored tables from the change feeds.

Rerunning a job with the same ``output_dir`` resumes from the existing tables. Merges are
idempotent, so replaying a change has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.defaults import LIST_LENGTH, MIN_RATINGS, NEIGHBOURS
from shelfgraph.jobs.inputs import read_targets
from shelfgraph.operators.changes import BOOK_FEED, RATING_FEED, ChangeFeed, MergedTable
from shelfgraph.operators.erasure import ErasableTables
from shelfgraph.operators.incremental import CurrentRecommendations, FilteredRatings
from shelfgraph.operators.targeted import TargetedRecommender
from shelfgraph.plans.scratch import Workspace
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.sinks import output_folder, write_table

BATCHES = 3


def _merge_change_feed(
    base: DataFrame, changes: DataFrame, feed: ChangeFeed, folder: str, batches: int
) -> DataFrame:
    table = MergedTable(base.sparkSession, folder, feed)
    table.load(base)
    write_table(changes.filter(~feed.usable()), f"{folder}_unusable")
    for batch in feed.split(changes, batches):
        with Workspace(base.sparkSession):
            table.merge(table.version + 1, batch)
    return table.read()


def merge_rating_events(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored ratings and quarantine invalid events."""
    ratings = read_table(spark, data_dir, "ratings")
    events = read_table(spark, data_dir, "rating_events")
    folder = f"{output_folder(spark, output_dir)}/merged_ratings"
    return _merge_change_feed(ratings, events, RATING_FEED, folder, batches)


def merge_book_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply upserts and deletes from the change feed to the stored catalogue."""
    books = read_table(spark, data_dir, "books")
    changes = read_table(spark, data_dir, "book_changes")
    folder = f"{output_folder(spark, output_dir)}/merged_books"
    return _merge_change_feed(books, changes, BOOK_FEED, folder, batches)


def refresh_filtered_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored filtered ratings, adding or removing books as they cross ``min_ratings``."""
    filtered = FilteredRatings(
        spark, f"{output_folder(spark, output_dir)}/filtered_ratings", min_ratings
    )
    with Workspace(spark):
        filtered.load(read_table(spark, data_dir, "ratings"))
        filtered.update(
            filtered.version + 1, read_table(spark, data_dir, "rating_events")
        )
    return filtered.read()


def open_current_lists(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    targets: Sequence[str] | None,
    min_ratings: int,
    neighbours: int,
    length: int,
) -> CurrentRecommendations:
    """Load the target users' recommendations from ``folder``, building them from the ratings if absent."""
    books = read_table(spark, data_dir, "books")
    target_users = read_targets(spark, data_dir, targets)

    def recommend(ratings: DataFrame) -> DataFrame:
        recommender = TargetedRecommender(
            ratings, target_users, min_ratings=min_ratings, neighbours=neighbours
        )
        return recommender.lists(books, length)

    recommendations = CurrentRecommendations(spark, folder, recommend)
    recommendations.load(read_table(spark, data_dir, "ratings"))
    return recommendations


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    length: int = LIST_LENGTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh stored recommendations from rating events and return additions, removals and rank changes."""
    folder = f"{output_folder(spark, output_dir)}/refreshed_lists"
    recommendations = open_current_lists(
        spark, data_dir, folder, targets, min_ratings, neighbours, length
    )
    version = recommendations.version + 1
    with Workspace(spark):
        recommendations.update(version, read_table(spark, data_dir, "rating_events"))
    return recommendations.moves(version)


def erase_users(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase users from the stored ratings, filtered ratings and neighbour lists, and return the updated lists.

    ``users`` defaults to the target list. Their rows are purged from every file the job wrote,
    including intermediate files. Erasing the same users again is a no-op.
    """
    tables = ErasableTables(
        spark, f"{output_folder(spark, output_dir)}/erasable", min_ratings, neighbours
    )
    with Workspace(spark) as workspace:
        tables.open(read_table(spark, data_dir, "ratings"))
        return workspace.keep(tables.erase(read_targets(spark, data_dir, users)))
