"""Shared input readers for jobs that load from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.graph.rating_graph import RatingGraph, partition_edges_by_user
from shelfgraph.operators.evaluation import later_ratings
from shelfgraph.operators.support import filter_ratings_by_support, aggregate_user_books
from shelfgraph.operators.targeted import targets_from_text
from shelfgraph.plans.scratch import Workspace
from shelfgraph.sources.dataset import read_table


def read_filtered_ratings(
    spark: SparkSession, data_dir: str, min_ratings: int
) -> DataFrame:
    """Read ratings with a non-null user ID for books with at least ``min_ratings`` ratings."""
    return filter_ratings_by_support(
        read_table(spark, data_dir, "ratings"), min_ratings
    )


def read_user_book_pairs(
    spark: SparkSession, data_dir: str, min_ratings: int
) -> DataFrame:
    """Aggregate the filtered ratings to one row per user-book pair and materialize the result."""
    with Workspace(spark) as workspace:
        return workspace.keep(
            aggregate_user_books(read_filtered_ratings(spark, data_dir, min_ratings))
        )


def read_graph(spark: SparkSession, data_dir: str, min_ratings: int) -> RatingGraph:
    """Build a graph from the filtered ratings. Use the result as a context manager."""
    return RatingGraph.of(read_filtered_ratings(spark, data_dir, min_ratings))


def read_graph_by_user(
    spark: SparkSession, data_dir: str, min_ratings: int
) -> RatingGraph:
    """Build the rating graph with edges partitioned by user, for message passing over its ``parts``."""
    return RatingGraph(
        partition_edges_by_user(read_filtered_ratings(spark, data_dir, min_ratings))
    )


def read_targets(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None
) -> DataFrame:
    """Return ``user_ids`` as a DataFrame, or read the ``target_list`` table if it is ``None``."""
    if user_ids is None:
        return read_table(spark, data_dir, "target_list")
    return targets_from_text(spark, user_ids)


def read_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout set: event feed ratings for user-book pairs absent from the ratings table."""
    events = read_table(spark, data_dir, "rating_events")
    return later_ratings(events, read_table(spark, data_dir, "ratings"))
