"""Compare target users' recommendations across minimum rating count thresholds, using shared scans."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.operators.catalogue import filter_catalogued
from shelfgraph.operators.crowds import Crowds
from shelfgraph.operators.overlap import build_user_links, user_neighbours_by_join
from shelfgraph.operators.support import popular_books, aggregate_user_books
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import top_per_group
from shelfgraph.plans.scratch import materialize

_TRIAL_KEYS = ["min_ratings", "user_id"]
_SIZE_COLUMNS = [
    "history_rows",
    "neighbours",
    "candidates",
    "recommendations",
    "same_neighbours",
    "same_books",
]


def _aggregate_stage_sizes(*stages: DataFrame) -> DataFrame:
    """Return the summed size columns and top-ranked book per trial. Each stage supplies some of the columns."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stages)
    size_sums = (null_to_zero(F.sum(name)).alias(name) for name in _SIZE_COLUMNS)
    by_trial = combined.groupBy("min_ratings", F.col("user_id").alias("target_user_id"))
    return by_trial.agg(
        *size_sums, F.expr("max(if(place = 1, isbn, null)) as top_isbn")
    )


def measure_min_ratings_impact(
    ratings: DataFrame,
    books: DataFrame,
    targets: DataFrame,
    thresholds: Sequence[int],
    *,
    usual: int,
    neighbours: int,
    min_support: int,
    length: int,
) -> DataFrame:
    """Return stage sizes per threshold and target, and the overlap with the baseline threshold ``usual``."""
    all_thresholds = sorted({usual, *thresholds})
    book_counts = materialize(
        popular_books(ratings, all_thresholds[0]).selectExpr(
            "isbn", "rating_count as book_ratings"
        )
    )
    targets = materialize(
        targets.filter(all_not_null("user_id")).select("user_id").distinct()
    )

    def get_user_books(lookup_keys: DataFrame) -> DataFrame:
        matched_ratings = join_lookup(
            ratings.filter(all_not_null("user_id", "isbn")),
            lookup_keys.distinct(),
            lookup_keys.columns,
            "left_semi",
        )
        return materialize(aggregate_user_books(matched_ratings))

    def explode_thresholds(df: DataFrame) -> DataFrame:
        return df.withColumn("min_ratings", F.explode(F.lit(all_thresholds)))

    def filter_by_threshold(df: DataFrame) -> DataFrame:
        return join_lookup(df, book_counts, "isbn").filter(
            "book_ratings >= min_ratings"
        )

    target_books = materialize(
        filter_by_threshold(explode_thresholds(get_user_books(targets)))
    )
    co_reader_books = get_user_books(target_books.select("isbn"))
    high_degree = Crowds.find(build_user_links(co_reader_books))
    nearest = materialize(
        user_neighbours_by_join(
            target_books, co_reader_books, high_degree, neighbours, asker=_TRIAL_KEYS
        )
    )

    neighbour_books = get_user_books(nearest.selectExpr("similar_user_id as user_id"))
    scored = (
        join_lookup(
            neighbour_books.withColumnRenamed("user_id", "similar_user_id"),
            nearest,
            "similar_user_id",
        )
        .groupBy(*_TRIAL_KEYS, "isbn")
        .agg(
            F.expr("try_divide(sum(rating_sum), sum(rating_count)) as mean"),
            F.expr("sum(rating_count) as support"),
        )
        .filter(F.col("support") >= min_support)
    )
    candidates = materialize(
        filter_by_threshold(scored).join(
            target_books, [*_TRIAL_KEYS, "isbn"], "left_anti"
        )
    )
    recommendations = top_per_group(
        filter_catalogued(candidates, books),
        _TRIAL_KEYS,
        [F.desc("mean"), "isbn"],
        length,
    )

    def build_stage_metrics(
        df: DataFrame, item_col: str, size_col: str, overlap_col: str
    ) -> DataFrame:
        baseline_count = F.count_if(F.col("min_ratings") == usual).over(
            Window.partitionBy("user_id", item_col)
        )
        return df.select(
            *_TRIAL_KEYS,
            item_col,
            "place",
            F.lit(1).alias(size_col),
            baseline_count.alias(overlap_col),
        )

    summary = _aggregate_stage_sizes(
        explode_thresholds(targets),
        target_books.selectExpr(*_TRIAL_KEYS, "copies as history_rows"),
        build_stage_metrics(
            nearest, "similar_user_id", "neighbours", "same_neighbours"
        ),
        candidates.selectExpr(*_TRIAL_KEYS, "1 as candidates"),
        build_stage_metrics(recommendations, "isbn", "recommendations", "same_books"),
    )
    return summary.filter(F.col("min_ratings").isin(*thresholds))
