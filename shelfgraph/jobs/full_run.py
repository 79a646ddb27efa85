"""End-to-end batch pipeline: read raw input files and write top books, top users and recommendations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph import defaults
from shelfgraph.graph.pagerank import OneWayRanks, RankSettings
from shelfgraph.jobs.inputs import read_targets
from shelfgraph.jobs.ranking import save_top_books, save_top_users
from shelfgraph.jobs.recommending import first_recommendations, save_recommendations
from shelfgraph.operators import support
from shelfgraph.operators.targeted import (
    ALREADY_FILTERED,
    TARGET,
    TargetedRecommender,
    compute_coverage_metrics,
)
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.plans.scratch import materialize
from shelfgraph.reporting import Stopwatch, log_metrics
from shelfgraph.sources import schemas
from shelfgraph.sources.archive import restore_delivery
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.delimited import Dialect, read_delivery
from shelfgraph.sources.sinks import output_folder, write_csv


@dataclass(frozen=True)
class RunSettings:
    min_ratings: int = defaults.MIN_RATINGS
    reset: float = defaults.RESET_PROBABILITY
    iterations: int = defaults.ITERATIONS
    top: int = defaults.TOP_N
    neighbours: int = defaults.NEIGHBOURS
    min_support: int = defaults.MIN_SUPPORT
    length: int = defaults.LIST_LENGTH
    dialect: Dialect = Dialect()


@dataclass(frozen=True)
class RunResult:
    """Pipeline outputs, with count metrics in ``figures`` and per-stage durations in ``seconds``."""

    top_books: DataFrame
    top_users: DataFrame
    recommendations: DataFrame
    figures: dict[str, int]
    seconds: dict[str, float]

    def combined(self) -> DataFrame:
        """Union all outputs into one DataFrame, filling missing columns with nulls."""
        column_mapping = {TARGET: "user_id", "pagerank": "score", "avg_rating": "score"}

        def label_result(name: str, df: DataFrame) -> DataFrame:
            return df.withColumnsRenamed(column_mapping).withColumn(
                "result_name", F.lit(name)
            )

        return (
            label_result("top_books", self.top_books)
            .unionByName(
                label_result("top_users", self.top_users), allowMissingColumns=True
            )
            .unionByName(
                label_result("recommendations", self.recommendations),
                allowMissingColumns=True,
            )
            .select(
                "result_name",
                "user_id",
                "isbn",
                "title",
                "author",
                "score",
                "rating_count",
            )
        )


def _load_input_table(
    spark: SparkSession, folder: str, schema: StructType, dialect: Dialect
) -> tuple[DataFrame, int]:
    """Return a materialized input table, pruned to the required columns, and its row count."""
    required_cols = [
        name for name in schema.names if name not in schemas.OPTIONAL_COLUMNS
    ]
    table = read_delivery(spark, folder, schema, dialect).select(*required_cols)
    return table, table.count()


def _rank_and_save(
    kept: DataFrame, books: DataFrame, settings: RunSettings, output_dir: str
) -> list[DataFrame]:
    """Compute PageRank, then write and return the top books and top users."""
    ranks = OneWayRanks(kept, RankSettings(settings.reset, settings.iterations))
    return run_concurrently(
        kept.sparkSession,
        partial(save_top_books, ranks.books(), books, settings.top, output_dir),
        partial(save_top_users, ranks.users(), settings.top, output_dir),
    )


def _recommend(
    kept: DataFrame,
    books: DataFrame,
    targets: DataFrame,
    settings: RunSettings,
    output_dir: str,
) -> tuple[DataFrame, dict[str, int]]:
    """Write recommendations and return them with coverage metrics for the target users."""
    recommender = TargetedRecommender(
        kept,
        targets,
        min_ratings=ALREADY_FILTERED,
        neighbours=settings.neighbours,
        min_support=settings.min_support,
    )
    recommendations = save_recommendations(
        recommender, books, settings.length, output_dir
    )
    return recommendations, compute_coverage_metrics(
        recommender.list_lengths(recommendations)
    )


def rank_and_recommend(
    spark: SparkSession,
    ratings_dir: str,
    books_dir: str,
    output_dir: str,
    targets: DataFrame,
    settings: RunSettings = RunSettings(),
) -> RunResult:
    """Load semicolon-delimited ratings and books, then filter, rank, recommend and write the results.

    ``top_books``, ``top_users``, ``recommendations`` and ``run_report`` in ``output_dir`` are each
    overwritten with one CSV file. Each result is fully computed before its directory is modified, and all
    sort orders are deterministic, so a rerun produces the same rows, even after an interruption.
    """
    stopwatch = Stopwatch()
    with stopwatch.stage("loading"):
        (ratings, total_ratings), (books, total_books) = run_concurrently(
            spark,
            lambda: _load_input_table(
                spark, ratings_dir, schemas.RATINGS, settings.dialect
            ),
            lambda: _load_input_table(
                spark, books_dir, schemas.BOOKS, settings.dialect
            ),
        )
    with stopwatch.stage("filtering"):
        popular = materialize(support.popular_books(ratings, settings.min_ratings))
        filtered_ratings = support.filter_attributed_ratings(ratings, popular)
        filter_metrics = support.summarise_popularity_filter(popular).first().asDict()
    (top_books, top_users), (recommendations, coverage_metrics) = run_concurrently(
        spark,
        stopwatch.stage("ranking")(
            lambda: _rank_and_save(filtered_ratings, books, settings, output_dir)
        ),
        stopwatch.stage("recommending")(
            lambda: _recommend(filtered_ratings, books, targets, settings, output_dir)
        ),
    )
    metrics = (
        {"total_books": total_books, "total_ratings": total_ratings}
        | filter_metrics
        | coverage_metrics
    )
    result = RunResult(
        top_books, top_users, recommendations, metrics, stopwatch.with_total()
    )
    _report_run(spark, result, output_dir)
    return result


def _report_run(spark: SparkSession, result: RunResult, output_dir: str) -> None:
    """Log sample recommendations and run metrics, and write the metrics to ``run_report``."""
    for row in first_recommendations(result.recommendations).collect():
        log_metrics("recommendation", **row.asDict())
    metrics = result.figures | {
        f"{stage}_seconds": duration for stage, duration in result.seconds.items()
    }
    log_metrics("run", **metrics)
    columns = (F.lit(value).alias(name) for name, value in metrics.items())
    write_csv(
        spark.range(1, numPartitions=1).select(*columns), f"{output_dir}/run_report"
    )


def rank_and_recommend_run(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    books_dir: str | None = None,
    targets: Sequence[str] | None = None,
    settings: RunSettings = RunSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on raw input files and write top books, top users and recommendations.

    Input directories and targets default to the archived raw lines and target list in ``data_dir``.
    """

    def restore_from_archive(table: str, schema: StructType) -> str:
        return restore_delivery(read_table(spark, data_dir, table), schema)

    input_dirs = run_concurrently(
        spark,
        lambda: ratings_dir or restore_from_archive("rating_lines", schemas.RATINGS),
        lambda: books_dir or restore_from_archive("book_lines", schemas.BOOKS),
    )
    target_users = read_targets(spark, data_dir, targets)
    return rank_and_recommend(
        spark, *input_dirs, output_folder(spark, output_dir), target_users, settings
    ).combined()
