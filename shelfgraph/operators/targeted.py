"""User-based collaborative filtering for a batch of target users in a single query plan.

The pipeline loads each target's history, finds the users with the largest overlap, fetches those
neighbours' ratings and ranks the books the target hasn't read. Each target's results are
independent of the other targets.

The full ratings table is never shuffled. Each stage scans it for a subset of users or books, using
a Bloom filter if there are too many ids to broadcast, and applies the popularity filter only to the
books in the matching rows.
"""

from collections.abc import Callable, Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfgraph.defaults import LIST_LENGTH, MIN_RATINGS, MIN_SUPPORT, NEIGHBOURS
from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.functions.ratings import score
from shelfgraph.functions.text import parse_integer
from shelfgraph.operators.catalogue import filter_catalogued, with_listings
from shelfgraph.operators.crowds import Crowds
from shelfgraph.operators.overlap import user_neighbours_by_join
from shelfgraph.operators.support import popular_books, aggregate_user_books
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import top_per_group
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.screens import join_few

TARGET = "target_user_id"
NEIGHBOUR = "similar_user_id"

# Pass as ``min_ratings`` when the popularity filter has already been applied.
ALREADY_FILTERED = 0

# Takes a DataFrame of user ids or ISBNs and returns the matching ratings.
RatingFinder = Callable[[DataFrame], DataFrame]


def _filter_by_ids(ratings: DataFrame, ids: DataFrame) -> DataFrame:
    return join_few(ratings, ids.distinct(), ids.columns, "left_semi")


def targets_from_text(spark: SparkSession, user_ids: Iterable[str]) -> DataFrame:
    """Parse string ids into a DataFrame of target users. Non-numeric ids match no user."""
    exploded_ids = F.explode(
        F.lit([str(user_id) for user_id in user_ids]).cast("array<string>")
    )
    raw_ids = spark.range(1, numPartitions=1).select(exploded_ids.alias("text"))
    return raw_ids.select(parse_integer(F.trim("text"), LongType()).alias("user_id"))


class TargetedRecommender:
    """Recommendation pipeline over ``ratings`` for the users in ``targets`` (``user_id``).

    ``ratings`` is either a DataFrame or a function that looks up ratings by id. The small upstream
    stages are computed once and reused across calls on this instance.
    """

    def __init__(
        self,
        ratings: DataFrame | RatingFinder,
        targets: DataFrame,
        min_ratings: int = MIN_RATINGS,
        neighbours: int = NEIGHBOURS,
        min_support: int = MIN_SUPPORT,
    ) -> None:
        self._find = (
            partial(_filter_by_ids, ratings)
            if isinstance(ratings, DataFrame)
            else ratings
        )
        self._min_ratings = min_ratings
        self.targets = (
            targets.filter(all_not_null("user_id"))
            .selectExpr(f"user_id as {TARGET}")
            .distinct()
        )
        self.neighbour_count = neighbours
        self.min_support = min_support

    def _rows_of(self, key_col: str, ids: DataFrame) -> DataFrame:
        return (
            self._find(ids.toDF(key_col))
            .filter(all_not_null("isbn"))
            .select("user_id", "isbn", "rating")
        )

    def _shelves_of(self, key_col: str, ids: DataFrame) -> DataFrame:
        return materialize(
            aggregate_user_books(
                self._rows_of(key_col, ids), F.max(score()).alias("score")
            )
        )

    def _popular_only(self, materialized_df: DataFrame) -> DataFrame:
        if self._min_ratings == ALREADY_FILTERED:
            return materialized_df
        popular = popular_books(
            self._rows_of("isbn", materialized_df.select("isbn")), self._min_ratings
        )
        return join_lookup(
            materialized_df, popular.select("isbn"), "isbn", "left_semi"
        ).select(*materialized_df.columns)

    def _kept_rows_of(self, user_ids: DataFrame) -> DataFrame:
        return self._popular_only(materialize(self._rows_of("user_id", user_ids)))

    def kept_shelves_of(self, user_ids: DataFrame) -> DataFrame:
        """Return user-book aggregates of popular books, including the maximum ``score``.

        ``user_ids`` is a single-column DataFrame of the users to include.
        """
        return self._popular_only(self._shelves_of("user_id", user_ids))

    @cached_property
    def _unfiltered_shelves(self) -> DataFrame:
        return self._shelves_of("user_id", self.targets)

    @cached_property
    def _all_readers(self) -> DataFrame:
        return self._shelves_of("isbn", self._unfiltered_shelves.select("isbn"))

    @cached_property
    def known_books(self) -> DataFrame:
        """Statistics for the popular books read by any target.

        Includes the number of distinct readers (``holders``), their total rows (``row_count``) and
        the maximum rows per reader (``heaviest``).
        """
        user_row_count = F.when(all_not_null("user_id"), F.col("copies"))
        book_stats = self._all_readers.groupBy("isbn").agg(
            F.sum("rating_count").alias("rating_count"),
            F.count(user_row_count).alias("holders"),
            F.sum(user_row_count).alias("row_count"),
            F.max(user_row_count).alias("heaviest"),
        )
        return materialize(
            book_stats.filter(F.col("rating_count") >= self._min_ratings)
        )

    @cached_property
    def own_shelves(self) -> DataFrame:
        """The targets' user-book aggregates for popular books, including the maximum ``score``."""
        return join_lookup(
            self._unfiltered_shelves,
            self.known_books.select("isbn"),
            "isbn",
            "left_semi",
        )

    @property
    def fellow_shelves(self) -> DataFrame:
        """User-book aggregates for all users, restricted to books read by any target."""
        return self._all_readers.filter(all_not_null("user_id"))

    def history(self) -> DataFrame:
        """Return the targets' ratings of popular books."""
        return self._kept_rows_of(self.targets).withColumnRenamed("user_id", TARGET)

    @cached_property
    def neighbours(self) -> DataFrame:
        """Each target's nearest neighbours by ``common_books``, with ties broken by ascending user id."""
        crowds = Crowds.among(self.known_books.withColumnRenamed("isbn", "feature"))
        top_neighbours = user_neighbours_by_join(
            self.own_shelves, self.fellow_shelves, crowds, self.neighbour_count
        )
        return materialize(top_neighbours.withColumnRenamed("user_id", TARGET))

    def _per_target(self, df: DataFrame) -> DataFrame:
        """Join each user's rows to every target that has the user as a neighbour."""
        neighbour_rows = df.withColumnRenamed("user_id", NEIGHBOUR)
        return join_lookup(neighbour_rows, self.neighbours, NEIGHBOUR)

    def neighbour_ratings(self) -> DataFrame:
        """Return the neighbours' ratings of popular books for each target."""
        ratings = self._kept_rows_of(self.neighbours.select(NEIGHBOUR))
        return self._per_target(ratings).select(TARGET, NEIGHBOUR, "isbn", "rating")

    @cached_property
    def neighbour_shelves(self) -> DataFrame:
        """The neighbours' ratings of popular books, aggregated by target, neighbour and book."""
        return self._per_target(self.kept_shelves_of(self.neighbours.select(NEIGHBOUR)))

    def unread(self, df: DataFrame) -> DataFrame:
        """Drop rows for books that the target has already read."""
        target_books = self._unfiltered_shelves.select(
            F.col("user_id").alias(TARGET), "isbn"
        )
        return join_lookup(df, target_books, [TARGET, "isbn"], "left_anti").select(
            *df.columns
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Unread books with at least ``min_support`` neighbour ratings, and their mean including zeros."""
        avg_rating = F.try_divide(F.sum("rating_sum"), F.sum("rating_count"))
        scored_books = (
            self.neighbour_shelves.groupBy(TARGET, "isbn")
            .agg(
                avg_rating.alias("avg_rating"),
                F.sum("rating_count").alias("rating_count"),
            )
            .filter(F.col("rating_count") >= self.min_support)
        )
        return materialize(self.unread(scored_books))

    def lists(self, books: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
        """Return each target's top catalogued candidates, with each book's rank in ``place``."""
        catalogued = filter_catalogued(self.candidates, books)
        return top_per_group(
            catalogued, [TARGET], [F.desc("avg_rating"), "isbn"], length
        )

    def titled_lists(self, books: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
        """Return each target's top candidates with title and author, one row per catalogue entry."""
        enriched_candidates = with_listings(self.candidates, books, length)
        order_by = [F.desc("avg_rating"), "isbn", "title", "author"]
        return top_per_group(enriched_candidates, [TARGET], order_by, length).select(
            TARGET, "isbn", "title", "author", "avg_rating", "rating_count"
        )

    def _sizes_per_target(self, **stages: DataFrame) -> DataFrame:
        """Sum the second column of each stage per target, including targets with no ratings."""
        stage_counts = self.targets.select(
            TARGET, F.lit(0).alias("size"), F.lit("asked").alias("stage")
        )
        for name, stage_df in stages.items():
            stage_counts = stage_counts.union(stage_df.select("*", F.lit(name)))
        agg_exprs = (
            F.sum(F.when(F.col("stage") == name, F.col("size")).otherwise(0))
            for name in stages
        )
        return stage_counts.groupBy(TARGET).agg(*agg_exprs).toDF(TARGET, *stages)

    def coverage(self, books: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
        """Return each target's row count per stage and whether it received any recommendations."""
        one = F.lit(1)
        return self._sizes_per_target(
            history_rows=self.own_shelves.select("user_id", "copies"),
            neighbours=self.neighbours.select(TARGET, one),
            candidates=self.candidates.select(TARGET, one),
            recommendations=self.titled_lists(books, length).select(TARGET, one),
        ).withColumn("served", F.col("recommendations") > 0)

    def list_lengths(self, recommendations: DataFrame) -> DataFrame:
        """Count the ``recommendations`` for each target."""
        return self._sizes_per_target(
            recommendations=recommendations.select(TARGET, F.lit(1))
        )


def compute_coverage_metrics(recommendation_counts: DataFrame) -> dict[str, int]:
    """Aggregate per-target counts into targets requested, targets served and total recommendations."""
    totals = recommendation_counts.agg(
        F.count("*").alias("targets_asked"),
        F.count_if(F.col("recommendations") > 0).alias("targets_served"),
        null_to_zero(F.sum("recommendations")).alias("recommendations"),
    )
    return totals.first().asDict()
