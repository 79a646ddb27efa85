"""Derived tables maintained incrementally from the ratings change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.defaults import MIN_RATINGS
from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.operators.changes import RATING_FEED, MergedTable
from shelfgraph.operators.targeted import RatingFinder
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.screens import anti_join_lookup
from shelfgraph.sources import schemas
from shelfgraph.sources.keyed_table import KeyedTable


def _rating_totals(ratings: DataFrame, sign: int) -> DataFrame:
    return (
        ratings.filter(all_not_null("isbn", "rating"))
        .groupBy("isbn")
        .agg(
            (sign * F.count("*")).alias("rating_count"),
            (sign * F.sum("rating")).alias("rating_sum"),
        )
    )


class BookScores:
    """The stored ``ratings`` and a ``totals`` table with the rating count and sum per rated book."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ratings = MergedTable(spark, f"{folder}/ratings", RATING_FEED)
        self.totals = KeyedTable(
            spark,
            f"{folder}/scores",
            "isbn string, rating_count bigint, rating_sum bigint",
            ["isbn"],
        )

    def load(self, ratings: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it is already loaded."""
        self.ratings.load(ratings)
        self.totals.replace(0, _rating_totals(self.ratings.read(as_of=0), 1))

    def update(self, version: int, events: DataFrame) -> None:
        self.ratings.merge(version, events)
        self.recount(version, self.ratings.displaced_by(version))

    def recount(self, version: int, superseded: DataFrame) -> None:
        """Add the ratings written in ``version`` to the totals and subtract the ``superseded`` ones."""
        increments = _rating_totals(self.ratings.added_by(version), 1)
        decrements = _rating_totals(superseded, -1)
        self.totals.add_up(
            version,
            materialize(increments.union(decrements)),
            delete_where=F.col("rating_count") == 0,
        )

    def read(self) -> DataFrame:
        avg_rating = F.col("rating_sum") / F.col("rating_count")
        return self.totals.read().select(
            "isbn", "rating_count", avg_rating.alias("avg_rating")
        )


class FilteredRatings:
    """The stored ratings of popular books.

    Counts are stored in a separate table, so a new rating of a bestseller rewrites one count
    instead of all the book's rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_ratings: int = MIN_RATINGS
    ) -> None:
        self._min_ratings = min_ratings
        self._scores = BookScores(spark, folder)
        self._rows = KeyedTable(
            spark, f"{folder}/filtered", schemas.RATINGS, RATING_FEED.keys
        )

    @property
    def version(self) -> int:
        return self._rows.version

    def load(self, ratings: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it is already loaded."""
        self._scores.load(ratings)
        if self.version < 0:
            self._rows.replace(0, self._first_rows())

    def _first_rows(self) -> DataFrame:
        ratings = self._scores.ratings.read(as_of=0)
        totals = self._scores.totals.read(as_of=0)
        is_popular = F.col("rating_count") >= self._min_ratings
        unpopular, popular = (
            totals.filter(condition).select("isbn")
            for condition in (~is_popular, is_popular)
        )
        # Books with only null ratings have no totals row, so the anti join would not remove them.
        null_ratings = join_lookup(
            ratings.filter("rating is null"), popular, "isbn", "left_semi"
        )
        return anti_join_lookup(
            ratings.filter(all_not_null("isbn", "rating")),
            materialize(unpopular),
            "isbn",
        ).unionByName(null_ratings)

    def update(self, version: int, events: DataFrame) -> None:
        """Apply ``events``, inserting or deleting all rows of books that cross the popularity threshold."""
        ratings = self._scores.ratings
        ratings.merge(version, events)
        superseded = materialize(ratings.displaced_by(version).drop("updated_at"))
        self._scores.recount(version, superseded)
        changed_isbns = materialize(
            ratings.added_by(version)
            .select("isbn")
            .union(superseded.select("isbn"))
            .distinct()
        )
        popularity = materialize(self._standing(version - 1, version, changed_isbns))
        still_popular, newly_popular, no_longer_popular = (
            popularity.filter(condition).select("isbn")
            for condition in (
                "popular and was_popular",
                "not was_popular",
                "not popular",
            )
        )
        inserts = join_lookup(
            ratings.added_by(version), still_popular, "isbn", "left_semi"
        ).unionByName(ratings.read(as_of=version, matching=newly_popular))
        deletes = self._rows.read(
            as_of=version - 1, matching=no_longer_popular
        ).unionByName(superseded)
        self._rows.delete_and_insert(version, deletes, inserts)

    def read(self, since: int = 0) -> DataFrame:
        """Return the ratings with their book's count and a ``newly_popular`` flag relative to version ``since``."""
        popularity = self._standing(since, self.version).select(
            "isbn", "rating_count", (~F.col("was_popular")).alias("newly_popular")
        )
        return join_lookup(self._rows.read(), popularity, "isbn")

    def _standing(
        self, old_version: int, new_version: int, isbns: DataFrame | None = None
    ) -> DataFrame:
        """Return popularity flags for books popular in either version, optionally limited to ``isbns``."""
        totals = self._scores.totals
        old_counts = totals.read(as_of=old_version, matching=isbns).select(
            "isbn", F.col("rating_count").alias("earlier")
        )
        return (
            totals.read(as_of=new_version, matching=isbns)
            .join(old_counts, "isbn", "full")
            .select(
                "isbn",
                "rating_count",
                (null_to_zero("rating_count") >= self._min_ratings).alias("popular"),
                (null_to_zero("earlier") >= self._min_ratings).alias("was_popular"),
            )
            .filter("popular or was_popular")
        )


class CurrentRecommendations:
    """The stored recommendation lists of the target users.

    A single rating can reorder neighbours and move a book across the popularity threshold, so lists
    are recomputed by ``recommend``, which looks up the merged ratings it needs. Only changed rows
    are written.
    """

    _ENTRY = ("target_user_id", "isbn")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recommend: Callable[[RatingFinder], DataFrame],
    ) -> None:
        self._spark = spark
        self._recommend = recommend
        self._ratings = MergedTable(spark, f"{folder}/ratings", RATING_FEED)
        schema = "target_user_id bigint, isbn string, avg_rating double, rating_count bigint, place int"
        self.lists = KeyedTable(spark, f"{folder}/lists", schema, self._ENTRY)

    @property
    def version(self) -> int:
        return max(self.lists.version, 0)

    def load(self, ratings: DataFrame) -> None:
        """Write the initial ratings snapshot. Its recommendations are written lazily, on first use."""
        self._ratings.load(ratings)

    def _lists_at(self, version: int) -> DataFrame:
        return self._recommend(
            lambda lookup_keys: self._ratings.read(as_of=version, matching=lookup_keys)
        )

    def _store_first_lists(self) -> None:
        if self.lists.version < 0:
            self.lists.replace(0, self._lists_at(0))

    def update(self, version: int, events: DataFrame) -> None:
        def merge_and_recommend() -> DataFrame:
            self._ratings.merge(version, events)
            return materialize(self._lists_at(version))

        recommendations, _ = run_concurrently(
            self._spark, merge_and_recommend, self._store_first_lists
        )
        self.lists.synchronise(version, recommendations)

    def read(self) -> DataFrame:
        self._store_first_lists()
        return self.lists.read()

    def moves(self, version: int) -> DataFrame:
        """Return the old and new rank of every recommendation in ``version`` or the previous version."""
        old_ranks = self.lists.read(as_of=version - 1).selectExpr(
            *self._ENTRY, "place as old_place"
        )
        new_ranks = self.lists.read(as_of=version).selectExpr(
            *self._ENTRY, "place as new_place"
        )
        return old_ranks.join(new_ranks, list(self._ENTRY), "full")
