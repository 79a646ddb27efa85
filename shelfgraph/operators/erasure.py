"""Erase users from the stored ratings and their derived tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.operators.overlap import LINK_KEYS, user_neighbours
from shelfgraph.operators.support import (
    popular_books,
    filter_to_popular_books,
    aggregate_user_books,
)
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.plans.joins import join_for_reuse
from shelfgraph.plans.scratch import Workspace, materialize
from shelfgraph.plans.screens import join_few, anti_join_lookup
from shelfgraph.sources import files
from shelfgraph.sources.sinks import write_table

_GENERATION_MARKER = "_GENERATION_"


class Tables(NamedTuple):
    ratings: DataFrame
    filtered_ratings: DataFrame
    neighbours: DataFrame


class ErasableTables:
    """The three :class:`Tables`, stored as plain Parquet in ``folder`` with no version history.

    Each new generation is fully staged in ``standby`` before it overwrites the live tables, so an
    interruption at any point leaves one complete copy to recover from.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_ratings: int, neighbours: int
    ) -> None:
        self._spark = spark
        self._min_ratings = min_ratings
        self._neighbours = neighbours
        self._live = folder
        self._standby = f"{folder}/standby"

    def open(self, ratings: DataFrame) -> None:
        """Complete an interrupted erasure, or build the tables from ``ratings`` if they do not exist."""
        if (standby_generation := self._generation(self._standby)) > self._generation(
            self._live
        ):
            self._write(self._live, self._read(self._standby), standby_generation)
        if self._generation(self._live) < 0:
            with Workspace(self._spark):
                filtered = materialize(
                    filter_to_popular_books(
                        ratings, popular_books(ratings, self._min_ratings)
                    )
                )
                self._write(
                    self._live, Tables(ratings, filtered, self._search(filtered)), 0
                )

    def erase(self, users: DataFrame) -> DataFrame:
        """Delete ``users`` and return the new neighbour list of each remaining user whose neighbours changed.

        Neighbours are recomputed only for users who had an erased neighbour or a book that fell below
        the minimum rating count, and only readers of their books are searched. A user left without
        neighbours gets one row with null neighbour columns.
        """
        old_tables = self._read(self._live)
        erased_users = materialize(users.select("user_id").distinct())
        if join_few(old_tables.ratings, erased_users, "user_id", "left_semi").isEmpty():
            return old_tables.neighbours.limit(0)

        def exclude_erased(df: DataFrame) -> DataFrame:
            return anti_join_lookup(df, erased_users, "user_id")

        erased_ratings = join_few(
            old_tables.filtered_ratings, erased_users, "user_id", "left_semi"
        )
        erased_counts = materialize(
            erased_ratings.groupBy("isbn").agg(F.count("rating").alias("lost"))
        )
        recounted = (
            join_for_reuse(
                exclude_erased(old_tables.filtered_ratings),
                erased_counts,
                "isbn",
                "left",
            )
            .withColumn("rating_count", F.col("rating_count") - null_to_zero("lost"))
            .drop("lost")
        )
        is_popular = F.col("rating_count") >= self._min_ratings
        filtered, users_losing_book = recounted.filter(is_popular), recounted.filter(
            ~is_popular
        ).select("user_id")
        links_to_erased = join_few(
            old_tables.neighbours,
            erased_users.toDF(LINK_KEYS[1]),
            LINK_KEYS[1],
            "left_semi",
        )
        users_losing_neighbour, users_losing_book = (
            materialize(
                df.select("user_id")
                .distinct()
                .join(erased_users, "user_id", "left_anti")
            )
            for df in (links_to_erased, users_losing_book)
        )
        # Lists that contained an erased user always change, so only the others need to be compared.
        users_to_compare = materialize(
            users_losing_book.join(users_losing_neighbour, "user_id", "left_anti")
        )
        affected_users = users_losing_neighbour.union(users_to_compare)
        affected_isbns = (
            join_few(filtered, affected_users, "user_id", "left_semi")
            .select("isbn")
            .distinct()
        )
        candidate_ratings = join_few(filtered, affected_isbns, "isbn", "left_semi")

        old_links = join_few(
            old_tables.neighbours, users_to_compare, "user_id", "left_semi"
        )
        new_links = materialize(self._search(candidate_ratings, affected_users))
        combined_links = old_links.union(
            join_few(new_links, users_to_compare, "user_id", "left_semi")
        )
        symmetric_diff = combined_links.groupBy(*LINK_KEYS).count().filter("count = 1")
        changed_users = materialize(symmetric_diff.select("user_id").distinct()).union(
            users_losing_neighbour
        )
        unaffected_links = anti_join_lookup(
            old_tables.neighbours, affected_users.union(erased_users), "user_id"
        )
        generation = self._generation(self._live) + 1
        new_tables = Tables(
            exclude_erased(old_tables.ratings),
            filtered,
            unaffected_links.union(new_links),
        )
        self._write(self._standby, new_tables, generation)
        self._write(self._live, self._read(self._standby), generation)
        return changed_users.join(new_links, "user_id", "left")

    def _search(self, filtered: DataFrame, users: DataFrame | None = None) -> DataFrame:
        user_books = materialize(
            aggregate_user_books(filtered.filter(all_not_null("user_id"))).select(
                "user_id", "isbn", "copies"
            )
        )
        return user_neighbours(user_books, self._neighbours, users=users)

    def _generation(self, folder: str) -> int:
        """Return the generation shared by all tables in ``folder``, or -1 if there is no complete copy."""
        file_names = (
            set(files.list_names(self._spark, f"{folder}/{table}"))
            for table in Tables._fields
        )
        common_markers = (
            name
            for name in set.intersection(*file_names)
            if name.startswith(_GENERATION_MARKER)
        )
        return max(
            (int(name.removeprefix(_GENERATION_MARKER)) for name in common_markers),
            default=-1,
        )

    def _read(self, folder: str) -> Tables:
        return Tables(
            *(self._spark.read.parquet(f"{folder}/{table}") for table in Tables._fields)
        )

    def _write(self, folder: str, tables: Tables, generation: int) -> None:
        def write_with_marker(table: str, df: DataFrame) -> None:
            write_table(df, f"{folder}/{table}")
            files.touch(
                self._spark, f"{folder}/{table}/{_GENERATION_MARKER}{generation}"
            )

        run_concurrently(
            self._spark,
            *(partial(write_with_marker, *item) for item in tables._asdict().items()),
        )
