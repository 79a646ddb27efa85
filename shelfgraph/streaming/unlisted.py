"""Join ratings of uncatalogued books to their listings as they arrive on the catalogue feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import all_not_null
from shelfgraph.functions.time import DAY, seconds_between
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import first_per_group
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources.keyed_table import KeyedTable

_RATING_COLUMNS = ["event_id", "isbn", "rated_at"]
_LISTING_COLUMNS = ["isbn", "change_id", "title", "changed_at"]


def union_feeds(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the ratings in ``events`` and the listings in ``changes`` into a single stream."""
    ratings = events.filter(
        (F.col("op") == "rate") & all_not_null(*_RATING_COLUMNS)
    ).select(*_RATING_COLUMNS)
    listings = changes.filter(F.col("op") == "put").select(*_LISTING_COLUMNS)
    return ratings.unionByName(listings, allowMissingColumns=True)


class UnlistedRatings:
    """Left-joins ratings of books missing from ``listed_books`` to each book's first listing.

    A listing matches only if it is dated at most ``max_wait_days`` after the rating. Both sides are
    buffered in tables rather than in watermarked join state, so either feed can lag arbitrarily
    far behind the other.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed_books: DataFrame,
        max_wait_days: int = 7,
    ) -> None:
        self._listed = listed_books
        self._patience = max_wait_days * DAY
        self._listings = KeyedTable(
            spark,
            f"{folder}/first_listings",
            "isbn string, change_id bigint, title string, changed_at timestamp_ntz",
            ["isbn"],
        )
        self._ratings = KeyedTable(
            spark,
            f"{folder}/ratings",
            "event_id bigint, isbn string, rated_at timestamp_ntz, "
            "change_id bigint, title string, wait_seconds bigint",
            ["event_id"],
        )

    def update(self, version: int, batch_df: DataFrame) -> None:
        """Process a micro-batch from :func:`union_feeds`."""
        batch_df = materialize(join_lookup(batch_df, self._listed, "isbn", "left_anti"))
        incoming_listings = batch_df.filter(all_not_null("change_id")).select(
            *_LISTING_COLUMNS
        )
        existing_listings = self._listings.read(
            as_of=version - 1, matching=incoming_listings.select("isbn")
        )
        first_listings = first_per_group(
            incoming_listings.union(existing_listings),
            ["isbn"],
            ["changed_at", "change_id"],
        )
        self._listings.upsert(
            version,
            first_listings.join(
                existing_listings.select("change_id"), "change_id", "left_anti"
            ),
        )

        updated_isbns = self._listings.written_by(version).select("isbn")
        buffered_ratings = self._ratings.read(
            as_of=version - 1, matching=updated_isbns
        ).select(*_RATING_COLUMNS)
        ratings_to_match = (
            batch_df.filter(all_not_null("event_id"))
            .select(*_RATING_COLUMNS)
            .union(buffered_ratings)
            .distinct()
        )
        wait_seconds = seconds_between(F.col("rated_at"), F.col("changed_at"))
        match_columns = {
            "change_id": F.col("change_id"),
            "title": F.col("title"),
            "wait_seconds": F.floor(F.greatest(wait_seconds, F.lit(0))),
        }
        enriched_ratings = join_lookup(
            ratings_to_match, self._listings.read(as_of=version), "isbn", "left"
        ).withColumns(
            {
                name: F.when(wait_seconds <= self._patience, value)
                for name, value in match_columns.items()
            }
        )
        self._ratings.upsert(version, enriched_ratings)

    def read(self) -> DataFrame:
        return self._ratings.read().drop("rated_at")
