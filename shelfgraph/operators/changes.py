"""Change data capture (CDC) feeds and the tables they are merged into.

The latest change per key wins, ordered by timestamp and then ID. The result is therefore
independent of duplicate deliveries, arrival order and batch boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph.functions.nulls import all_not_null
from shelfgraph.plans.ordering import first_per_group
from shelfgraph.sources import schemas
from shelfgraph.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class ChangeFeed:
    """The schemas, keys, operation codes and ordering columns of a change feed."""

    table_schema: StructType
    feed_schema: StructType
    keys: tuple[str, ...]
    put: str
    remove: str
    time: str
    id: str

    @property
    def columns(self) -> list[str]:
        return [*self.table_schema.names, "op", self.time, self.id]

    def usable(self) -> Column:
        return all_not_null("op", self.time, *self.keys) & F.col("op").isin(
            self.put, self.remove
        )

    def latest_first(self) -> list[Column]:
        return [F.desc(self.time), F.desc(self.id)]

    def split(self, changes: DataFrame, num_batches: int) -> list[DataFrame]:
        """Split ``changes`` into contiguous ID ranges of similar size, which allows Parquet data skipping."""
        quantiles = [index / num_batches for index in range(1, num_batches + 1)]
        upper_bounds = (
            changes.agg(F.percentile_approx(self.id, quantiles)).first()[0] or []
        )
        batches, remaining = [], changes
        for upper_bound in upper_bounds[:-1]:
            batches.append(remaining.filter(F.col(self.id) <= upper_bound))
            remaining = changes.filter(F.col(self.id) > upper_bound)
        return [*batches, remaining]


RATING_FEED = ChangeFeed(
    schemas.RATINGS,
    schemas.RATING_EVENTS,
    keys=("user_id", "isbn"),
    put="rate",
    remove="remove",
    time="rated_at",
    id="event_id",
)

BOOK_FEED = ChangeFeed(
    schemas.BOOKS,
    schemas.BOOK_CHANGES,
    keys=("isbn",),
    put="put",
    remove="delete",
    time="changed_at",
    id="change_id",
)


class MergedTable:
    """A persisted table updated by merging a change feed in batches.

    A merge writes only the changed keys. Deletes are retained as tombstones, so a late-arriving
    older change cannot restore a deleted row.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: ChangeFeed) -> None:
        self._feed = feed
        schema = StructType([feed.feed_schema[name] for name in feed.columns])
        self._table = KeyedTable(spark, folder, schema, feed.keys)

    @property
    def version(self) -> int:
        return self._table.version

    def load(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it is already loaded."""
        null_metadata = dict.fromkeys(
            ["op", self._feed.time, self._feed.id], F.lit(None)
        )
        self._table.replace(0, snapshot.withColumns(null_metadata))

    def merge(self, version: int, changes: DataFrame) -> None:
        """Upsert the valid ``changes`` that are newer than the stored record for their key."""
        feed = self._feed
        incoming = changes.filter(feed.usable()).select(*feed.columns)
        existing = self._table.read(
            as_of=version - 1, matching=incoming.select(*feed.keys)
        )
        candidates = incoming.withColumn("is_new", F.lit(True)).unionByName(
            existing.filter(all_not_null(feed.id)).withColumn("is_new", F.lit(False))
        )
        latest = first_per_group(
            candidates, feed.keys, [*feed.latest_first(), "is_new"]
        )
        self._table.upsert(version, latest.filter("is_new"))

    def read(
        self, *, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-deleted rows, with each row's last change timestamp in ``updated_at``."""
        return self._live(self._table.read(as_of=as_of, matching=matching))

    def added_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        return self._live(self._table.written_by(version))

    def displaced_by(self, version: int) -> DataFrame:
        """Return the previous values of the rows updated or deleted in ``version``."""
        changed_keys = self._table.written_by(version).select(*self._feed.keys)
        return self.read(as_of=version - 1, matching=changed_keys)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("op").eqNullSafe(self._feed.remove)).select(
            *self._feed.table_schema.names, F.col(self._feed.time).alias("updated_at")
        )
