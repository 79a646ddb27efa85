"""Skew-aware joins between a large DataFrame and a lookup table.

The lookup is broadcast if it passes the size check. Otherwise, hot keys that would overload a
shuffle partition are salted into as many slices (one per salt value) as needed, and only the lookup
rows for those keys are replicated.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.sizing import fits_broadcast, shuffle_partitions

# Hot keys are salted into slices sized so that this many fit in one shuffle partition.
_SLICES_PER_PARTITION = 16

# Keys are counted by hash bucket. Use enough buckets that only those with a hot key exceed a slice.
_BUCKETS_PER_SLICE = 8

JoinKeys = str | Sequence[str]


def as_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


class SkewedRows:
    """The large side of one or more lookup joins on the same join keys.

    With ``reuse``, the salted rows are repartitioned, sorted and persisted once, so subsequent
    joins shuffle only the lookup side. Call :meth:`release` after the last join has run.
    If ``rows`` derives from a DataFrame that is cheaper to scan, pass that as ``origin`` to use it
    for hot key detection.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: JoinKeys,
        *,
        reuse: bool = False,
        origin: DataFrame | None = None
    ) -> None:
        self._rows = rows
        self._origin = rows if origin is None else origin
        self._keys = as_list(on)
        self._reuse = reuse

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a materialized lookup. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``."""
        if fits_broadcast(lookup):
            return self._rows.join(F.broadcast(lookup), self._keys, how)
        salt_values = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        replicated_lookup = (
            self._with_slices(lookup).withColumn("_salt", salt_values).drop("_slices")
        )
        return self._salted.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def split(self) -> list[DataFrame]:
        """Split into rows whose key is guaranteed to fit in one task and potentially skewed rows."""
        sliced = self._with_slices(self._rows)
        return [
            sliced.filter(condition).drop("_slices")
            for condition in ("_slices = 1", "_slices > 1")
        ]

    def release(self) -> None:
        if "_salted" in vars(self):
            self._salted.unpersist()

    @cached_property
    def _partitions(self) -> int:
        return shuffle_partitions(self._rows.sparkSession)

    def _bucket(self) -> Column:
        # Equal numbers of different types hash differently, so cast both sides to the large side's types.
        keys = (F.col(key).cast(self._rows.schema[key].dataType) for key in self._keys)
        num_buckets = self._partitions * _SLICES_PER_PARTITION * _BUCKETS_PER_SLICE
        return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).alias("_bucket")

    @cached_property
    def _hot_buckets(self) -> DataFrame:
        """Hash buckets that need more than one slice.

        Each fills at least one slice, so their number is bounded by the total slice count.
        """
        bucket_counts = materialize(self._origin.groupBy(self._bucket()).count())
        total_slices = self._partitions * _SLICES_PER_PARTITION
        rows_per_slice = F.ceil(
            bucket_counts.agg(F.sum("count")).scalar() / total_slices
        )
        num_slices = F.ceil(F.col("count") / rows_per_slice).cast("int")
        return materialize(
            bucket_counts.select("_bucket", num_slices.alias("_slices")).filter(
                "_slices > 1"
            )
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return (
            df.select("*", self._bucket())
            .join(F.broadcast(self._hot_buckets), "_bucket", "left")
            .select(*df.columns, F.coalesce("_slices", F.lit(1)).alias("_slices"))
        )

    @cached_property
    def _salted(self) -> DataFrame:
        # Include the input partition id so that duplicate rows are also spread across salt values.
        row_hash = F.hash(*self._rows.columns, F.spark_partition_id())
        salted = self._with_slices(self._rows).withColumn(
            "_salt", F.pmod(row_hash, "_slices")
        )
        salted = salted.drop("_slices")
        if not self._reuse:
            return salted
        salted_keys = [*self._keys, "_salt"]
        return (
            salted.repartition(self._partitions, *salted_keys)
            .sortWithinPartitions(*salted_keys)
            .persist()
        )


def prepare_lookup(
    lookup: DataFrame, rows: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return ``lookup`` unchanged if it can be broadcast, otherwise materialize it so its size is known.

    If ``rows`` is small, first prune the lookup to the matching join keys to avoid shuffling the rest.
    """
    if fits_broadcast(lookup):
        return lookup
    distinct_keys = rows.select(*join_keys).distinct()
    if fits_broadcast(rows) and fits_broadcast(distinct_keys):
        lookup = lookup.join(F.broadcast(distinct_keys), join_keys, "left_semi")
    return materialize(lookup)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key."""
    return SkewedRows(rows, on).join(prepare_lookup(lookup, rows, as_list(on)), how)


def join_lookups(
    rows: DataFrame, lookups: Mapping[JoinKeys, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to several lookups, each on its own join keys, without recomputing any join."""
    joined = rows
    for on, lookup in lookups.items():
        joined = SkewedRows(joined, on, origin=rows).join(
            prepare_lookup(lookup, rows, as_list(on)), how
        )
    return joined


def join_for_reuse(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join two materialized DataFrames for a result that will be read several times.

    A broadcast join is recomputed on every scan; a shuffle join is run once and materialized.
    """
    joined = SkewedRows(rows, on).join(lookup, how)
    return joined if fits_broadcast(lookup) else materialize(joined)
