"""A Parquet table that applies upserts and deletes as atomic, numbered versions.

Each version writes only the changed rows to its own folder and is committed once its marker file
exists. Partial writes are therefore never visible, and writing a version twice is a no-op, which
makes micro-batch replays idempotent. Only one writer may run at a time.

Large commits are partitioned into cells, one per combination of the key columns' hash buckets, so a
lookup on some or all of the keys reads only the matching cells. Similarly sized changes are compacted
as they accumulate, and the whole table is rewritten only once they reach its size.
"""

import math
import uuid
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.screens import join_few
from shelfgraph.plans.sizing import estimated_bytes, scanned_bytes
from shelfgraph.sources import files

CHANGES_PER_MERGE = 16
BYTES_PER_CELL = 32 * 2**20

# Caps the number of cells at 2**_GRID_BITS, which also bounds the rows a lookup collects to the driver.
_GRID_BITS = 16


class _Commit(NamedTuple):
    """A commit covering versions ``since`` through ``version``, with ``buckets`` hash buckets per key column."""

    version: int
    kind: str
    attempt: str
    since: int
    buckets: int

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        version, kind, attempt, since, buckets = name.split(".")
        return cls(int(version), kind, attempt, int(since), int(buckets))

    @property
    def name(self) -> str:
        return f"{self.version:010d}.{self.kind}.{self.attempt}.{self.since}.{self.buckets}"


class KeyedTable:
    """A versioned table keyed by ``keys``; a change replaces all rows for each key it contains.

    Version 0 and the latest two versions are always readable. An instance expires the other versions
    that it wrote itself, so the number of folders per run stays bounded regardless of table age.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._own_commits: set[_Commit] = set()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max((commit.version for commit in self._commits()), default=-1)

    def read(
        self, *, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of``, optionally filtered to the keys in ``matching``."""
        df = self._newest_rows(self._commits_in_force(as_of), matching)
        return df.filter(~F.col("_deleted")).select(*self._schema.names)

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the change commit at ``version``."""
        commits = [
            c for c in self._commits() if (c.version, c.kind) == (version, "change")
        ]
        return (
            self._scan(self._folders(commits))
            .filter(~F.col("_deleted"))
            .select(*self._schema.names)
        )

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        if version > self.version:
            size = min(estimated_bytes(df), scanned_bytes(df))
            self._commit(
                version, "snapshot", 0, df.withColumn("_deleted", F.lit(False)), size
            )
            self._expire(version)

    def upsert(
        self, version: int, df: DataFrame, *, delete_where: Column | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``; rows matching ``delete_where`` become tombstones."""
        if version <= self.version:
            return
        is_deleted = F.lit(False) if delete_where is None else delete_where
        self._commit(version, "change", version, df.withColumn("_deleted", is_deleted))
        if len(active_commits := self._commits_in_force(None)) > CHANGES_PER_MERGE:
            self._merge(active_commits)
        self._expire(version)

    def delete_and_insert(
        self, version: int, delete_keys_df: DataFrame, df: DataFrame
    ) -> None:
        """Delete the keys in ``delete_keys_df`` and upsert ``df`` in a single version."""
        tombstones_df = delete_keys_df.select(*self._keys, F.lit(True).alias("_gone"))
        changes_df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self.upsert(version, changes_df, delete_where=F.col("_gone").isNotNull())

    def synchronise(self, version: int, source_df: DataFrame) -> None:
        """Insert, update and delete only the rows that differ from ``source_df``, which must have unique keys."""
        existing_df = self.read(as_of=version - 1)
        source_df = source_df.select(*self._schema.names)
        self.delete_and_insert(
            version, existing_df.subtract(source_df), source_df.subtract(existing_df)
        )

    def add_up(
        self,
        version: int,
        increments_df: DataFrame,
        *,
        delete_where: Column | None = None,
    ) -> None:
        """Add the values in ``increments_df`` to the existing totals for their keys."""
        existing_df = self.read(
            as_of=version - 1, matching=increments_df.select(*self._keys)
        )
        sums = (
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self._keys
        )
        totals_df = (
            existing_df.unionByName(increments_df).groupBy(*self._keys).agg(*sums)
        )
        self.upsert(version, totals_df, delete_where=delete_where)

    def _commits(self) -> list[_Commit]:
        return [
            _Commit.parse(name)
            for name in files.list_names(self._spark, f"{self._folder}/_commits")
        ]

    def _commits_in_force(self, as_of: int | None) -> list[_Commit]:
        """Return the shortest commit chain covering the versions up to ``as_of``, oldest first."""
        chain = []
        max_version = math.inf if as_of is None else as_of
        for commit in sorted(
            self._commits(), key=lambda commit: (-commit.version, commit.since)
        ):
            if commit.version <= max_version:
                chain = [commit, *chain]
                max_version = commit.since - 1
        return chain

    def _newest_rows(
        self, commits: Sequence[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest of the ``commits`` that contains it, including tombstones."""
        df = self._scan(folders := self._folders(commits, matching), matching)
        if len(commits) < 2:
            return df
        # Struct comparison is null-safe, so key columns may contain nulls.
        join_key = F.struct(*self._keys).alias("_key")
        changes_df = self._scan(
            [folder for folder in folders if commits[0].name not in folder], matching
        )
        latest_versions_df = changes_df.groupBy(join_key).agg(
            F.max("_version").alias("_newest")
        )
        join_fn = join_few if matching is None else join_lookup
        df = join_fn(df.select("*", join_key), latest_versions_df, "_key", "left")
        return df.filter(
            F.col("_newest").isNull() | (F.col("_newest") == F.col("_version"))
        )

    def _bucket(self, key: str, buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(key).cast(self._schema[key].dataType)), F.lit(buckets)
        )

    def _folders(
        self, commits: Sequence[_Commit], matching: DataFrame | None = None
    ) -> list[str]:
        """Return the data folders of ``commits``, pruned to the cells that could contain a ``matching`` key."""
        filter_keys = [
            key
            for key in self._keys
            if matching is not None and key in matching.columns
        ]
        max_buckets, bucket_rows = max(
            (commit.buckets for commit in commits), default=1
        ), [{}]
        if max_buckets > 1 and filter_keys:
            buckets_df = matching.select(
                *(self._bucket(key, max_buckets).alias(key) for key in filter_keys)
            )
            bucket_rows = [row.asDict() for row in buckets_df.distinct().collect()]
        folders = []
        for commit in commits:
            folder, all_buckets = f"{self._folder}/{commit.name}", range(commit.buckets)
            if commit.buckets == 1:
                folders.append(folder)
                continue
            bucket_specs = (
                [
                    [row[key] % commit.buckets] if key in row else all_buckets
                    for key in self._keys
                ]
                for row in bucket_rows
            )
            partitions = {
                "cell=" + "_".join(map(str, cell))
                for spec in bucket_specs
                for cell in product(*spec)
            }
            folders += (
                f"{folder}/{name}"
                for name in files.list_names(self._spark, folder)
                if name in partitions
            )
        return folders

    def _scan(
        self, folders: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType(list(self._schema))
        schema.add("_version", LongType()).add("_deleted", BooleanType())
        df = self._spark.read.schema(schema).parquet(*folders)
        if matching is None or not folders:
            return df
        # Changes arrive roughly in date order, so a lower bound lets the scan skip most older files.
        for date_col in (
            name for name, data_type in matching.dtypes if data_type == "date"
        ):
            df = df.filter(F.col(date_col) >= matching.agg(F.min(date_col)).scalar())
        return join_few(df, matching.distinct(), matching.columns, "left_semi")

    def _buckets_for(self, size: int) -> int:
        bits = (size // BYTES_PER_CELL).bit_length()
        return 2 ** (min(bits, _GRID_BITS) // len(self._keys)) if self._keys else 1

    def _size(self, commit: _Commit) -> int:
        return files.get_size_bytes(self._spark, f"{self._folder}/{commit.name}")

    def _write(self, commit: _Commit, df: DataFrame) -> None:
        typed_cols = (F.col(field.name).cast(field.dataType) for field in self._schema)
        df = df.select(
            *typed_cols,
            F.lit(commit.version).cast("long").alias("_version"),
            "_deleted",
        )
        writer = df.write
        if commit.buckets > 1:
            cell = F.concat_ws(
                "_", *(self._bucket(key, commit.buckets) for key in self._keys)
            )
            # Rebalancing, unlike repartitioning, splits a hot key's partition across several tasks.
            writer = (
                df.withColumn("cell", cell)
                .hint("rebalance", "cell")
                .write.partitionBy("cell")
            )
        writer.parquet(f"{self._folder}/{commit.name}")
        self._own_commits.add(commit)

    def _commit(
        self, version: int, kind: str, since: int, df: DataFrame, expected_size: int = 0
    ) -> None:
        """Write and commit ``df``, rewriting it with more buckets if it is much larger than expected."""
        commit = _Commit(
            version, kind, uuid.uuid4().hex, since, self._buckets_for(expected_size)
        )
        self._write(commit, df)
        if (buckets := self._buckets_for(self._size(commit))) > 2 * commit.buckets:
            staged_commit = commit
            commit = commit._replace(buckets=buckets)
            self._write(commit, self._scan(self._folders([staged_commit])))
            self._remove(staged_commit)
        files.touch(self._spark, f"{self._folder}/_commits/{commit.name}")

    def _merge(self, commits: Sequence[_Commit]) -> None:
        """Compact the active commits, from the oldest that is no larger than all later ones combined or one cell."""
        sizes = [self._size(commit) for commit in commits]
        candidates = (
            i
            for i, size in enumerate(sizes)
            if size <= max(sum(sizes[i + 1 :]), BYTES_PER_CELL)
        )
        start = min(next(candidates, len(sizes)), len(sizes) - 2)
        df = self._newest_rows(commits[start:])
        version = commits[-1].version
        size = sum(sizes[start:])
        if start:
            self._commit(version, "merged", commits[start].since, df, size)
        else:
            self._commit(version, "snapshot", 0, df.filter(~F.col("_deleted")), size)

    def _expire(self, latest_version: int) -> None:
        retained_commits = set(self._commits_in_force(latest_version - 1))
        for commit in [
            c
            for c in self._own_commits - retained_commits
            if 0 < c.version < latest_version
        ]:
            self._remove(commit)

    def _remove(self, commit: _Commit) -> None:
        self._own_commits.remove(commit)
        for path in (f"_commits/{commit.name}", commit.name):
            fs, hadoop_path = files.resolve_hadoop_path(
                self._spark, f"{self._folder}/{path}"
            )
            fs.delete(hadoop_path, True)
