"""Exact deduplication with stateful Structured Streaming, using only built-in Spark functions.

Incoming files are first reduced to one small row per document: digest, id and locator (file and row
number). A streaming aggregation without a watermark tracks the count, the row to retain and the locator
of the first text seen for each digest. Its state is stored on disk in RocksDB and never expires.
When a row matches a known digest, both texts are fetched by locator and compared byte for byte, so
hash collisions cannot affect the result.
"""

import threading
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfgraph.llm.corpus import (
    DOC,
    ascii_lower,
    document_key,
    semi_join_by_row_number,
    find_docs_with_dropped_rows,
    text_or_empty,
    remove_dropped_rows,
)
from shelfgraph.plans.joins import SkewedRows, join_lookup
from shelfgraph.plans.scratch import Workspace, materialize, scratch_folder
from shelfgraph.session import overriding
from shelfgraph.sources.dataset import FILES_PER_BATCH, file_stream_options
from shelfgraph.sources.files import exists, resolve_hadoop_path

KEY_BYTES = 32

_LOCATOR_TYPE = "struct<file: string, row: long>"
_ARRIVALS_SCHEMA = (
    f"{DOC}, text_sha256 string, key binary, locator {_LOCATOR_TYPE}, arrived timestamp"
)
_GROUPS_SCHEMA = (
    f"key binary, size long, keeper struct<id: long, locator: {_LOCATOR_TYPE}>"
)
_COLLISIONS_SCHEMA = f"key binary, locator {_LOCATOR_TYPE}, content string"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # The stream stops once it has caught up, so executors should unload its state stores.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

_stream_start_lock = threading.Lock()


def _locator() -> Column:
    fields = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.row_index"
    ).alias("row")
    return F.struct(*fields).alias("locator")


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Run a streaming query over all available data. The query copies the session config at startup."""
    with _stream_start_lock, overriding(spark, _ROCKSDB_STATE_CONF):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _key(text_sha256: Column | str, key_bytes: int) -> Column:
    return F.unhex(F.substring(text_sha256, 1, 2 * key_bytes))


def _filter_by_locators(df: DataFrame, locators: DataFrame) -> DataFrame:
    return semi_join_by_row_number(df, locators, "locator.row", "locator.file")


def _fetch_contents(locators: DataFrame, key_bytes: int) -> DataFrame:
    """Return ``locator, content, key`` for the given locators, reading only the files they reference."""
    paths = locators.select(
        F.url_decode(F.replace("locator.file", F.lit("+"), F.lit("%2B")))
    ).distinct()
    texts = locators.sparkSession.read.schema("text string").parquet(
        *(path for (path,) in paths.collect())
    )
    matched = _filter_by_locators(texts.select("text", _locator()), locators)
    contents = matched.select("locator", ascii_lower(text_or_empty()).alias("content"))
    return materialize(
        contents.withColumn("key", _key(F.sha2("content", 256), key_bytes))
    )


def _save_groups_and_collisions(
    batch: DataFrame, number: int, folder: str, key_bytes: int
) -> None:
    """Write a micro-batch's updated groups and hash collisions (rows that differ from their key's first text)."""
    with Workspace(batch.sparkSession):
        batch = materialize(batch.filter("size is null or size > 1"))
        groups = batch.filter("size > 1")
        new_rows = batch.filter("size is null").select("key", "locator")
        first_seen = groups.select("key", F.col("first.locator").alias("origin"))
        candidates = materialize(
            join_lookup(new_rows, first_seen, "key").filter("locator != origin")
        )
        if candidates.isEmpty():
            return
        first_locators = candidates.selectExpr("origin as locator")
        contents = _fetch_contents(
            candidates.select("locator").union(first_locators), key_bytes
        )
        expected = materialize(
            _filter_by_locators(contents, first_locators).selectExpr(
                "key", "content as expected"
            )
        )
        pairs = SkewedRows(
            _filter_by_locators(contents, candidates), "key", origin=candidates
        ).join(expected)
        collisions = pairs.filter("binary(content) != binary(expected)").select(
            "key", "locator", "content"
        )
        for name, df in (
            ("collisions", collisions),
            ("groups", groups.select("key", "size", "keeper")),
        ):
            df.write.mode("overwrite").parquet(f"{folder}/{name}/batch={number}")


def _group_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.max(F.struct("doc.id", "locator")).alias("keeper"),
    ]


def _stream_files(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    fs, path = resolve_hadoop_path(spark, source)
    if fs.isFile(path):
        # File streams require a directory or glob, so wrap the file name in braces to make it a glob.
        source = f"{path.getParent().toString() or '.'}/{{{path.getName()}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(files_per_batch))
        .parquet(source)
    )


def _ingest_files(
    spark: SparkSession, source: str, folder: str, files_per_batch: int, key_bytes: int
) -> None:
    hashed = _stream_files(spark, source, files_per_batch).select(
        document_key(),
        F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256"),
        _locator(),
    )
    keyed = hashed.withColumns(
        {"key": _key("text_sha256", key_bytes), "arrived": F.current_timestamp()}
    )
    staging_writer = keyed.writeStream.format("parquet").option(
        "path", f"{folder}/arrivals"
    )
    _run_available_now(spark, staging_writer, f"{folder}/progress/arrivals")

    staging_reader = spark.readStream.schema(_ARRIVALS_SCHEMA).options(
        **file_stream_options(files_per_batch)
    )
    staged = staging_reader.parquet(f"{folder}/arrivals")
    state = staged.groupBy("key").agg(
        *_group_aggregates(), F.min(F.struct("arrived", "locator")).alias("first")
    )
    combined = state.unionByName(
        staged.select("key", "locator"), allowMissingColumns=True
    )
    save_batch = partial(
        _save_groups_and_collisions, folder=folder, key_bytes=key_bytes
    )
    _run_available_now(
        spark,
        combined.writeStream.outputMode("update").foreachBatch(save_batch),
        f"{folder}/progress/state",
    )


def _resolve_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ingested row with its duplicate group. Rows with a colliding key are regrouped by content."""

    def read_state_table(name: str, schema: str) -> DataFrame:
        paths = [f"{folder}/{name}"] if exists(spark, f"{folder}/{name}") else []
        return spark.read.schema(schema).parquet(*paths).drop("batch")

    rows = read_state_table("arrivals", _ARRIVALS_SCHEMA)
    collisions = read_state_table("collisions", _COLLISIONS_SCHEMA)
    groups = (
        read_state_table("groups", _GROUPS_SCHEMA)
        .groupBy("key")
        .agg(F.max("size").alias("size"), F.max("keeper").alias("keeper"))
    )
    group_col = "key"
    if not collisions.isEmpty():
        group_col = "variant"
        colliding_keys = collisions.select("key").distinct()
        content_key = F.struct("key", "content")
        rows = rows.join(collisions, ["key", "locator"], "left").withColumn(
            group_col, content_key
        )
        regrouped = (
            join_lookup(rows, colliding_keys, "key", "left_semi")
            .groupBy(group_col)
            .agg(*_group_aggregates())
        )
        unaffected = groups.join(colliding_keys, "key", "left_anti").withColumn(
            "content", F.lit(None).cast("string")
        )
        groups = regrouped.union(unaffected.select(content_key, "size", "keeper"))
    retained_row = F.coalesce("keeper", F.struct("doc.id", "locator"))
    return join_lookup(rows, groups, group_col, "left").select(
        "doc",
        F.col("doc.id").alias("doc_id"),
        retained_row["id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (retained_row["locator"] == F.col("locator")).alias("kept"),
        "text_sha256",
        "locator",
    )


def exact_duplicate_groups(
    spark: SparkSession,
    source: str,
    *,
    state_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    key_bytes: int = KEY_BYTES,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, locator`` per row of the Parquet ``source``.

    Texts are duplicates if their bytes match after lowercasing A-Z; null is treated as empty. Exactly
    one row per group is ``kept``: the one with the largest id, with nulls sorting first and ties going
    to the last row in file order. Texts are compared in full, other columns are not read, and empty
    files produce no rows.

    Rerunning with the same ``state_dir`` and ``key_bytes`` ingests only new files and returns results
    for all files. Ingested files must not be moved or modified. State is keyed by the first
    ``key_bytes`` bytes of the digest. Shorter keys shrink the state and require more comparisons, but
    the result is still exact.
    """
    folder = state_dir or scratch_folder(spark)
    _ingest_files(spark, source, folder, files_per_batch, key_bytes)
    return _resolve_duplicate_groups(spark, folder).drop("doc")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by the rules of :func:`exact_duplicate_groups`, preserving all columns."""
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        source = scratch_folder(spark)
        folder = scratch_folder(spark)
        docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        ).write.parquet(source)
        _ingest_files(spark, source, folder, FILES_PER_BATCH, KEY_BYTES)
        affected = workspace.keep(
            find_docs_with_dropped_rows(_resolve_duplicate_groups(spark, folder))
        )
    return remove_dropped_rows(docs, affected)
