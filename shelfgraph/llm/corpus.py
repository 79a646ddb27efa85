"""Helpers for identifying documents and joining per-document results back to the input rows."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.plans.scratch import Workspace, materialize
from shelfgraph.plans.sizing import get_default_parallelism, scanned_bytes
from shelfgraph.session import eager_shuffle_cleanup

DOC = "doc struct<id: long, digest: long>"
TEXT_BYTES_AT_ONCE = 6 * 2**20

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_FEW_BYTES_PER_CORE = 4 * 2**20

# A bitmap with this many words produces a hash table of a few tens of megabytes.
_MOST_BROADCAST_WORDS = 250_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def text_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that cleans up shuffle files after each query, so shuffled text does not accumulate."""
    with eager_shuffle_cleanup(spark):
        with Workspace(spark) as workspace:
            yield workspace


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z in ``text``. ``lower`` is much faster, but is only equivalent for ASCII input."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key() -> Column:
    """Build the ``doc`` join key, which sorts by id and supports null or duplicate ids."""
    digest = F.xxhash64(text_or_empty())
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), digest.alias("digest")
    ).alias("doc")


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition small inputs so that Python tasks use all cores.

    Spark's default batch size suits short rows. With documents, each task would hold hundreds of
    megabytes off-heap, so this lowers the session's limit unless it is already set.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, TEXT_BYTES_AT_ONCE)
    is_small = scanned_bytes(df) < get_default_parallelism(spark) * _FEW_BYTES_PER_CORE
    return df.repartition(get_default_parallelism(spark)) if is_small else df


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def hint_hash_join(build_side: DataFrame) -> DataFrame:
    """Hint a table that grows with the corpus as the build side of a shuffle hash join, to avoid sorting text."""
    return build_side.hint("shuffle_hash")


def semi_join_by_row_number(
    df: DataFrame, keys: DataFrame, row_number_col: str, *within: str
) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on a dense row number and the ``within`` columns.

    The keys are encoded as a bitmap that is usually small enough to broadcast, which avoids shuffling text.
    """
    word_key = F.struct(
        *within, F.expr(f"{row_number_col} div 64").alias("word")
    ).alias("bitmap_word")
    bit_mask = F.expr(f"shiftleft(1L, int({row_number_col} % 64))")
    bitmap = materialize(
        keys.groupBy(word_key).agg(F.bit_or(bit_mask).alias("bitmap_bits"))
    )
    bitmap = bitmap.hint(
        "broadcast" if bitmap.count() <= _MOST_BROADCAST_WORDS else "shuffle_hash"
    )
    joined = df.select("*", word_key).join(bitmap, "bitmap_word")
    return joined.filter(F.col("bitmap_bits").bitwiseAND(bit_mask) != 0).select(
        *df.columns
    )


def join_results(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left-join materialized ``results`` to ``docs`` as the struct column ``name``, null if unmatched."""
    result_structs = hint_hash_join(results).select(F.struct("*").alias(name))
    return docs.join(result_structs, document_key() == F.col(name)["doc"], "left")


def find_docs_with_dropped_rows(keep_flags: DataFrame) -> DataFrame:
    """Return the documents with rows to drop, given ``doc, kept`` per row. ``kept`` is true if one row remains."""
    per_document = keep_flags.groupBy("doc").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    return per_document.filter("rows > 1 or not kept").drop("rows")


def remove_dropped_rows(docs: DataFrame, affected: DataFrame) -> DataFrame:
    """Drop or deduplicate ``docs`` according to the materialized output of :func:`find_docs_with_dropped_rows`."""
    match_col = temp_column_name()
    key_col = temp_column_name()
    unaffected = (
        join_results(docs, affected, match_col)
        .filter(F.col(match_col).isNull())
        .drop(match_col)
    )
    if affected.filter("kept").isEmpty():
        return unaffected
    duplicates = join_results(
        docs, materialize(affected.filter("kept")), match_col
    ).filter(F.col(match_col).isNotNull())
    deduplicated = duplicates.withColumn(
        key_col, F.col(match_col)["doc"]
    ).dropDuplicates([key_col])
    return unaffected.union(deduplicated.drop(match_col, key_col))


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id, label`` for ids whose labels are all 0 or all 1, ignoring nulls and other values."""
    value = F.col(label_col).try_cast("double")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & value.isin(0, 1))
    means = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg(value).alias("label")
    )
    return means.filter("label in (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )
