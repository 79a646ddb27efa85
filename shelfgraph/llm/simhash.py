"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.corpus import (
    document_key,
    prepare_for_python_tasks,
    find_docs_with_dropped_rows,
    text_or_empty,
    remove_dropped_rows,
)
from shelfgraph.llm.union_find import find_roots, find_component_representatives
from shelfgraph.llm.vantage import find_near_pairs
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import Workspace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 65_536


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are
    split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(value.as_py() or b"", shingle_words) for value in texts),
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc, fingerprint, leader`` for each row. Fingerprints are deduplicated before the search."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_df = materialize(
        prepare_for_python_tasks(docs.select("doc_id", "text")).select(
            document_key(), fingerprint_col
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc").alias("first"), F.count("*").alias("rows")
        )
    )
    roots_df = find_roots(find_near_pairs(distinct_df, max_distance, spanning=True))
    nodes_df = distinct_df.withColumnRenamed("fingerprint", "node")
    duplicates_df = (
        nodes_df.join(
            find_component_representatives(nodes_df, roots_df), "node", "left"
        )
        .filter("rows > 1 or leader is not null")
        .select(
            F.col("node").alias("fingerprint"),
            F.coalesce("leader", "first").alias("leader"),
        )
    )
    return join_lookup(hashed_df, duplicates_df, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "doc")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``,
    and ``component_id`` is the smallest ID in the connected component. Null and empty texts have
    fingerprint zero, so they form one group. A group containing a null ID has a null ``component_id``.
    Long texts are not truncated, duplicate rows are preserved, empty input gives empty output, and other
    columns are dropped.
    """
    groups_df = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups_df.selectExpr(
        "doc.id as doc_id", "fingerprint", "leader.id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, from each of the :func:`near_duplicate_groups`."""
    with Workspace(docs.sparkSession) as workspace:
        keep_flags_df = _assign_duplicate_groups(
            docs, shingle_words, max_distance
        ).selectExpr("doc", "doc = leader as kept")
        dropped_df = workspace.keep(find_docs_with_dropped_rows(keep_flags_df))
    return remove_dropped_rows(docs, dropped_df)
