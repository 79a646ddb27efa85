"""Group exact and near duplicates with MinHash LSH, for statistics that should count each text once.

Changing one word often pushes a short text's SimHash past the distance threshold, so SimHash would miss
many duplicates. Here, texts whose word trigrams have a Jaccard similarity of 0.9 share a band with
probability 99.99%. This falls to 95% at a similarity of 0.8 and to 6% at 0.5.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.batches import mix64
from shelfgraph.llm.union_find import find_roots
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import Workspace, materialize

_BANDS = 16
_BAND_ROWS = 8
_SHINGLES_PER_CHUNK = 4_096

_WEIGHTS = mix64(np.arange(_BANDS * _BAND_ROWS)) | 1
_MULTIPLIERS = (_WEIGHTS >> 32).astype(np.uint32)[:, None] | 1


def sketch(word_hashes: np.ndarray) -> np.ndarray:
    """Compute one LSH bucket key per band from the unsigned hashes of all words in a text, in order."""
    padded = np.zeros(max(len(word_hashes), 3), np.uint64)
    padded[: len(word_hashes)] = word_hashes
    trigrams = (
        padded[:-2] * _WEIGHTS[0]
        + padded[1:-1] * _WEIGHTS[1]
        + padded[2:] * _WEIGHTS[2]
    )
    shingles = (trigrams >> 32).astype(np.uint32)
    signature = np.full(len(_WEIGHTS), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        signature = np.minimum(
            signature,
            (_MULTIPLIERS * shingles[start : start + _SHINGLES_PER_CHUNK]).min(axis=1),
        )
    return (signature * _WEIGHTS).reshape(_BANDS, _BAND_ROWS).sum(axis=1).view(np.int64)


def find_duplicate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``node, copy_group`` for nodes with a duplicate, given materialized ``node, sketch`` rows."""
    with Workspace(sketches.sparkSession) as workspace:
        banded = sketches.select("node", F.explode("sketch").alias("bucket"))
        buckets = banded.groupBy("bucket").agg(
            F.min("node").alias("first"), F.count("*").alias("rows")
        )
        shared_buckets = materialize(buckets.filter("rows > 1").drop("rows"))
        edges = materialize(
            join_lookup(banded, shared_buckets, "bucket")
            .select("node", "first")
            .distinct()
        )
        roots = find_roots(edges.filter("node != first"))
        members = edges.select("node").distinct().join(roots, "node", "left")
        return workspace.keep(
            members.select("node", F.coalesce("root", "node").alias("copy_group"))
        )
