"""Exact Hamming-distance self-join of 64-bit fingerprints with vantage-point trees.

Each tree node splits fingerprints by their distance to a vantage point. By the triangle inequality, a
near pair can straddle the threshold (``cut``) only if the inner fingerprint is within the search radius
(``reach``) of it, so only those fingerprints are replicated to the outer branch. ``at_home`` marks the
primary copy. The upper levels route fingerprints to overlapping shards, and each shard builds the
lower levels locally.

Distances over all 64 bits are so concentrated around their median that more than half of the
fingerprints would be within the search radius of every threshold. However, a near pair has at most half
of its differing bits in one of the 32-bit halves, so each half gets its own tree with half the radius.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.batches import sizes_to_offsets, chunk_by_size, concat_ranges
from shelfgraph.llm.union_find import union_pairs
from shelfgraph.plans.sizing import get_default_parallelism

_HALF_MASKS = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
_ALL_BITS = _HALF_MASKS[0] | _HALF_MASKS[1]

# Leaves have ``inner == 0``. For other nodes, the outer child is stored at index ``inner + 1``.
_NODE_DTYPE = np.dtype(
    [("vantage", "u8"), ("bits", "u8"), ("reach", "i8"), ("cut", "i8"), ("inner", "i8")]
)
_LEAF = (0, 0, 0, 0, 0)

_VANTAGE_TRIALS = 6
_MAX_LEAF_SIZE = 64
_QUERIES_PER_BATCH = 8_192
_COMPARISONS_PER_BATCH = 1_000_000
_SAMPLE_PER_SHARD = 64
_SMALLEST_SHARD = 2_048

SHARD_SIZE = 250_000


class VantagePointTree:
    """A tree over ``points`` that routes near pairs to a common leaf if they are close on ``half``."""

    def __init__(
        self, points: np.ndarray, half: int, max_distance: int, leaf_size: int
    ) -> None:
        rng = np.random.default_rng(half)
        nodes, pending = [_LEAF], [(0, points)]
        while pending:
            node_id, members = pending.pop()
            if len(members) <= leaf_size:
                continue
            # Fingerprints that are nearly identical on this half can only be split by their full distance.
            split = self._best_split(members, _HALF_MASKS[half], max_distance // 2, rng)
            if split := split or self._best_split(
                members, _ALL_BITS, max_distance, rng
            ):
                vantage, mask, _, threshold = split
                inside = np.bitwise_count((members ^ vantage) & mask) <= threshold
                nodes[node_id] = (*split, len(nodes))
                pending += [
                    (len(nodes), members[inside]),
                    (len(nodes) + 1, members[~inside]),
                ]
                nodes += [_LEAF, _LEAF]
        self._nodes = np.array(nodes, _NODE_DTYPE)
        self._leaf_number = np.cumsum(self._nodes["inner"] == 0) - 1
        self.leaves = int(self._leaf_number[-1]) + 1

    @staticmethod
    def _best_split(
        members: np.ndarray, mask: np.uint64, radius: int, rng
    ) -> tuple | None:
        """Return the sampled split that prunes the most comparisons, or ``None`` if it prunes too few."""
        candidates = members[rng.integers(len(members), size=_VANTAGE_TRIALS)]
        distances = np.bitwise_count((members ^ candidates[:, None]) & mask)
        cum_counts = np.stack(
            [np.bincount(row, minlength=65 + radius) for row in distances]
        ).cumsum(axis=1)
        pruned = cum_counts[:, :65] * (len(members) - cum_counts[:, radius:])
        best, inner_radius = np.unravel_index(pruned.argmax(), pruned.shape)
        if pruned[best, inner_radius] < len(members) ** 2 / 64:
            return None
        return candidates[best], mask, radius, inner_radius + radius

    def route(
        self, points: np.ndarray, is_primary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route points to leaves, returning the point index, leaf and primary flag of each assignment."""
        index = np.arange(len(points))
        node_id = np.zeros(len(points), np.int64)
        assignments = []
        while len(index) or not assignments:
            is_leaf = self._nodes["inner"][node_id] == 0
            assignments.append(
                (
                    index[is_leaf],
                    self._leaf_number[node_id[is_leaf]],
                    is_primary[is_leaf],
                )
            )
            index = index[~is_leaf]
            is_primary = is_primary[~is_leaf]
            node = self._nodes[node_id[~is_leaf]]
            margin = (
                np.bitwise_count((points[index] ^ node["vantage"]) & node["bits"])
                - node["cut"]
            )
            to_inner = margin <= np.where(is_primary, 0, node["reach"])
            to_outer = margin > -node["reach"]
            index = np.concatenate([index[to_inner], index[to_outer]])
            node_id = np.concatenate(
                [node["inner"][to_inner], node["inner"][to_outer] + 1]
            )
            is_primary = np.concatenate(
                [is_primary[to_inner], (is_primary & (margin > 0))[to_outer]]
            )
        return tuple(map(np.concatenate, zip(*assignments)))


def _search(
    points: np.ndarray, is_primary: np.ndarray, half: int, max_distance: int
) -> Iterator[tuple]:
    """Yield the index pairs of near points in a shard, excluding pairs reported by the other half."""
    primaries = np.flatnonzero(is_primary)
    tree = VantagePointTree(points[primaries], half, max_distance, _MAX_LEAF_SIZE)

    def route_in_batches(queries: np.ndarray) -> Iterator[tuple]:
        for batch in np.array_split(queries, len(queries) // _QUERIES_PER_BATCH + 1):
            index, leaf, is_primary_leaf = tree.route(points[batch], is_primary[batch])
            yield batch[index], leaf, is_primary_leaf

    primary_leaf = np.zeros(len(points), np.int64)
    for query, leaf, is_primary_leaf in route_in_batches(primaries):
        primary_leaf[query[is_primary_leaf]] = leaf[is_primary_leaf]
    primaries = primaries[np.argsort(primary_leaf[primaries])]
    sizes = np.bincount(primary_leaf[primaries], minlength=tree.leaves)
    offsets = sizes_to_offsets(sizes)

    for query, leaf, is_primary_leaf in route_in_batches(np.arange(len(points))):
        for chunk in chunk_by_size(sizes[leaf], _COMPARISONS_PER_BATCH):
            probe = np.repeat(np.arange(chunk.start, chunk.stop), sizes[leaf[chunk]])
            candidate = primaries[
                concat_ranges(offsets[leaf[chunk]], sizes[leaf[chunk]])
            ]
            is_near = (
                np.bitwise_count(points[query[probe]] ^ points[candidate])
                <= max_distance
            )
            probe = probe[is_near]
            candidate = candidate[is_near]
            first_half_distance = np.bitwise_count(
                (points[query[probe]] ^ points[candidate]) & _HALF_MASKS[0]
            )
            should_emit = (first_half_distance > max_distance // 2) == half
            should_emit &= ~is_primary_leaf[probe] | (query[probe] < candidate)
            yield query[probe[should_emit]], candidate[should_emit]


def _find_pairs_in_shard(
    batches: Iterator[pa.RecordBatch], max_distance: int, spanning: bool
) -> Iterator:
    shard = pa.concat_batches(list(batches))
    fingerprints = shard["fingerprint"].to_numpy()
    is_primary = shard["at_home"].to_numpy(zero_copy_only=False)
    pairs = _search(
        fingerprints.view(np.uint64), is_primary, shard["half"][0].as_py(), max_distance
    )
    if spanning:
        root = np.arange(len(fingerprints))
        for left, right in pairs:
            root = union_pairs(root, left, right)
        non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
        pairs = [(non_roots, root[non_roots])]
    for left, right in pairs:
        yield pa.record_batch(
            {"fingerprint": fingerprints[left], "other": fingerprints[right]}
        )


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], trees: list[VantagePointTree]
) -> Iterator:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for half, tree in enumerate(trees):
            index, leaf, is_primary = tree.route(
                fingerprints.view(np.uint64), np.ones(len(fingerprints), bool)
            )
            shard = (leaf + half * trees[0].leaves).astype(np.int32)
            halves = np.full(len(index), half, np.int8)
            yield pa.record_batch(
                {
                    "shard": shard,
                    "half": halves,
                    "fingerprint": fingerprints[index],
                    "at_home": is_primary,
                }
            )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    spanning: bool = False,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return one ``fingerprint, other`` row per pair of fingerprints within ``max_distance``.

    ``fingerprints`` must be materialized and distinct. With ``spanning``, each shard emits at most one
    edge per fingerprint, which preserves the connected components. Shard boundaries come from a
    fixed-size sample per shard and affect only load balancing.
    """
    fingerprints = fingerprints.select("fingerprint")
    count = fingerprints.count()
    min_shards = min(
        get_default_parallelism(fingerprints.sparkSession), count // _SMALLEST_SHARD
    )
    num_shards = max(math.ceil(count / shard_size), min_shards)
    sample = np.zeros(0, np.uint64)
    if num_shards > 1:
        sample_modulus = max(count // (num_shards * _SAMPLE_PER_SHARD), 1)
        sampled = fingerprints.filter(
            F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
        )
        sample = np.sort(sampled.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    trees = [
        VantagePointTree(sample, half, max_distance, _SAMPLE_PER_SHARD)
        for half in (0, 1)
    ]

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_pairs_in_shard(batches, max_distance, spanning)

    routed = fingerprints.mapInArrow(
        partial(_route_to_shards, trees=trees),
        "shard int, half byte, fingerprint long, at_home boolean",
    )
    by_shard = routed.repartitionById(
        sum(tree.leaves for tree in trees), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(find_pairs, "fingerprint long, other long")
