"""Distributed union-find over edges between 64-bit node IDs.

Each task runs union-find on its local edges and emits one parent pointer per node. A shuffle by node
then co-locates each node's pointers, at most one per task, so high-degree nodes cannot skew a partition.
Nodes with no incoming pointers are marked ``settled``, and the rest go into the next, smaller iteration.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.batches import mix64, rebatch_by_key
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import materialize

_POINTERS_SCHEMA = "node long, parent long, settled boolean"
_POINTERS_PER_BATCH = 500_000


def union_pairs(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return every element's root, the smallest in its set."""
    root = root.copy()
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _contract_partition(
    batches: Iterator[pa.RecordBatch], turn: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, which holds all pointers of its nodes when ``turn`` is at least 1."""
    for batch in rebatch_by_key(batches, "node", _POINTERS_PER_BATCH):
        endpoints = np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        node_ids, (nodes, parents) = np.unique(endpoints, return_inverse=True)
        settled = np.full(len(node_ids), turn > 0)
        settled[parents] = False
        # Randomize the roots on each iteration so that chains shrink geometrically regardless of ID order.
        order = np.lexsort((mix64(node_ids, turn), settled))
        node_ids = node_ids[order]
        settled = settled[order]
        position = np.argsort(order)
        root = union_pairs(np.arange(len(node_ids)), position[nodes], position[parents])
        should_emit = root != np.arange(len(node_ids))
        # A root with unsettled children emits a self-loop so that the next iteration leaves it unsettled.
        should_emit[root[should_emit & ~settled]] = True
        pointers = {"node": node_ids, "parent": node_ids[root], "settled": settled}
        yield pa.record_batch(pointers).filter(should_emit)


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node connected to another in the two-column ``edges``, roots included."""
    edges = materialize(edges.toDF("node", "parent"))
    active_pointers = edges.mapInArrow(
        partial(_contract_partition, turn=0), _POINTERS_SCHEMA
    )
    levels = []
    while not levels or not active_pointers.isEmpty():
        by_node = active_pointers.repartition("node").sortWithinPartitions("node")
        pointers = materialize(
            by_node.mapInArrow(
                partial(_contract_partition, turn=len(levels) + 1), _POINTERS_SCHEMA
            )
        )
        levels.append(pointers.filter("settled").select("node", "parent"))
        active_pointers = pointers.filter("not settled")
    compressed = levels.pop()
    for level in reversed(levels):
        joined = join_lookup(level, compressed.toDF("parent", "root"), "parent", "left")
        resolved = joined.select("node", F.coalesce("root", "parent").alias("parent"))
        compressed = materialize(resolved).union(compressed)
    return compressed.union(compressed.select("parent", "parent").distinct()).toDF(
        "node", "root"
    )


def find_component_representatives(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node, leader``, where ``leader`` is the smallest ``first`` in the node's component.

    ``members`` holds materialized ``node, first`` rows. Members whose ``first`` is the leader are omitted.
    """
    with_roots = materialize(members.join(roots, "node"))
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return (
        join_lookup(with_roots, representatives, "root")
        .filter("leader != first")
        .select("node", "leader")
    )
