"""Bipartite user-book graph with one edge per filtered rating."""

from types import TracebackType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero
from shelfgraph.graph.blocks import LinkBlocks
from shelfgraph.graph.parts import LinkParts, side_of
from shelfgraph.operators.support import aggregate_user_books
from shelfgraph.plans.joins import SkewedRows
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.sizing import (
    get_default_parallelism,
    scanned_bytes,
    shuffle_partitions,
)

VERTEX_KEY = ["vertex_type", "raw_id"]

# Stored size of about two million ratings, which one task can group and sort without spilling.
_BYTES_PER_RANGE = 16 * 2**20


def _vertex_id(vertex_type: Column | str, raw_id: str) -> Column:
    """Prefix the raw id with the vertex type so that user and book ids cannot collide."""
    return F.concat_ws(":", vertex_type, raw_id)


def union_as_vertices(users: DataFrame, books: DataFrame) -> DataFrame:
    """Union tables keyed by ``user_id`` and ``isbn`` into one keyed by ``vertex_type, raw_id``."""
    value_cols = [name for name in users.columns if name != "user_id"]
    return users.select(
        F.lit("user").alias("vertex_type"),
        F.col("user_id").cast("string").alias("raw_id"),
        *value_cols
    ).union(books.select(F.lit("book"), "isbn", *value_cols))


def build_edge_table(ratings: DataFrame) -> DataFrame:
    """Return ``src, dst, weight`` with one user-to-book edge per input row, weighted by the rating."""
    return ratings.select(
        _vertex_id(F.lit("user"), "user_id").alias("src"),
        _vertex_id(F.lit("book"), "isbn").alias("dst"),
        F.col("rating").alias("weight"),
    )


def degrees(ratings: DataFrame) -> DataFrame:
    """Return each vertex's edge count (``degree``) and total edge weight (``weight_sum``)."""
    aggs = F.count("*").alias("degree"), null_to_zero(F.sum("rating")).alias(
        "weight_sum"
    )
    return union_as_vertices(
        ratings.groupBy("user_id").agg(*aggs), ratings.groupBy("isbn").agg(*aggs)
    )


def build_vertex_table(vertices: DataFrame) -> DataFrame:
    """Return ``id, type`` for each vertex, with ids matching :func:`build_edge_table`."""
    return vertices.select(
        _vertex_id(*VERTEX_KEY).alias("id"), F.col("vertex_type").alias("type")
    )


def partition_edges_by_user(ratings: DataFrame) -> DataFrame:
    """Materialize ``user_id, isbn, copies`` sorted by user; a very active user spans several partitions."""
    spark = ratings.sparkSession
    edge_key = ["user_id", "isbn"]
    partitions = max(
        get_default_parallelism(spark),
        min(scanned_bytes(ratings) // _BYTES_PER_RANGE, shuffle_partitions(spark)),
    )
    edges = (
        ratings.select(*edge_key)
        .repartitionByRange(partitions, *edge_key)
        .groupBy(*edge_key)
        .count()
    )
    return materialize(edges.toDF(*edge_key, "copies").sortWithinPartitions("user_id"))


class RatingGraph:
    """Materialized edges (``links``: ``user_id, isbn, copies``) for iterative message passing.

    Use as a context manager. When vertex values are too large to broadcast, the edges are partitioned
    once per direction and cached on the executors until exit. The same applies to ``parts`` and
    :meth:`blocks`, which propagate scalars and vectors at a fraction of the cost of :meth:`send`.
    """

    def __init__(self, links: DataFrame) -> None:
        self.links = links.select("user_id", "isbn", "copies")
        self.parts = LinkParts(self.links)
        self._by = {
            side: SkewedRows(self.links, side, reuse=True)
            for side in ("user_id", "isbn")
        }
        self._blocks: dict[int, LinkBlocks] = {}

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingGraph":
        return cls(
            materialize(
                aggregate_user_books(ratings).select("user_id", "isbn", "copies")
            )
        )

    def __enter__(self) -> "RatingGraph":
        return self

    def __exit__(
        self,
        exc_type: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self.parts.release()
        for cached_edges in (*self._by.values(), *self._blocks.values()):
            cached_edges.release()

    def blocks(self, dimensions: int) -> LinkBlocks:
        """Return the edges partitioned into blocks for propagating vectors of length ``dimensions``."""
        if dimensions not in self._blocks:
            self._blocks[dimensions] = LinkBlocks(self.links, width=dimensions)
        return self._blocks[dimensions]

    def degrees(self, side: str) -> DataFrame:
        """Return the ``degree`` of each vertex on one ``side``, either ``user_id`` or ``isbn``."""
        return self.links.groupBy(side).agg(F.sum("copies").alias("degree"))

    def send(self, values: DataFrame) -> DataFrame:
        """Join one side's materialized ``values`` to the edges, giving one row per edge and matching value row.

        The result contains the opposite side's id, the edge's ``copies`` and the value columns.
        """
        side = side_of(values)
        return self._by[side].join(values).drop(side)
