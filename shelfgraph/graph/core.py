"""The k-core of the rating graph: the maximal subgraph in which every user and book has degree >= k.

Removing a user can push a book below k, so removals cascade. The edges are stored once, and each
peeling pass only looks up the edges of newly removed vertices and decrements their neighbours' degrees.
This advances every cascade by one step. If cascades run long, the vertices with degree close to k,
through which they propagate, are grouped by connected component, and each group is peeled to
convergence in a single pass.

Vertex tables have ``user_id`` and ``isbn`` columns; the one that does not apply to the vertex is null.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import all_not_null
from shelfgraph.graph.components import connected_components
from shelfgraph.graph.rating_graph import partition_edges_by_user
from shelfgraph.plans.joins import join_lookups, join_lookup
from shelfgraph.plans.scratch import IterationCheckpoints, materialize
from shelfgraph.plans.screens import join_few

SIMPLE_PEELING_PASSES = 10
EDGES_PER_GROUP = 200_000

_PAIR_COLUMNS = ["user_id", "isbn"]
_DEGREE_COLUMNS = {"user_id": "user_books", "isbn": "book_users"}


def _with_degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep the edges with both endpoints in ``vertices`` and add each endpoint's degree."""
    degree_lookups = {
        side: vertices.where(all_not_null(side)).select(
            side, F.col("degree").alias(name)
        )
        for side, name in _DEGREE_COLUMNS.items()
    }
    return join_lookups(edges, degree_lookups).select(
        *_PAIR_COLUMNS, *_DEGREE_COLUMNS.values()
    )


def _remove_vertices(
    vertices: DataFrame, to_remove: DataFrame, edges: DataFrame
) -> DataFrame:
    """Drop ``to_remove`` and return the vertices that still have edges, with their updated ``degree``.

    Vertices removed in this or an earlier pass end up with degree <= 0 and are filtered out.
    """
    deltas = vertices.unionByName(to_remove.withColumn("degree", -F.col("degree")))
    for side in _PAIR_COLUMNS:
        removed_edges = join_few(
            edges, to_remove.where(all_not_null(side)).select(side), side, "left_semi"
        )
        deltas = deltas.unionByName(
            removed_edges.withColumns({side: F.lit(None), "degree": F.lit(-1)})
        )
    return (
        deltas.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("degree").alias("degree"))
        .where("degree > 0")
    )


def _partition_unstable_components(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the edges of each ``component`` with a vertex below ``min_degree``, each in a bounded-size ``part``."""
    endpoints = {
        "src": F.concat_ws(":", F.lit("user"), "user_id"),
        "dst": F.concat_ws(":", F.lit("book"), "isbn"),
    }
    edges = materialize(edges.withColumns(endpoints))
    component_edges = materialize(
        join_lookup(edges, connected_components(edges).toDF("src", "component"), "src")
    )
    unstable_components = (
        component_edges.groupBy("component")
        .agg(
            F.ceil(F.count("*") / EDGES_PER_GROUP).alias("parts"),
            F.min(F.least(*_DEGREE_COLUMNS.values())).alias("weakest"),
        )
        .where(F.col("weakest") < min_degree)
    )
    return join_lookup(component_edges, unstable_components, "component").withColumn(
        "part", F.pmod(F.hash("user_id"), "parts")
    )


def _cascade_removals(candidate_edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the vertices removed by peeling each group of ``candidate_edges`` to convergence.

    Edges outside a group are assumed to remain, so a vertex removed here is also outside the global k-core.
    """

    def peel_group(pdf: pd.DataFrame) -> pd.DataFrame:
        user_codes, book_codes = (pd.factorize(pdf[side])[0] for side in _PAIR_COLUMNS)
        user_slack, book_slack = (
            pdf[name].to_numpy() - min_degree for name in _DEGREE_COLUMNS.values()
        )
        edge_removed = np.zeros(len(pdf), bool)
        while True:
            user_removed = (
                np.bincount(user_codes, edge_removed)[user_codes] > user_slack
            )
            book_removed = (
                np.bincount(book_codes, edge_removed)[book_codes] > book_slack
            )
            if (edge_removed == (user_removed | book_removed)).all():
                return pdf[edge_columns].assign(
                    user_falls=user_removed, book_falls=book_removed
                )[edge_removed]
            edge_removed = user_removed | book_removed

    edge_columns = candidate_edges.columns
    removed_edges = materialize(
        _partition_unstable_components(candidate_edges, min_degree)
        .groupBy("component", "part")
        .applyInPandas(
            peel_group,
            f"{candidate_edges.schema.toDDL()}, user_falls boolean, book_falls boolean",
        )
    )
    removed_users = removed_edges.where("user_falls").selectExpr(
        "user_id", "null as isbn", "user_books as degree"
    )
    return removed_users.union(
        removed_edges.where("book_falls").selectExpr("null", "isbn", "book_users")
    )


def compute_k_core(ratings: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest set of distinct edges in which every user and book has degree >= ``min_degree``."""
    edges = partition_edges_by_user(ratings.where(all_not_null(*_PAIR_COLUMNS))).select(
        *_PAIR_COLUMNS
    )
    checkpoints = IterationCheckpoints()
    degrees = edges.groupingSets(
        [[side] for side in _PAIR_COLUMNS], *_PAIR_COLUMNS
    ).agg(F.count("*").alias("degree"))
    vertices = checkpoints.save(degrees)
    for iteration in count():
        to_remove = vertices.where(F.col("degree") < min_degree)
        if to_remove.isEmpty():
            return _with_degrees(edges, vertices)
        if iteration >= SIMPLE_PEELING_PASSES:
            candidates = vertices.where(F.col("degree") < 2 * min_degree)
            candidate_book_edges = join_few(
                edges,
                candidates.where(all_not_null("isbn")).select("isbn"),
                "isbn",
                "left_semi",
            )
            candidate_edges = _with_degrees(
                materialize(candidate_book_edges), candidates
            )
            to_remove = materialize(
                to_remove.unionByName(
                    _cascade_removals(candidate_edges, min_degree)
                ).distinct()
            )
        vertices = checkpoints.save(_remove_vertices(vertices, to_remove, edges))
