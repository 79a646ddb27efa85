"""Connected components by iterative graph contraction.

Every vertex merges into its highest-priority neighbour, and the edges between the merged groups
form the next, smaller graph. Priority is floor(log2(degree)), with ties broken by a hash that is
reseeded each iteration. Hubs therefore absorb their neighbours immediately, and a path of any length
contracts in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.graph.rating_graph import VERTEX_KEY, RatingGraph, union_as_vertices
from shelfgraph.plans.joins import join_lookups, join_lookup
from shelfgraph.plans.ordering import number_rows
from shelfgraph.plans.scratch import IterationCheckpoints, materialize
from shelfgraph.plans.screens import join_few


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter("src != dst").select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex ``id`` to a ``component``: the highest-priority vertex among itself and its neighbours."""
    magnitude = F.shiftleft(F.floor(F.log2("count")), 56)
    priorities = materialize(
        edges.select(F.explode(F.array("src", "dst")).alias("dst"))
        .groupBy("dst")
        .count()
        .select(
            "dst",
            (magnitude + F.shiftrightunsigned(F.xxhash64("dst", F.lit(seed)), 8)).alias(
                "p"
            ),
        )
    )
    neighbours = join_lookup(edges.union(edges.select("dst", "src")), priorities, "dst")
    return (
        neighbours.unionByName(priorities.withColumn("src", F.col("dst")))
        .groupBy(F.col("src").alias("id"))
        .agg(F.max_by("dst", "p").alias("component"))
    )


def _relabel(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Replace the ids in ``columns`` with their component from ``mapping``, keeping unmatched ids."""
    joined = join_lookups(
        df, {name: mapping.toDF(name, f"_new_{name}") for name in columns}, "left"
    )
    relabelled = joined.withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in columns}
    )
    return relabelled.select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for each vertex with a ``src, dst`` edge to or from another vertex.

    Each component is identified by the id of one of its vertices.
    """
    checkpoints, mappings = IterationCheckpoints(), []
    edges = checkpoints.save(_to_undirected(edges))
    while not mappings or not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, seed=len(mappings)))
        edges = checkpoints.save(
            _to_undirected(_relabel(edges, ["src", "dst"], mapping))
        )
        mappings.append(mapping)
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = checkpoints.save(_relabel(mapping, ["component"], components))
    return components


def _contract_around_hubs(graph: RatingGraph) -> tuple[DataFrame, DataFrame]:
    """Return the vertices with a nearby high-degree book as ``component``, and the edges between components."""
    books = number_rows(
        materialize(graph.parts.degrees("isbn")),
        [F.desc("degree"), "isbn"],
        "component",
    )
    books = materialize(
        graph.parts.least(graph.parts.least(books.select("isbn", "component")))
    )
    users = materialize(
        graph.parts.least(books.withColumn("negated", -F.col("component")))
    )
    # Only users whose books span multiple components create edges between them.
    bridge_users = materialize(
        users.filter("component != -negated").selectExpr("user_id", "component as src")
    )
    bridge_edges = materialize(
        join_few(graph.links, bridge_users, "user_id").select("src", "isbn").distinct()
    )
    edges = join_lookup(
        bridge_edges, books.withColumnRenamed("component", "dst"), "isbn"
    )
    return union_as_vertices(users.drop("negated"), books), edges


def rating_islands(graph: RatingGraph) -> DataFrame:
    """Return each vertex's connected component, identified by its minimum user id, with user and book counts."""
    contracted, edges = _contract_around_hubs(graph)
    vertices = materialize(
        _relabel(contracted, ["component"], connected_components(edges))
    )
    is_user = F.col("vertex_type") == "user"
    component_stats = vertices.groupBy("component").agg(
        F.min(F.when(is_user, F.col("raw_id").try_cast("long"))).alias("component_id"),
        F.count_if(is_user).alias("component_users"),
        F.count_if(~is_user).alias("component_books"),
    )
    return join_lookup(vertices, component_stats, "component").select(
        *VERTEX_KEY, *component_stats.columns[1:]
    )
