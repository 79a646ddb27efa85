"""Rating graph structure: vertices, edges, degree distribution, k-core, components and communities."""

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.defaults import ITERATIONS, MIN_RATINGS
from shelfgraph.graph.communities import communities
from shelfgraph.graph.components import rating_islands
from shelfgraph.graph.core import compute_k_core
from shelfgraph.graph.rating_graph import degrees, build_edge_table, build_vertex_table
from shelfgraph.graph.reports import degree_histogram
from shelfgraph.jobs.inputs import read_graph_by_user, read_filtered_ratings
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.sinks import output_folder, write_table


def rating_graph_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the vertex and edge tables of the rating graph and return every vertex's degree."""
    ratings = read_filtered_ratings(spark, data_dir, min_ratings)
    folder = output_folder(spark, output_dir)

    def write_vertices() -> DataFrame:
        vertices = materialize(degrees(ratings))
        write_table(build_vertex_table(vertices), f"{folder}/vertices")
        return vertices

    return run_concurrently(
        spark,
        write_vertices,
        lambda: write_table(build_edge_table(ratings), f"{folder}/edges"),
    )[0]


def graph_vertices(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the rating graph's vertices with the ``id, type`` schema used by graph tools."""
    return build_vertex_table(
        degrees(read_filtered_ratings(spark, data_dir, min_ratings))
    )


def graph_edges(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the rating graph's edges with the ``src, dst, weight`` schema used by graph tools."""
    return build_edge_table(read_filtered_ratings(spark, data_dir, min_ratings))


def degree_distribution(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute the degree distribution of user and book vertices."""
    return degree_histogram(
        degrees(read_filtered_ratings(spark, data_dir, min_ratings))
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, *, minimum: int = MIN_RATINGS
) -> DataFrame:
    """Compute the k-core by iteratively removing users and books with degree below ``minimum``."""
    return compute_k_core(read_table(spark, data_dir, "ratings"), minimum)


def rating_graph_components(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Find the rating graph's connected components. Recommendations never cross components."""
    with read_graph_by_user(spark, data_dir, min_ratings) as graph:
        return rating_islands(graph)


def reading_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Detect communities of users and books in the rating graph using label propagation."""
    with read_graph_by_user(spark, data_dir, min_ratings) as graph:
        return communities(graph, iterations)
