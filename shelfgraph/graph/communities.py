"""Community detection by label propagation between users and books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import ITERATIONS
from shelfgraph.graph.rating_graph import VERTEX_KEY, RatingGraph, union_as_vertices
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import number_rows
from shelfgraph.plans.scratch import materialize


def propagate_labels(
    graph: RatingGraph, iterations: int = ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices with their numeric ``label``, and a lookup from label to ``community``.

    Every book starts as its own community. Users then take the most frequent label among their
    books, and books the most frequent among their users. Ties go to the label of the book with fewer
    readers, which keeps a bestseller's label from dominating the graph, and then to the smaller label.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    # Encode labels as integers in tie-break order.
    reader_counts = materialize(graph.parts.degrees("isbn").drop("degree"))
    initial_labels = book_labels = number_rows(
        reader_counts, ["links", "isbn"], "label"
    ).drop("links")
    for _ in range(iterations):
        user_labels = graph.parts.commonest(book_labels)
        book_labels = graph.parts.commonest(user_labels)
    return union_as_vertices(
        user_labels, book_labels
    ), initial_labels.withColumnRenamed("isbn", "community")


def communities(graph: RatingGraph, iterations: int = ITERATIONS) -> DataFrame:
    """Return each vertex with its ``community`` and the community's size (users plus books)."""
    vertices, label_lookup = propagate_labels(graph, iterations)
    sizes = (
        vertices.groupBy("label")
        .agg(F.count("*").alias("community_size"))
        .join(label_lookup, "label")
    )
    return join_lookup(vertices, sizes, "label").select(
        *VERTEX_KEY, "community", "community_size"
    )
