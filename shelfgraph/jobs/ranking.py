"""Jobs that rank users and books on the rating graph."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.defaults import ITERATIONS, MIN_RATINGS, RESET_PROBABILITY, TOP_N
from shelfgraph.graph import reports, two_way
from shelfgraph.graph.history import RankHistory, get_event_weeks
from shelfgraph.graph.pagerank import (
    OneWayRanks,
    RankSettings,
    one_way_user_ranks,
    pagerank,
    plain_and_weighted_ranks,
)
from shelfgraph.graph.rating_graph import (
    union_as_vertices,
    build_edge_table,
    build_vertex_table,
)
from shelfgraph.graph.sequences import read_next_edges
from shelfgraph.jobs.inputs import read_graph_by_user, read_filtered_ratings
from shelfgraph.operators.catalogue import listed_isbns
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.sinks import output_folder, write_csv


def save_top_books(
    book_ranks: DataFrame, books: DataFrame, top: int, output_dir: str
) -> DataFrame:
    """Overwrite ``top_books`` in ``output_dir`` with a single CSV file and return its rows."""
    top_books = materialize(reports.top_books(book_ranks, books, top))
    write_csv(top_books, f"{output_dir}/top_books", files=1, order=reports.book_order())
    return top_books


def save_top_users(user_ranks: DataFrame, top: int, output_dir: str) -> DataFrame:
    """Overwrite ``top_users`` in ``output_dir`` with a single CSV file and return its rows."""
    top_users = materialize(reports.top_users(user_ranks, top))
    write_csv(top_users, f"{output_dir}/top_users", files=1, order=reports.user_order())
    return top_users


def top_books_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    top: int = TOP_N,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the top books by PageRank on the user-to-book graph, with title and author."""
    ranks = OneWayRanks(
        read_filtered_ratings(spark, data_dir, min_ratings),
        RankSettings(reset, iterations),
    )
    books = read_table(spark, data_dir, "books")
    return save_top_books(ranks.books(), books, top, output_folder(spark, output_dir))


def top_users_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    top: int = TOP_N,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the top users by PageRank on the user-to-book graph.

    Users have no incoming edges, so they all tie and the lowest IDs are returned.
    Use :func:`pagerank_two_way` for ranks that distinguish between users.
    """
    ranks = one_way_user_ranks(
        read_filtered_ratings(spark, data_dir, min_ratings),
        RankSettings(reset, iterations),
    )
    return save_top_users(ranks, top, output_folder(spark, output_dir))


def pagerank_vertices(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute PageRank for every user and book in the user-to-book graph."""
    ranks = OneWayRanks(
        read_filtered_ratings(spark, data_dir, min_ratings),
        RankSettings(reset, iterations),
    )
    return union_as_vertices(ranks.users(), ranks.books())


def pagerank_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute book PageRank with ratings as edge weights, so higher ratings contribute more rank."""
    filtered_ratings = read_filtered_ratings(spark, data_dir, min_ratings)
    ranks = OneWayRanks(
        filtered_ratings,
        RankSettings(reset, iterations),
        F.greatest("rating", F.lit(0)),
    )
    return ranks.books().select("isbn", "pagerank")


def pagerank_edge_table(
    spark: SparkSession,
    data_dir: str,
    *,
    edges_dir: str | None = None,
    vertices_dir: str | None = None,
    weight: str | None = None,
    min_ratings: int = MIN_RATINGS,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run iterative PageRank on a ``src, dst`` edge table, defaulting to the rating graph's edges.

    The Parquet table in ``edges_dir`` may hold any directed graph, such as the saved rating graph with
    book-to-book edges added. ``weight`` names its edge weight column. If ``vertices_dir`` points to a table
    with an ``id`` column, only those vertices are ranked and their other columns are preserved.
    """
    if edges_dir:
        edges = spark.read.parquet(edges_dir)
    else:
        edges = build_edge_table(read_filtered_ratings(spark, data_dir, min_ratings))
    vertices = spark.read.parquet(vertices_dir) if vertices_dir else None
    return pagerank(
        edges, RankSettings(reset, iterations), weight=weight, vertices=vertices
    )


def pagerank_given_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    vertices_dir: str | None = None,
    edges_dir: str | None = None,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute unweighted and weighted PageRank for a given graph, including isolated vertices.

    The Parquet tables have columns ``id, type`` (vertices) and ``src, dst, weight`` (edges). Vertices
    default to all users and catalogued books, and edges to all ratings. ``raw_id`` is the vertex ID
    with any ``type:`` prefix removed.
    """
    if vertices_dir:
        vertices = spark.read.parquet(vertices_dir).select("id", "type")
    else:
        users = (
            read_table(spark, data_dir, "ratings").select("user_id").dropna().distinct()
        )
        vertices = materialize(
            build_vertex_table(
                union_as_vertices(
                    users, listed_isbns(read_table(spark, data_dir, "books"))
                )
            )
        )
    edges = (
        spark.read.parquet(edges_dir)
        if edges_dir
        else build_edge_table(read_table(spark, data_dir, "ratings"))
    )
    ranks = plain_and_weighted_ranks(vertices, edges, RankSettings(reset, iterations))
    raw_id_expr = (
        "substr(id, if(startswith(id, type || ':'), length(type) + 2, 1)) as raw_id"
    )
    return ranks.selectExpr(
        "type as vertex_type", raw_id_expr, "degree", "pagerank", "weighted_pagerank"
    )


def pagerank_read_next(
    spark: SparkSession,
    data_dir: str,
    *,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run PageRank on the cyclic graph linking each book to the next one rated by the same user."""
    edges = read_next_edges(read_table(spark, data_dir, "rating_events"))
    return pagerank(edges, RankSettings(reset, iterations)).withColumnRenamed(
        "id", "isbn"
    )


def pagerank_two_way(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    reset: float = RESET_PROBABILITY,
    tolerance: float = 1e-3,
    output_dir: str | None = None,
) -> DataFrame:
    """Run PageRank to convergence over bidirectional edges, ranking both users and books.

    To resume an interrupted run on the same ratings, pass its ``output_dir``.
    """
    state_dir = f"{output_folder(spark, output_dir)}/two_way_ranks"
    with read_graph_by_user(spark, data_dir, min_ratings) as graph:
        return two_way.run_pagerank_to_convergence(
            graph, state_dir, reset=reset, tolerance=tolerance
        )


def hubs_and_authorities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Score users as hubs and books as authorities (HITS), avoiding one-way PageRank's tied user ranks."""
    with read_graph_by_user(spark, data_dir, min_ratings) as graph:
        return two_way.hubs_and_authorities(graph, iterations)


def rank_vs_popularity(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compare each book's position by PageRank with its position by rating count."""
    ranks = OneWayRanks(read_filtered_ratings(spark, data_dir, min_ratings))
    return reports.rank_against_popularity(ranks.books())


def author_influence(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Sum book PageRank by author and identify each author's top-ranked book."""
    ranks = OneWayRanks(read_filtered_ratings(spark, data_dir, min_ratings))
    return reports.rank_by_author(ranks.books(), read_table(spark, data_dir, "books"))


def weekly_rank_history(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    top: int = TOP_N,
    redo: Sequence[date] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill end-of-week snapshots of the top books by PageRank for each week in the event feed.

    Weeks already in ``output_dir`` are skipped unless their start date (Monday) is listed in ``redo``.
    """
    ratings = read_table(spark, data_dir, "ratings")
    events = read_table(spark, data_dir, "rating_events")
    history = RankHistory(spark, f"{output_folder(spark, output_dir)}/rank_history")
    completed_weeks = set(history.weeks()) - set(redo)
    pending_weeks = set(get_event_weeks(events)) - completed_weeks
    history.write(ratings, events, pending_weeks, min_ratings=min_ratings, count=top)
    return history.read()
