"""Bidirectional PageRank and HITS on the user-book graph; unlike one-way ranks, these vary by user.

The graph is bipartite, so a score after ``n`` synchronous iterations depends on a single sequence
of ``n`` passes alternating between users and books. Only that sequence is computed.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import ITERATIONS, RESET_PROBABILITY
from shelfgraph.functions.cells import Columns
from shelfgraph.graph.pagerank import RankSettings
from shelfgraph.graph.rating_graph import RatingGraph, union_as_vertices, side_of
from shelfgraph.plans.scratch import IterationCheckpoints, materialize
from shelfgraph.reporting import log_metrics
from shelfgraph.sources.keyed_table import KeyedTable

# Below this tolerance, floating-point summation error could prevent convergence.
_MIN_TOLERANCE = 1e-10

# Normalisation applies a common factor, so it can be deferred this many iterations without overflowing a double.
_UNSCALED_ITERATIONS = 8


def _rank_contributions(ranks: DataFrame) -> DataFrame:
    return ranks.selectExpr(side_of(ranks), "1 as degree", "rank / degree as rank")


def _apply_rank_update(sums: DataFrame, settings: RankSettings) -> DataFrame:
    return sums.withColumns(
        {"degree": F.col("degree").cast("long"), "rank": settings.step(F.col("rank"))}
    )


def _propagate_ranks(
    graph: RatingGraph, ranks: DataFrame, settings: RankSettings
) -> DataFrame:
    """Return the ``degree`` and updated ``rank`` of the vertices on the opposite side."""
    return _apply_rank_update(graph.parts.sums(_rank_contributions(ranks)), settings)


def _propagate_two_hops(
    graph: RatingGraph, ranks: DataFrame, settings: RankSettings
) -> DataFrame:
    """Compute two passes of :func:`_propagate_ranks` without an intermediate table."""
    reset = settings.reset

    def compute_contribs(sums: Columns) -> Columns:
        rank = reset + (1 - reset) * sums["rank"]
        return {"degree": np.ones_like(rank), "rank": rank / sums["degree"]}

    return _apply_rank_update(
        graph.parts.round_trip(_rank_contributions(ranks), compute_contribs), settings
    )


def user_ranks(
    graph: RatingGraph, settings: RankSettings = RankSettings()
) -> DataFrame:
    """Return ``user_id, rank`` after a fixed number of iterations over bidirectional edges."""
    checkpoints = IterationCheckpoints()
    first_side = "isbn" if settings.iterations % 2 else "user_id"
    ranks = checkpoints.save(
        graph.parts.degrees(first_side).withColumn("rank", F.lit(1.0))
    )
    if first_side == "user_id":
        ranks = checkpoints.save(_propagate_ranks(graph, ranks, settings))
    for _ in range((settings.iterations - 1) // 2):
        ranks = checkpoints.save(_propagate_two_hops(graph, ranks, settings))
    return checkpoints.save(
        _propagate_ranks(graph, ranks, settings).select("user_id", "rank")
    )


@dataclass(frozen=True)
class _ChebyshevAccelerator:
    """Chebyshev acceleration for an iteration whose errors decay by factors between 0 and ``contraction``."""

    contraction: float

    @property
    def _spread(self) -> float:
        return self.contraction / (2 - self.contraction)

    def iterations_for(self, reduction: float) -> float:
        """Estimate the accelerated iterations needed to cut the error to ``reduction`` times its initial value."""
        rate = self._spread / (1 + math.sqrt(1 - self._spread**2))
        return math.log(reduction, rate) if rate else 0

    def next_value(
        self, iteration: int, previous: Column, current: Column, residual: Column
    ) -> Column:
        """Return the value after ``iteration``; ``residual`` is the change an unaccelerated step would make."""
        momentum = 1.0
        for step in range(2, iteration + 1):
            momentum = 1 / (1 - self._spread**2 * momentum / (2 if step == 2 else 4))
        return previous + momentum * (
            current + (1 + self._spread) * residual - previous
        )


def _initial_ranks(graph: RatingGraph, settings: RankSettings) -> DataFrame:
    """Initialise book ranks by distributing their closed-form total in proportion to degree."""
    count_exprs = (
        F.approx_count_distinct("user_id"),
        F.approx_count_distinct("isbn"),
        F.sum("copies"),
    )
    user_count, book_count, edge_count = graph.links.agg(*count_exprs).first()
    total_book_rank = (book_count + (1 - settings.reset) * user_count) / (
        2 - settings.reset
    )
    rank = F.col("degree") * (total_book_rank / (edge_count or 1))
    return graph.parts.degrees("isbn").withColumns(
        {"rank": rank, "previous": rank, "change": F.lit(0)}
    )


def _next_state(
    books: DataFrame,
    updated: DataFrame,
    accelerator: _ChebyshevAccelerator,
    iteration: int,
) -> DataFrame:
    """Return each book's accelerated ``rank``, its ``previous`` rank and the unaccelerated ``change``."""
    history = books.selectExpr("isbn", "previous as earlier", "rank as previous")
    joined = updated.join(history, "isbn", "full").withColumn(
        "change", F.col("rank") - F.col("previous")
    )
    rank = accelerator.next_value(
        iteration, F.col("earlier"), F.col("previous"), F.col("change")
    )
    return joined.withColumn("rank", rank)


def _measure_convergence(books: DataFrame, contraction: float) -> tuple[float, float]:
    """Return the maximum absolute change and an upper bound on the relative error of any vertex."""
    aggs = "max(abs(change))", "max(abs(change) / degree)", "min(previous / degree)"
    stats = books.selectExpr("count_if(change is null)", *aggs).first()
    unranked, max_change, change_per_edge, rank_per_edge = stats
    if unranked:
        raise RuntimeError(
            f"The saved ranks do not belong to this graph: {unranked} books have none."
        )
    if max_change is None:
        return 0.0, 0.0
    error_per_edge = change_per_edge / (1 - contraction)
    rank_lower_bound = rank_per_edge - error_per_edge
    return max_change, (
        error_per_edge / rank_lower_bound if rank_lower_bound > 0 else math.inf
    )


def _fingerprint(graph: RatingGraph, reset: float) -> str:
    """Fingerprint the graph and ``reset``, independent of row order and partitioning. Assumes distinct edges."""
    hashes = F.xxhash64("user_id", "isbn", "copies")
    edge_count, digest = graph.links.agg(F.count("*"), F.hex(F.bit_xor(hashes))).first()
    return f"books_of_{edge_count}_links_{digest}_reset_{reset}"


def run_pagerank_to_convergence(
    graph: RatingGraph,
    state_dir: str,
    *,
    reset: float = RESET_PROBABILITY,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each vertex's bidirectional ``pagerank`` to within a relative error of ``tolerance``.

    Each iteration propagates book ranks to users and back, with Chebyshev acceleration (Golub
    and Varga, 1961). The maximum change per edge bounds the error per edge of every vertex, and the
    run stops when that bound meets the tolerance. Every iteration is checkpointed in ``state_dir`` under a
    fingerprint of the edges and ``reset``, so a run only resumes from state computed for the same inputs.
    """
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"tolerance must be at least {_MIN_TOLERANCE}, got {tolerance}"
        )
    settings = RankSettings(reset)
    accelerator = _ChebyshevAccelerator((1 - reset) ** 2)
    schema = "isbn string, degree bigint, rank double, previous double, change double"
    state = KeyedTable(
        graph.links.sparkSession,
        f"{state_dir}/{_fingerprint(graph, reset)}",
        schema,
        keys=[],
    )
    if state.version < 0:
        state.replace(0, _initial_ranks(graph, settings))

    books = state.read()
    for iteration in count(state.version + 1):
        updated = _propagate_two_hops(graph, books, settings)
        state.replace(iteration, _next_state(books, updated, accelerator, iteration))
        books = state.read()
        if iteration < accelerator.iterations_for(tolerance):
            continue
        last_change, error = _measure_convergence(books, accelerator.contraction)
        if error <= tolerance:
            log_metrics(
                "two-way PageRank", iterations=iteration, last_change=last_change
            )
            books = books.selectExpr("isbn", "degree", "previous + change as rank")
            users = materialize(_propagate_ranks(graph, books, settings).drop("degree"))
            return union_as_vertices(users, books).withColumnRenamed("rank", "pagerank")


def hubs_and_authorities(graph: RatingGraph, iterations: int = ITERATIONS) -> DataFrame:
    """Compute Kleinberg's HITS ``score`` per vertex, normalised so the top user and top book both score 1."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    checkpoints = IterationCheckpoints()

    def normalise(scores: DataFrame) -> DataFrame:
        return scores.withColumn(
            "score", F.col("score") / scores.agg(F.max("score")).scalar()
        )

    books = checkpoints.save(
        graph.parts.degrees("isbn").selectExpr("isbn", "double(degree) as score")
    )
    for iteration in range(1, iterations):
        authorities = books if iteration % _UNSCALED_ITERATIONS else normalise(books)
        books = checkpoints.save(graph.parts.round_trip(authorities, lambda sums: sums))
    return union_as_vertices(
        normalise(materialize(graph.parts.sums(books))), normalise(books)
    )
