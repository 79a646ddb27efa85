"""Personalised PageRank for many source users at once.

Sources share passes over the edges: they are split into groups (``convoy``), and each row has one score
column per source in its group (indexed by ``lane``). A pass shuffles up to one score per edge and source,
so on a large graph the sources are processed in batches, each of which frees its disk space for the next.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame

from shelfgraph.graph.pagerank import RankSettings
from shelfgraph.graph.rating_graph import RatingGraph, side_of
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import number_rows
from shelfgraph.plans.scratch import IterationCheckpoints, materialize

MAX_SOURCES_PER_GROUP = 32
SCORES_PER_PASS = 250_000_000

# With fewer sources per batch, ids would make up most of the shuffled data.
_MIN_BATCH_SIZE = 8


def _assign_source_groups(sources: DataFrame) -> tuple[DataFrame, list[str]]:
    """Split numbered sources evenly into the fewest groups; return the assignments and score column names."""
    source_count = max(sources.count(), 1)
    group_size = math.ceil(
        source_count / math.ceil(source_count / MAX_SOURCES_PER_GROUP)
    )
    group_exprs = (
        f"(seat - 1) div {group_size} as convoy",
        f"int((seat - 1) % {group_size}) as lane",
    )
    return sources.selectExpr("user_id", *group_exprs), [
        f"lane_{i}" for i in range(group_size)
    ]


def personalised_ranks(
    graph: RatingGraph, sources: DataFrame, settings: RankSettings = RankSettings()
) -> DataFrame:
    """Return ``user_id, isbn, score`` for books reached by a random walk with restart from each source user.

    Only the alternating sequence of passes that ends on the book side is computed.
    """
    degrees = run_concurrently(
        sources.sparkSession,
        lambda: materialize(graph.degrees("user_id")),
        lambda: materialize(graph.degrees("isbn")),
    )
    known_sources = join_lookup(
        degrees[0].select("user_id"), sources, "user_id", "left_semi"
    )
    numbered = number_rows(known_sources, ["user_id"], "seat")
    batch_size = max(SCORES_PER_PASS // max(graph.links.count(), 1), _MIN_BATCH_SIZE)
    batch_count = max(math.ceil(numbered.count() / batch_size), 1)
    batched = numbered.selectExpr(
        "user_id",
        f"seat % {batch_count} as trip",
        f"(seat - 1) div {batch_count} + 1 as seat",
    )
    scores = (
        _rank_source_batch(graph, batched.filter(f"trip = {i}"), *degrees, settings)
        for i in range(batch_count)
    )
    return reduce(DataFrame.union, scores)


def _rank_source_batch(
    graph: RatingGraph,
    sources: DataFrame,
    user_degrees: DataFrame,
    book_degrees: DataFrame,
    settings: RankSettings,
) -> DataFrame:
    """Compute scores for one batch of numbered ``sources``, sharing every pass over the edges."""
    assignments, score_cols = _assign_source_groups(sources)
    checkpoints = IterationCheckpoints()

    def build_restart_scores(score: float) -> DataFrame:
        one_hot = (
            f"if(lane = {i}, {score}D, 0D) as {name}"
            for i, name in enumerate(score_cols)
        )
        return assignments.selectExpr("user_id", "convoy", *one_hot)

    def sum_by_vertex(contribs: DataFrame) -> DataFrame:
        side = side_of(contribs)
        return (
            contribs.groupBy(side, "convoy")
            .sum(*score_cols)
            .toDF(side, "convoy", *score_cols)
        )

    def propagate(contribs: DataFrame) -> DataFrame:
        side = side_of(contribs)
        degrees = user_degrees if side == "user_id" else book_degrees
        contrib_exprs = (
            f"{1 - settings.reset}D * {name} / degree as {name}" for name in score_cols
        )
        outgoing = (
            sum_by_vertex(contribs)
            .join(degrees, side)
            .selectExpr(side, "convoy", *contrib_exprs)
        )
        messages = graph.send(checkpoints.save(outgoing))
        return messages.selectExpr(
            side_of(messages),
            "convoy",
            *(f"copies * {name} as {name}" for name in score_cols),
        )

    # With an even iteration count, start after the first iteration, when each source's score equals the reset.
    book_contribs = propagate(
        build_restart_scores(1.0 if settings.iterations % 2 else settings.reset)
    )
    for _ in range((settings.iterations - 1) // 2):
        book_contribs = propagate(
            propagate(book_contribs).union(build_restart_scores(settings.reset))
        )
    scores = checkpoints.save(sum_by_vertex(book_contribs)).selectExpr(
        "isbn", "convoy", f"posexplode(array({', '.join(score_cols)})) as (lane, score)"
    )
    positive_scores = join_lookup(
        scores.filter("score > 0"), assignments, ["convoy", "lane"]
    )
    return positive_scores.select("user_id", "isbn", "score")
