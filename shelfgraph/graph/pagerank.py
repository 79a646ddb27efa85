"""PageRank with a fixed number of iterations.

All ranks are initialised to 1. Each iteration synchronously updates them to ``reset + (1 - reset) * inflow``,
where each source divides its rank among its outgoing edges. The rank of dangling vertices is not
redistributed; instead the final ranks are normalised to sum to the number of vertices.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import ITERATIONS, RESET_PROBABILITY
from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.plans.joins import SkewedRows, join_lookup
from shelfgraph.plans.scratch import IterationCheckpoints, materialize
from shelfgraph.plans.screens import anti_join_lookup


@dataclass(frozen=True)
class RankSettings:
    reset: float = RESET_PROBABILITY
    iterations: int = ITERATIONS

    def __post_init__(self) -> None:
        if not 0 < self.reset <= 1:
            raise ValueError(f"reset must be above 0 and at most 1, got {self.reset}")
        if self.iterations < 1:
            raise ValueError(f"iterations must be at least 1, got {self.iterations}")

    def step(self, inflow):
        """Return the updated rank of a vertex given its ``inflow``, either a number or a column."""
        return self.reset + (1 - self.reset) * inflow


def filter_edges_by_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the ``edges`` whose ``src`` and ``dst`` both match an ``id`` in ``vertices``."""
    edges = edges.filter(all_not_null("src", "dst"))
    endpoints = edges.selectExpr("explode(array(src, dst)) as id", "false as is_listed")
    ids = (
        endpoints.union(vertices.selectExpr("id", "true"))
        .groupBy("id")
        .agg(F.max("is_listed").alias("listed"))
    )
    unknown_ids = materialize(ids.filter("not listed").select("id"))
    return anti_join_lookup(
        anti_join_lookup(edges, unknown_ids.toDF("dst"), "dst"),
        unknown_ids.toDF("src"),
        "src",
    )


def pagerank(
    edges: DataFrame,
    settings: RankSettings = RankSettings(),
    *,
    weight: str | None = None,
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Compute ``id, pagerank`` for a directed graph given as ``src, dst`` edges.

    Parallel edges and self-loops are treated as ordinary edges. Null and negative weights count as 0; without
    a ``weight`` column, all edges are weighted equally. If ``vertices`` is given, all of them (including
    isolated ones) are returned with their original columns, and edges with an unknown endpoint are ignored.
    """
    if vertices is None:
        return _run_pagerank(edges, settings, {"pagerank": weight}).drop("degree")
    ranks = _run_pagerank(
        filter_edges_by_vertices(edges, vertices),
        settings,
        {"pagerank": weight},
        vertices,
    )
    return vertices.join(ranks.drop("degree"), "id")


def plain_and_weighted_ranks(
    vertices: DataFrame, edges: DataFrame, settings: RankSettings
) -> DataFrame:
    """Add ``degree``, ``pagerank`` and ``weighted_pagerank`` to ``vertices``; a self-loop counts once."""
    rank_specs = {"pagerank": None, "weighted_pagerank": "weight"}
    return vertices.join(
        _run_pagerank(
            filter_edges_by_vertices(edges, vertices), settings, rank_specs, vertices
        ),
        "id",
    )


def _vertex_totals(
    edges: DataFrame, rank_cols: list[str], extra_vertices: DataFrame | None
) -> DataFrame:
    """Aggregate per ``id``: ``degree``, ``is_reached`` (has an incoming edge) and total outgoing weights."""
    endpoints = edges.selectExpr("src as id", "1 as degree", *rank_cols).unionByName(
        edges.selectExpr(
            "dst as id", "int(src != dst) as degree", "true as is_reached"
        ),
        allowMissingColumns=True,
    )
    if extra_vertices is not None:
        extra_ids = extra_vertices.filter(all_not_null("id")).selectExpr(
            "id", "0 as degree"
        )
        endpoints = endpoints.unionByName(extra_ids, allowMissingColumns=True)
    return endpoints.groupBy("id").agg(
        F.sum("degree").alias("degree"),
        F.max("is_reached").isNotNull().alias("is_reached"),
        *(F.sum(name).alias(f"outgoing_{name}") for name in rank_cols),
    )


def _transition_weights(
    edges: DataFrame, vertices: DataFrame, rank_cols: list[str]
) -> DataFrame:
    """Compute the fraction of each ``src`` rank that is propagated to each ``dst``.

    Sources with no incoming edges always have equal ranks, so their weights are summed under a null ``src``.
    """
    sources = vertices.drop("degree").withColumnRenamed("id", "src")
    weights = (
        F.sum(F.try_divide(name, f"outgoing_{name}")).alias(name) for name in rank_cols
    )
    src_key = F.when(F.col("is_reached"), F.col("src")).alias("src")
    return SkewedRows(edges, "src").join(sources).groupBy(src_key, "dst").agg(*weights)


def _run_pagerank(
    edges: DataFrame,
    settings: RankSettings,
    rank_specs: dict[str, str | None],
    extra_vertices: DataFrame | None = None,
) -> DataFrame:
    """Compute ``id, degree`` and the rank columns for all edge endpoints and ``extra_vertices``.

    ``rank_specs`` maps each rank column to its weight column or None. All ranks share the same passes over the edges.
    """
    weights = (
        (F.lit(1) if weight is None else F.greatest(weight, F.lit(0)))
        .cast("double")
        .alias(name)
        for name, weight in rank_specs.items()
    )
    rank_cols = list(rank_specs)
    edges = materialize(
        edges.filter(all_not_null("src", "dst")).select("src", "dst", *weights)
    )
    vertices = materialize(_vertex_totals(edges, rank_cols, extra_vertices))
    transitions = materialize(_transition_weights(edges, vertices, rank_cols))

    def update_ranks(contribs: DataFrame) -> DataFrame:
        ranks = (
            settings.step(null_to_zero(F.sum(name))).alias(name) for name in rank_cols
        )
        return checkpoints.save(contribs.groupBy(F.col("dst").alias("id")).agg(*ranks))

    outgoing = SkewedRows(transitions.filter(all_not_null("src")), "src", reuse=True)
    checkpoints = IterationCheckpoints()
    constant_contribs = transitions.filter("src is null").select(
        "dst", *(settings.reset * F.col(name) for name in rank_cols)
    )
    dst_ranks = update_ranks(transitions)
    try:
        for _ in range(settings.iterations - 1):
            joined = outgoing.join(
                dst_ranks.toDF("src", *(f"held_{name}" for name in rank_cols))
            )
            contribs = joined.selectExpr(
                "dst", *(f"{name} * held_{name} as {name}" for name in rank_cols)
            )
            dst_ranks = update_ranks(contribs.union(constant_contribs))
    finally:
        outgoing.release()

    reset_ranks = vertices.filter("not is_reached").withColumns(
        dict.fromkeys(rank_cols, F.lit(float(settings.reset)))
    )
    means = (
        dst_ranks.select(*rank_cols)
        .union(reset_ranks.select(*rank_cols))
        .agg(*map(F.avg, rank_cols))
        .first()
    )
    ranks = vertices.filter("is_reached").join(dst_ranks, "id").unionByName(reset_ranks)
    normalised = (
        (F.col(name) / mean).alias(name) for name, mean in zip(rank_cols, means)
    )
    return ranks.select("id", "degree", *normalised)


@dataclass(frozen=True)
class OneWayScale:
    """Closed-form PageRank for a graph whose edges all point from users to books.

    Users have no incoming edges, so their rank is ``reset`` from the first iteration on and all ranks
    converge after the second. Iterating would only repeat the same pass over the edges.
    """

    settings: RankSettings
    users: int
    passing_users: int
    books: int

    @property
    def _passed_on(self) -> float:
        """A user's rank at the start of the final iteration."""
        return 1.0 if self.settings.iterations == 1 else self.settings.reset

    def rank(self, inflow: Column) -> Column:
        """Return the normalised rank of a vertex whose incoming transition weights sum to ``inflow``."""
        vertex_count = self.users + self.books
        reset = self.settings.reset
        total = (
            reset * vertex_count + (1 - reset) * self._passed_on * self.passing_users
        )
        return self.settings.step(self._passed_on * inflow) * (
            vertex_count / total if total else 1.0
        )


class OneWayRanks:
    """Equivalent of :func:`pagerank` on the user-to-book graph, in two passes over the filtered ratings."""

    def __init__(
        self,
        kept: DataFrame,
        settings: RankSettings = RankSettings(),
        weight: Column | None = None,
    ) -> None:
        self._settings = settings
        edges = kept.select(
            "user_id", "isbn", (F.lit(1) if weight is None else weight).alias("w")
        )
        self._users = materialize(
            edges.groupBy("user_id").agg(F.sum("w").alias("outgoing"))
        )
        self.inflows = materialize(
            join_lookup(edges, self._users, "user_id")
            .groupBy("isbn")
            .agg(
                F.count("*").alias("row_count"),
                null_to_zero(F.sum(F.try_divide("w", "outgoing"))).alias("inflow"),
            )
        )

    @cached_property
    def _scale(self) -> OneWayScale:
        vertices = self._users.select("outgoing").union(
            self.inflows.select(F.lit(None))
        )
        counts = vertices.selectExpr(
            "count(outgoing)", "count_if(outgoing > 0)", "count_if(outgoing is null)"
        )
        return OneWayScale(self._settings, *counts.first())

    def users(self) -> DataFrame:
        """Return ``user_id, pagerank``; all users have the same rank."""
        return self._users.select(
            "user_id", self._scale.rank(F.lit(0.0)).alias("pagerank")
        )

    def books(self) -> DataFrame:
        """Return ``isbn, pagerank`` and each book's in-degree as ``row_count``."""
        rank = self._scale.rank(F.col("inflow"))
        return self.inflows.select("isbn", rank.alias("pagerank"), "row_count")


def one_way_user_ranks(
    kept: DataFrame, settings: RankSettings = RankSettings()
) -> DataFrame:
    """Compute the same result as :meth:`OneWayRanks.users` using only the vertex counts."""
    users = materialize(kept.select("user_id").distinct())
    user_count = users.count()
    book_count = kept.select("isbn").distinct().count()
    scale = OneWayScale(settings, user_count, user_count, book_count)
    return users.withColumn("pagerank", scale.rank(F.lit(0.0)))
