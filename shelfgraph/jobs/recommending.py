"""Jobs that generate recommendations for target users and expose the intermediate stages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.defaults import (
    ITERATIONS,
    LIST_LENGTH,
    MIN_RATINGS,
    MIN_SUPPORT,
    NEIGHBOURS,
    RESET_PROBABILITY,
    TARGETS,
)
from shelfgraph.functions.ties import relative_tie_key, tie_key
from shelfgraph.graph import two_way
from shelfgraph.graph.pagerank import OneWayRanks, RankSettings
from shelfgraph.graph.personalised import personalised_ranks
from shelfgraph.graph.rating_graph import RatingGraph, partition_edges_by_user
from shelfgraph.graph.reports import influence_ranking
from shelfgraph.jobs.inputs import read_graph, read_filtered_ratings, read_targets
from shelfgraph.operators import single, variants
from shelfgraph.operators.catalogue import (
    mark_catalogued,
    filter_catalogued,
    ratings_by_work,
)
from shelfgraph.operators.impact import measure_min_ratings_impact
from shelfgraph.operators.profiles import most_active_users
from shelfgraph.operators.support import rating_counts
from shelfgraph.operators.targeted import (
    ALREADY_FILTERED,
    TARGET,
    TargetedRecommender,
    compute_coverage_metrics,
    targets_from_text,
)
from shelfgraph.plans.branches import run_concurrently
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import top_overall, top_per_group
from shelfgraph.plans.scratch import materialize
from shelfgraph.reporting import log_metrics
from shelfgraph.sources.dataset import read_table
from shelfgraph.sources.sinks import output_folder, write_csv

SAMPLE_ROWS = 20


def _build_recommender(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] | None,
    min_ratings: int,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
) -> TargetedRecommender:
    return TargetedRecommender(
        read_table(spark, data_dir, "ratings"),
        read_targets(spark, data_dir, targets),
        min_ratings=min_ratings,
        neighbours=neighbours,
        min_support=min_support,
    )


def _recommendation_sort_order() -> list[Column | str]:
    return [TARGET, F.desc("avg_rating"), "isbn", "title", "author"]


def first_recommendations(
    recommendations: DataFrame, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``rows`` recommendations, ordered by target user and then by descending score."""
    return recommendations.orderBy(*_recommendation_sort_order()).limit(rows)


def save_recommendations(
    recommender: TargetedRecommender, books: DataFrame, length: int, output_dir: str
) -> DataFrame:
    """Overwrite ``recommendations`` in ``output_dir`` with a single CSV file and return its rows."""
    recommendations = materialize(recommender.titled_lists(books, length))
    write_csv(
        recommendations,
        f"{output_dir}/recommendations",
        files=1,
        order=_recommendation_sort_order(),
    )
    return recommendations


def recommend_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend the unread books rated highest by each target user's nearest neighbours and save them."""
    recommender = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    )
    books = read_table(spark, data_dir, "books")
    recommendations = save_recommendations(
        recommender, books, length, output_folder(spark, output_dir)
    )
    log_metrics(
        "recommendations",
        **compute_coverage_metrics(recommender.list_lengths(recommendations)),
    )
    return recommendations


def recommend_single(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: str | None = None,
    counts_dir: str | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend books to one user, by default the most active. An unknown ID returns no rows.

    Point ``counts_dir`` at saved ``book_rating_counts`` output to avoid recomputing the counts.
    """
    ratings = read_table(spark, data_dir, "ratings")
    books = read_table(spark, data_dir, "books")
    counts = spark.read.parquet(counts_dir) if counts_dir else rating_counts(ratings)
    target = (
        most_active_users(ratings, 1)
        if user_id is None
        else targets_from_text(spark, [user_id])
    )
    target_row, popular_isbns = run_concurrently(
        spark,
        target.first,
        lambda: materialize(
            counts.filter(F.col("rating_count") >= min_ratings).select("isbn")
        ),
    )
    settings = {"neighbours": neighbours, "min_support": min_support, "length": length}
    return single.recommend_for_user(
        ratings, popular_isbns, books, target_row and target_row.user_id, **settings
    )


def recommend_for_most_active(
    spark: SparkSession,
    data_dir: str,
    *,
    users: int = TARGETS,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend books to the most active users, for datasets without a target list."""
    ratings = read_table(spark, data_dir, "ratings")
    recommender = TargetedRecommender(
        ratings, most_active_users(ratings, users), min_ratings, neighbours, min_support
    )
    return recommender.titled_lists(read_table(spark, data_dir, "books"), length)


def target_history(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the rating history used to generate each target user's recommendations."""
    return _build_recommender(spark, data_dir, targets, min_ratings).history()


def similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Find each target user's nearest neighbours by number of books in common."""
    return _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours
    ).neighbours


def neighbour_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Return all ratings from each target user's neighbours."""
    return _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours
    ).neighbour_ratings()


def unseen_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Return the neighbours' ratings of books that the target user hasn't read."""
    recommender = _build_recommender(spark, data_dir, targets, min_ratings, neighbours)
    return recommender.unread(recommender.neighbour_ratings())


def candidate_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Score all candidates for each target user, before catalogue filtering and top-N selection."""
    recommender = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    )
    flagged_candidates = mark_catalogued(
        recommender.candidates, read_table(spark, data_dir, "books")
    )
    return flagged_candidates.select(*recommender.candidates.columns, "catalogued")


def enriched_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Enrich each target user's catalogued candidates with title and author for manual selection."""
    candidates = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    ).candidates
    catalogue = read_table(spark, data_dir, "books").select("isbn", "title", "author")
    return join_lookup(catalogue, candidates, "isbn").select(
        TARGET, *catalogue.columns, "avg_rating", "rating_count"
    )


def recommendations_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
    rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Preview the first rows of the batch recommendations, ordered by target user and descending score."""
    recommender = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    )
    return first_recommendations(
        recommender.titled_lists(read_table(spark, data_dir, "books"), length), rows
    )


def batch_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Report each target user's recommendation count and, if it is zero, the first stage with no rows."""
    recommender = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    )
    coverage = materialize(
        recommender.coverage(read_table(spark, data_dir, "books"), length)
    )
    log_metrics("recommendations", **compute_coverage_metrics(coverage))
    return coverage


def min_support_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    minimums: Sequence[int] = (1, 2, 3, 5, 10, 20, 50, 100),
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Measure how the rating count threshold affects each target user's neighbours and recommendations.

    Each threshold in ``minimums`` is compared with the ``min_ratings`` baseline.
    """
    return measure_min_ratings_impact(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "books"),
        read_targets(spark, data_dir, targets),
        minimums,
        usual=min_ratings,
        neighbours=neighbours,
        min_support=min_support,
        length=length,
    )


def similar_users_cosine(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Find each target user's neighbours by cosine similarity of ratings, reducing bias towards active users."""
    return variants.cosine_neighbours(
        _build_recommender(spark, data_dir, targets, min_ratings, neighbours)
    )


def recommend_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend by predicted rating, weighting neighbours by similarity and correcting for user bias."""
    recommender = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    )
    return variants.weighted_lists(
        recommender, read_table(spark, data_dir, "books"), length
    )


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend books, padding short lists (including cold-start users') with the top books by PageRank."""
    ratings = read_filtered_ratings(spark, data_dir, min_ratings)
    books = read_table(spark, data_dir, "books")
    recommender = TargetedRecommender(
        ratings,
        read_targets(spark, data_dir, targets),
        ALREADY_FILTERED,
        neighbours,
        min_support,
    )
    fallback_ranking, _ = run_concurrently(
        spark,
        lambda: influence_ranking(OneWayRanks(ratings).inflows, books),
        lambda: recommender.candidates,
    )
    return variants.filled_lists(recommender, books, fallback_ranking, length)


def recommend_varied_authors(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    per_author: int = 1,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend only each author's top ``per_author`` books, so that one series cannot dominate a list."""
    recommender = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    )
    return variants.recommend_diversified(
        recommender, read_table(spark, data_dir, "books"), per_author, length
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """List each recommendation's contributing neighbours and a rare book each shares with the target user."""
    recommender = _build_recommender(
        spark, data_dir, targets, min_ratings, neighbours, min_support
    )
    return variants.explanations(
        recommender, read_table(spark, data_dir, "books"), length
    )


def recommend_distinct_works(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend distinct works, pooling ratings across editions and excluding works read in any edition."""
    books = read_table(spark, data_dir, "books")
    work_ratings = ratings_by_work(read_table(spark, data_dir, "ratings"), books)
    recommender = TargetedRecommender(
        work_ratings,
        read_targets(spark, data_dir, targets),
        min_ratings,
        neighbours,
        min_support,
    )
    return recommender.lists(books, length).withColumnRenamed("isbn", "work_isbn")


def recommend_for_influencers(
    spark: SparkSession,
    data_dir: str,
    *,
    influencers: int = TARGETS,
    min_ratings: int = MIN_RATINGS,
    neighbours: int = NEIGHBOURS,
    min_support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Find the most influential users by two-way PageRank and recommend books to them."""
    filtered_ratings = read_filtered_ratings(spark, data_dir, min_ratings)
    with RatingGraph(partition_edges_by_user(filtered_ratings)) as graph:
        ranks = two_way.user_ranks(graph)
    top_users = materialize(
        top_overall(ranks, [tie_key("rank").desc(), "user_id"], influencers)
    )
    recommender = TargetedRecommender(
        filtered_ratings, top_users, ALREADY_FILTERED, neighbours, min_support
    )
    recommendations = recommender.lists(read_table(spark, data_dir, "books"), length)
    return top_users.selectExpr(f"user_id as {TARGET}", "rank as user_rank").join(
        recommendations, TARGET
    )


def pagerank_personalised(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend by personalised PageRank seeded at each target user, reaching beyond direct neighbours."""
    recommender = _build_recommender(spark, data_dir, targets, min_ratings)
    seed_users = recommender.targets.withColumnRenamed(TARGET, "user_id")
    with read_graph(spark, data_dir, min_ratings) as graph:
        ranks = personalised_ranks(graph, seed_users, RankSettings(reset, iterations))
    unread = recommender.unread(ranks.withColumnRenamed("user_id", TARGET))
    candidates = filter_catalogued(unread, read_table(spark, data_dir, "books"))
    return top_per_group(
        candidates, [TARGET], [relative_tie_key("score").desc(), "isbn"], length
    )
