"""Targeted recommender variants: alternative weighting, fallback, diversification and explanations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.defaults import LIST_LENGTH
from shelfgraph.functions.nulls import all_not_null
from shelfgraph.functions.ties import tie_key
from shelfgraph.operators.catalogue import book_authors, filter_catalogued
from shelfgraph.operators.targeted import NEIGHBOUR, TARGET, TargetedRecommender
from shelfgraph.plans.joins import join_lookups, join_lookup
from shelfgraph.plans.ordering import first_per_group, join_top_entries, top_per_group
from shelfgraph.plans.scratch import materialize


def _get_pair_user_scores(
    recommender: TargetedRecommender, pairs: DataFrame
) -> DataFrame:
    """Return the maximum ``score`` per user and popular book for the targets and neighbours in ``pairs``."""
    user_books = recommender.kept_shelves_of(
        pairs.select(F.explode(F.array(TARGET, NEIGHBOUR)))
    )
    return user_books.filter(all_not_null("score")).select("user_id", "isbn", "score")


def _with_pair_user_metric(
    pairs: DataFrame, user_metrics: DataFrame, name: str
) -> DataFrame:
    """Join a per-user metric to ``pairs`` as ``own_<name>`` (target) and ``their_<name>`` (neighbour)."""
    target_metrics = user_metrics.toDF(TARGET, f"own_{name}")
    neighbour_metrics = user_metrics.toDF(NEIGHBOUR, f"their_{name}")
    return join_lookups(pairs, {TARGET: target_metrics, NEIGHBOUR: neighbour_metrics})


def cosine_neighbours(
    recommender: TargetedRecommender, min_common: int = 2
) -> DataFrame:
    """Return each target's nearest neighbours by cosine similarity of their scores.

    Normalisation prevents users from ranking highly on rating volume alone.
    """
    target_scores = recommender.own_shelves.filter(all_not_null("score")).select(
        "user_id", "isbn", "score"
    )
    neighbour_scores = recommender.fellow_shelves.filter(
        all_not_null("score")
    ).withColumnRenamed("user_id", NEIGHBOUR)
    # Prune before the pairwise join: most readers of a bestseller share no other book with any target.
    eligible_neighbours = (
        neighbour_scores.groupBy(NEIGHBOUR).count().filter(F.col("count") >= min_common)
    )
    neighbour_scores = join_lookup(
        neighbour_scores, eligible_neighbours, NEIGHBOUR, "left_semi"
    )
    dot_products = materialize(
        join_lookup(
            neighbour_scores, target_scores.toDF(TARGET, "isbn", "own_score"), "isbn"
        )
        .filter(F.col(NEIGHBOUR) != F.col(TARGET))
        .groupBy(TARGET, NEIGHBOUR)
        .agg(
            F.count("*").alias("common_books"),
            F.expr("sum(score * own_score) as product"),
        )
        .filter(F.col("common_books") >= min_common)
    )
    norms = (
        _get_pair_user_scores(recommender, dot_products)
        .groupBy("user_id")
        .agg(F.expr("sqrt(sum(score * score)) as norm"))
    )
    similarities = _with_pair_user_metric(
        dot_products, materialize(norms), "norm"
    ).selectExpr(
        TARGET,
        NEIGHBOUR,
        "common_books",
        "product / (own_norm * their_norm) as similarity",
    )
    order_by = [tie_key("similarity").desc(), NEIGHBOUR]
    return top_per_group(similarities, [TARGET], order_by, recommender.neighbour_count)


def weighted_lists(
    recommender: TargetedRecommender, books: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each target's top recommendations by predicted score.

    The prediction is the target's mean score plus the average of the neighbours' mean-centred
    scores, weighted by the number of books in common.
    """
    scores = materialize(_get_pair_user_scores(recommender, recommender.neighbours))
    weights = _with_pair_user_metric(
        recommender.neighbours, scores.groupBy("user_id").avg("score"), "mean"
    )
    weighted_deviation = F.expr(
        "sum(common_books * (score - their_mean)) / sum(common_books)"
    )
    predictions = (
        join_lookup(scores.withColumnRenamed("user_id", NEIGHBOUR), weights, NEIGHBOUR)
        .groupBy(TARGET, "isbn")
        .agg(
            (F.max("own_mean") + weighted_deviation).alias("prediction"),
            F.count("*").alias("raters"),
        )
        .filter(F.col("raters") >= recommender.min_support)
    )
    candidates = filter_catalogued(materialize(recommender.unread(predictions)), books)
    return top_per_group(
        candidates, [TARGET], [tie_key("prediction").desc(), "isbn"], length
    )


def filled_lists(
    recommender: TargetedRecommender,
    books: DataFrame,
    ranking: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Pad each target's neighbour-based recommendations to ``length`` with unread books from ``ranking``.

    Each target joins only enough of the ranking (``isbn, position``) to fill the list after
    excluding books already read or recommended.
    """
    search_depths = (
        recommender.targets.withColumn("depth", F.lit(length))
        .union(recommender.own_shelves.select("user_id", F.lit(1)))
        .groupBy(TARGET)
        .agg(F.sum("depth").alias("depth"))
    )
    fallback_books = recommender.unread(
        join_top_entries(materialize(search_depths), ranking)
    )
    candidates = (
        fallback_books.select(
            TARGET, "isbn", (F.col("position") + length).alias("position")
        )
        .union(recommender.lists(books, length).select(TARGET, "isbn", "place"))
        .groupBy(TARGET, "isbn")
        .agg(F.min("position").alias("position"))
    )
    origin = F.when(F.col("position") <= length, "neighbours").otherwise("pagerank")
    return top_per_group(candidates, [TARGET], ["position"], length).select(
        TARGET, "isbn", "place", origin.alias("origin")
    )


def recommend_diversified(
    recommender: TargetedRecommender,
    books: DataFrame,
    max_per_author: int,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend at most ``max_per_author`` books per author. Books with no author are not capped."""
    catalogued = materialize(filter_catalogued(recommender.candidates, books))
    null_author_key = F.when(~all_not_null("author"), F.col("isbn"))
    with_authors = join_lookup(
        catalogued, book_authors(books), "isbn", "left"
    ).withColumn("alone", null_author_key)
    order_by = [F.desc("avg_rating"), "isbn"]
    top_per_author = top_per_group(
        with_authors, [TARGET, "author", "alone"], order_by, max_per_author
    )
    return top_per_group(
        top_per_author.drop("place"), [TARGET], order_by, length
    ).select(TARGET, "isbn", "author", "avg_rating", "rating_count", "place")


def explanations(
    recommender: TargetedRecommender, books: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the neighbours who rated each recommendation and the rarest book each shares with the target."""
    book_keys = [TARGET, "isbn"]
    pair_keys = [TARGET, NEIGHBOUR]
    neighbour_books = recommender.neighbour_shelves
    target_books = recommender.own_shelves.select(
        F.col("user_id").alias(TARGET), "isbn"
    )
    with_counts = materialize(
        join_lookup(
            target_books, recommender.known_books.select("isbn", "row_count"), "isbn"
        )
    )
    rarest_shared = first_per_group(
        neighbour_books.join(with_counts, book_keys), pair_keys, ["row_count", "isbn"]
    )
    raters = neighbour_books.filter("rating_count > 0").join(
        recommender.lists(books, length), book_keys, "left_semi"
    )
    return raters.join(
        rarest_shared.selectExpr(*pair_keys, "isbn as shared_isbn"), pair_keys
    ).selectExpr(
        *book_keys,
        NEIGHBOUR,
        "rating_sum / rating_count as neighbour_rating",
        "common_books",
        "shared_isbn",
    )
