"""Predict the probability that a user likes a book from rating statistics and graph features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.functions.ratings import is_like, is_valid_rating, score
from shelfgraph.models.linear import LinearModel
from shelfgraph.operators.evaluation import PAIR
from shelfgraph.plans.joins import join_lookups
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.totals import with_totals
from shelfgraph.sources.sinks import write_table

_TOTAL_COLUMNS = ("reads", "likes", "scores", "points")

# Each feature is a (numerator, denominator) ratio of totals, smoothed towards the global ratio.
_RATIO_FEATURES = {
    "liking": ("likes", "reads"),
    "scoring": ("scores", "reads"),
    "level": ("points", "scores"),
}
_DAMPING = 3

_FEATURES = [
    *(
        f"{side}_{name}"
        for side in ("user", "book")
        for name in (*_RATIO_FEATURES, "degree")
    ),
    "book_rank",
]


def _aggregate_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*PAIR).agg(
        F.count("*").alias("reads"),
        F.count_if(is_like()).alias("likes"),
        F.count(score()).alias("scores"),
        F.sum("rating").alias("points"),
    )


def _sum_expressions(prefix: str) -> dict[str, Column]:
    return {f"{prefix}{name}": F.sum(name) for name in _TOTAL_COLUMNS}


def _with_leave_one_out_features(
    pairs: DataFrame, global_totals: DataFrame
) -> DataFrame:
    """Add features from the user and book totals in ``pairs``, excluding each pair's own contribution."""
    global_row = global_totals.first()
    features = {"book_rank": F.log1p(null_to_zero("inflow"))}
    for side in ("user", "book"):
        loo_totals = {
            name: null_to_zero(f"{side}_{name}") - F.col(name)
            for name in _TOTAL_COLUMNS
        }
        features[f"{side}_degree"] = F.log1p(loo_totals["reads"])
        for feature, (numer, denom) in _RATIO_FEATURES.items():
            prior = global_row[numer] / max(global_row[denom], 1)
            features[f"{side}_{feature}"] = (
                loo_totals[numer] - prior * loo_totals[denom]
            ) / (loo_totals[denom] + _DAMPING)
    return pairs.withColumns(features)


@dataclass(frozen=True)
class LikeModel:
    """A logistic regression with the global (``everyone``), per-user and per-book totals for its features."""

    everyone: DataFrame
    users: DataFrame
    books: DataFrame
    regression: LinearModel

    @classmethod
    def fit(cls, ratings: DataFrame) -> "LikeModel":
        valid_ratings = ratings.filter(all_not_null(*PAIR) & is_valid_rating())
        # ``inflow`` is a proxy for PageRank: the book's share of each user's reads, summed over users.
        user_aggs = _sum_expressions("user_")
        book_aggs = _sum_expressions("book_") | {
            "inflow": F.expr("sum(reads / user_reads)")
        }
        by_user = materialize(
            with_totals(valid_ratings, "user_id", user_aggs, merge=_aggregate_pairs)
        )
        by_book = materialize(with_totals(by_user.drop("user_id"), "isbn", book_aggs))
        users = by_user.select("user_id", *user_aggs).distinct()
        books = by_book.select("isbn", *book_aggs).dropDuplicates(["isbn"])
        global_totals = materialize(
            by_book.agg(
                *(null_to_zero(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS)
            )
        )
        outcomes = F.expr(
            "stack(2, true, likes, false, reads - likes) as (label, weight)"
        )
        examples = (
            _with_leave_one_out_features(by_book, global_totals)
            .select(*_FEATURES, outcomes)
            .filter("weight > 0")
        )
        return cls(
            global_totals,
            users,
            books,
            LinearModel.fit(examples, _FEATURES, logistic=True, store=False),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``like_probability`` to pairs not seen in training; unknown users and books use global averages."""
        unrated = pairs.withColumns(dict.fromkeys(_TOTAL_COLUMNS, F.lit(0)))
        joined = join_lookups(
            unrated, {"isbn": self.books, "user_id": self.users}, "left"
        )
        featurized = _with_leave_one_out_features(joined, self.everyone)
        return featurized.select(
            *pairs.columns, self.regression.predict().alias("like_probability")
        )

    def save(self, folder: str) -> None:
        for name in ("everyone", "users", "books"):
            write_table(getattr(self, name), f"{folder}/{name}")
        self.regression.save(self.users.sparkSession, f"{folder}/regression")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LikeModel":
        tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("everyone", "users", "books")
        )
        return cls(*tables, LinearModel.load(spark, f"{folder}/regression"))
