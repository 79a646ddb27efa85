"""Cold-start score prediction for unscored books, based on books with the same attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.functions.ratings import clip_to_scores
from shelfgraph.functions.text import normalize_text
from shelfgraph.models.linear import LinearModel
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import materialize

_BOOK_ATTRIBUTES = ("author", "work", "publisher", "decade")

# The score count at which a book's mean has weight 0.5, and the smoothing pseudocount (in books) per attribute.
_HALF_WEIGHT_COUNT = 2
_DAMPING = 1


def _extract_book_attributes(listings: DataFrame) -> DataFrame:
    """Return distinct ``isbn, trait, value`` rows, where ``value`` is the attribute's hash or null if missing."""
    cleaned = listings.filter(all_not_null("isbn")).withColumns(
        {name: normalize_text(F.col(name)) for name in ("title", "author", "publisher")}
    )
    attributes = cleaned.withColumns(
        {
            "work": F.concat("title", F.lit("\n"), "author"),
            "decade": F.when(F.col("pub_year") > 0, F.expr("pub_year div 10")),
        }
    )
    hashed = (
        F.when(all_not_null(name), F.xxhash64(name)).alias(name)
        for name in _BOOK_ATTRIBUTES
    )
    return (
        attributes.select("isbn", *hashed)
        .unpivot("isbn", list(_BOOK_ATTRIBUTES), "trait", "value")
        .distinct()
    )


def predict_unscored(
    listings: DataFrame, scores: DataFrame, global_mean: float
) -> DataFrame:
    """Return ``isbn, prediction`` for every listed book with no row in ``scores``.

    Each attribute is leave-one-out target encoded as the smoothed deviation from ``global_mean`` of the
    *other* books that share its value. A regression on the scored books learns each attribute's weight.
    """
    labels = scores.groupBy("isbn").agg(
        (F.avg("rating") - global_mean).alias("label"),
        (F.count("*") / (F.count("*") + _HALF_WEIGHT_COUNT)).alias("weight"),
    )
    attributes = materialize(
        _extract_book_attributes(listings)
        .join(labels, "isbn", "left")
        .fillna(0, ["label", "weight"])
    )
    attribute_totals = attributes.groupBy("trait", "value").agg(
        F.expr("sum(weight * label) as all_labels"), F.sum("weight").alias("all_weight")
    )
    loo_mean = F.expr(
        f"(all_labels - weight * label) / (all_weight - weight + {_DAMPING})"
    )
    book_features = materialize(
        join_lookup(attributes, attribute_totals, ["trait", "value"], "left")
        .groupBy("isbn", "label", "weight")
        .agg(
            *(
                null_to_zero(F.avg(F.when(F.col("trait") == name, loo_mean))).alias(
                    name
                )
                for name in _BOOK_ATTRIBUTES
            )
        )
    )
    model = LinearModel.fit(
        book_features.filter("weight > 0"), _BOOK_ATTRIBUTES, logistic=False
    )
    prediction = clip_to_scores(global_mean + model.predict())
    return book_features.filter("weight = 0").select(
        "isbn", prediction.alias("prediction")
    )
