"""Association rule mining with one or two books as the antecedent and one as the consequent.

Itemsets are counted level by level, as in Apriori (Agrawal and Srikant, 1994): candidate pairs
consist of frequent books, and a candidate triple requires all three of its pairs to be frequent.
Books in an itemset are ordered by ascending support, and a triple is counted among the readers of
its first book. Baskets are never expanded into their subsets, so large ones need no truncation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import all_not_null
from shelfgraph.operators.overlap import books_read_together
from shelfgraph.plans.joins import join_lookups, join_lookup
from shelfgraph.plans.scratch import materialize


def _frequent_pairs(
    items: DataFrame, item_counts: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent pairs ``a, b``, rarer book first, with per-book and joint (``ab``) support."""
    pairs = materialize(books_read_together(items, min_support).toDF("a", "b", "ab"))
    pairs = join_lookups(
        pairs, {item: item_counts.toDF(item, f"{item}_readers") for item in ("a", "b")}
    )
    ordered_pairs = pairs.filter(
        "a_readers < b_readers or (a_readers = b_readers and a < b)"
    )
    return materialize(ordered_pairs.select("a", "b", "ab", "a_readers", "b_readers"))


def _frequent_triples(
    items: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent triples ``a, b, c`` with per-book, pairwise and joint (``abc``) support."""
    bc_pairs = pairs.selectExpr(
        "a as b", "b as c", "ab as bc", "b_readers as c_readers"
    )
    ac_pairs = pairs.selectExpr("a", "b as c", "ab as ac")
    candidates = materialize(
        join_lookup(join_lookup(pairs, bc_pairs, "b"), ac_pairs, ["a", "c"])
    )

    def select_items_as(item_col: str) -> DataFrame:
        return items.select("user_id", F.col("isbn").alias(item_col))

    def extend_prefix(
        prefix_matches: DataFrame, prefix_cols: list[str], next_col: str
    ) -> DataFrame:
        """Extend each matched candidate prefix by ``next_col``, keeping users who also read that book."""
        extensions = join_lookup(
            prefix_matches,
            candidates.select(*prefix_cols, next_col).distinct(),
            prefix_cols,
        )
        return materialize(
            join_lookup(
                extensions,
                select_items_as(next_col),
                ["user_id", next_col],
                "left_semi",
            )
        )

    user_triples = extend_prefix(
        extend_prefix(select_items_as("a"), ["a"], "b"), ["a", "b"], "c"
    )
    triple_counts = user_triples.groupBy("a", "b", "c").agg(F.count("*").alias("abc"))
    return candidates.join(
        triple_counts.filter(F.col("abc") >= min_support), ["a", "b", "c"]
    )


def _generate_rules(itemsets: DataFrame, item_cols: str) -> DataFrame:
    """Generate one rule per itemset for each consequent in ``item_cols`` ("ab" or "abc")."""

    def build_rule_expr(consequent: str) -> str:
        antecedent = item_cols.replace(consequent, "")
        antecedent_support = (
            antecedent if len(antecedent) > 1 else f"{antecedent}_readers"
        )
        sorted_antecedent = f"array_sort(array({', '.join(antecedent)}))"
        return f"""struct(
            get({sorted_antecedent}, 0) as first_isbn, get({sorted_antecedent}, 1) as second_isbn, {consequent} as then_isbn,
            {item_cols} as support, {item_cols} / {antecedent_support} as confidence, {consequent}_readers as then_readers
        )"""

    return itemsets.selectExpr(
        f"inline(array({', '.join(map(build_rule_expr, item_cols))}))"
    )


def association_rules(
    ratings: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine rules with one- or two-book antecedents, treating each user's distinct books as a basket."""
    if min_support < 1:
        raise ValueError(f"min_support must be at least 1, got {min_support}")
    baskets = materialize(
        ratings.filter(all_not_null("user_id", "isbn"))
        .select("user_id", "isbn")
        .distinct()
    )
    item_counts = materialize(
        baskets.groupBy("isbn").count().filter(F.col("count") >= min_support)
    )
    items = materialize(join_lookup(baskets, item_counts, "isbn", "left_semi"))

    pairs = _frequent_pairs(items, item_counts, min_support)
    rules = _generate_rules(pairs, "ab").union(
        _generate_rules(_frequent_triples(items, pairs, min_support), "abc")
    )
    consequent_frequency = (
        F.col("then_readers") / baskets.agg(F.count_distinct("user_id")).scalar()
    )
    return (
        rules.filter(F.col("confidence") >= min_confidence)
        .withColumn("lift", F.col("confidence") / consequent_frequency)
        .drop("then_readers")
    )
