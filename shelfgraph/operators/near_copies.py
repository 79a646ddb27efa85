"""Find pairs of users with near-duplicate book sets using prefix filtering (Xiao et al., 2008).

With books sorted by ascending reader count, two sets with enough overlap must share two books in their
prefixes. Joining only the prefixes therefore produces no false negatives. A book in the prefixes of
many similarly sized sets is combined with a second book to form a composite join key. Identical
sets are deduplicated before the search.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import number_within
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.screens import join_few, anti_join_lookup
from shelfgraph.plans.totals import with_totals

# A book is a hot key in a size bucket if the number of prefixes containing it exceeds both this
# threshold and the bucket's set size, so that pairing it with each set's other books is cheaper.
CROWD = 32

# Sets with more books than this are sorted across multiple tasks.
BOOKS_PER_TASK = 100_000


def _meets_fraction(count: Column, share: Fraction, total: Column) -> Column:
    """Evaluate ``count >= share * total`` using integer arithmetic."""
    return count * share.denominator >= total * share.numerator


def _build_book_sets(reads: DataFrame, min_books: int) -> DataFrame:
    """Return distinct ``user_id, isbn`` rows with set ``size`` and digests, for sets of at least ``min_books``."""
    digests = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "isbn")) for seed in (1, 2)
    }
    aggregations = {"size": F.count("*"), **digests}
    book_sets = with_totals(
        reads.select("user_id", "isbn"),
        "user_id",
        aggregations,
        lambda df: df.distinct(),
    )
    return materialize(book_sets.filter(F.col("size") >= min_books))


def _group_equal_sets(book_sets: DataFrame) -> DataFrame:
    """Return ``user_id, size, set_id``, where ``set_id`` is the smallest user ID with an identical set."""
    users = materialize(book_sets.drop("isbn").distinct())
    fingerprint_cols = users.columns[1:]
    distinct_sets = users.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("set_id"), F.count("*").alias("users")
    )
    joined = join_lookup(
        users, distinct_sets.filter("users > 1"), fingerprint_cols, "left"
    )
    return materialize(
        joined.select(
            "user_id", "size", F.coalesce("set_id", "user_id").alias("set_id")
        )
    )


def _with_popularity_rank(entries: DataFrame) -> DataFrame:
    """Add ``rest``, the book's rank within its set by descending reader count."""
    with_counts = with_totals(entries, "isbn", {"readers": F.count("*")})
    sort_order = [F.desc("readers"), "isbn"]
    rank = (
        F.row_number()
        .over(Window.partitionBy("set_id").orderBy(*sort_order))
        .cast("long")
    )
    is_oversized = F.col("size") > BOOKS_PER_TASK
    ranked = with_counts.filter(~is_oversized).withColumn("rest", rank)
    if not entries.filter(is_oversized).isEmpty():
        ranked_oversized = number_within(
            materialize(with_counts.filter(is_oversized)),
            ["set_id"],
            sort_order,
            "rest",
        )
        ranked = ranked.unionByName(ranked_oversized)
    return ranked.drop("readers")


def _size_bucket(size: Column) -> Column:
    return F.length(F.bin(size))


def _keys(
    prefixes: DataFrame, hot_keys: DataFrame, single_match_suffices: Column
) -> DataFrame:
    """Return ``key, set_id, size, rest``. Each join key holds a size bucket and two ISBNs, possibly equal."""
    flagged = materialize(
        join_lookup(prefixes, hot_keys, ["size_class", "isbn"], "left").fillna(
            False, "is_crowded"
        )
    )
    other_exprs = "isbn as other", "rest as other_rest"
    single_keys = flagged.filter(
        ~F.col("is_crowded") | single_match_suffices
    ).selectExpr("*", *other_exprs)
    hot_books = flagged.filter("is_crowded").selectExpr(
        "set_id", "size_class", *other_exprs
    )
    pair_keys = join_lookup(flagged, hot_books, ["set_id", "size_class"]).filter(
        "not is_crowded or isbn < other"
    )
    return single_keys.unionByName(pair_keys).select(
        F.struct("size_class", "isbn", "other").alias("key"),
        "set_id",
        "size",
        F.least("rest", "other_rest"),
    )


def _min_overlap_fraction(threshold: Fraction) -> Fraction:
    """Convert a Jaccard threshold to the minimum overlap as a fraction of the two sets' summed sizes."""
    return threshold / (1 + threshold)


def find_prefix_matches(
    entries: DataFrame, min_books: int, threshold: Fraction
) -> DataFrame:
    """Self-join the sets (``set_id, size, isbn``), returning a row per prefix key and ``small, large`` pair."""
    overlap_fraction = _min_overlap_fraction(threshold)
    # A book can be one of the first two shared books only if its suffix is long enough to match the
    # smallest eligible set or, on the smaller side of a pair, a set of equal size.
    max_overlap = F.col("rest") + 1
    size = F.col("size")
    in_prefix = _meets_fraction(max_overlap, threshold, size) & _meets_fraction(
        max_overlap, overlap_fraction, size + min_books
    )
    prefixes = materialize(_with_popularity_rank(entries).filter(in_prefix))
    small_prefixes = prefixes.filter(
        _meets_fraction(max_overlap, overlap_fraction, 2 * size)
    ).withColumn("size_class", _size_bucket(size))
    min_match_size = F.floor(size * threshold.numerator / threshold.denominator)
    large_prefixes = prefixes.withColumn(
        "size_class",
        F.explode(F.sequence(_size_bucket(min_match_size), _size_bucket(size))),
    )
    hot_keys = materialize(
        small_prefixes.groupBy("size_class", "isbn")
        .agg(
            F.expr(
                f"count(*) > greatest({CROWD}, shiftleft(1L, size_class)) as is_crowded"
            )
        )
        .filter("is_crowded")
    )
    single_match_suffices = _meets_fraction(
        F.lit(1), overlap_fraction, size + min_books
    )
    return join_lookup(
        _keys(large_prefixes, hot_keys, single_match_suffices).toDF(
            "key", "large", "large_size", "large_rest"
        ),
        _keys(small_prefixes, hot_keys, single_match_suffices).toDF(
            "key", "small", "small_size", "small_rest"
        ),
        "key",
    )


def _find_similar_sets(
    entries: DataFrame, min_books: int, threshold: Fraction
) -> DataFrame:
    """Return ``small, large, common_books, jaccard`` for pairs of distinct sets that meet ``threshold``."""
    overlap_fraction = _min_overlap_fraction(threshold)
    total_size = F.col("small_size") + F.col("large_size")
    candidates = materialize(
        find_prefix_matches(entries, min_books, threshold)
        .filter("(small_size, small) < (large_size, large)")
        .filter(_meets_fraction(F.col("small_size"), threshold, F.col("large_size")))
        .filter(
            _meets_fraction(
                F.least("small_rest", "large_rest") + 1, overlap_fraction, total_size
            )
        )
        .groupBy("small", "large", total_size.alias("sizes"))
        .agg(F.expr("sum(if(key.isbn = key.other, 1, 2)) as books_met"))
        .filter(
            (F.col("books_met") >= 2)
            | _meets_fraction(F.lit(1), overlap_fraction, F.col("sizes"))
        )
        .drop("books_met")
    )
    small_set_books = join_few(
        entries.selectExpr("set_id as small", "isbn"), candidates, "small"
    )
    large_set_ids = candidates.select("large").distinct()
    large_set_books = join_few(
        entries.selectExpr("set_id as large", "isbn"),
        large_set_ids,
        "large",
        "left_semi",
    )
    return (
        small_set_books.join(large_set_books, ["large", "isbn"], "left_semi")
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("common_books"))
        .filter(
            _meets_fraction(F.col("common_books"), overlap_fraction, F.col("sizes"))
        )
        .selectExpr(
            "small",
            "large",
            "common_books",
            "common_books / (sizes - common_books) as jaccard",
        )
    )


def find_near_duplicate_users(
    reads: DataFrame, min_books: int, min_jaccard: float
) -> DataFrame:
    """Return ``user_a, user_b, common_books, jaccard`` for users with at least ``min_books`` in materialized ``reads``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    book_sets = _build_book_sets(reads, min_books)
    user_sets = _group_equal_sets(book_sets)
    duplicate_users = materialize(
        user_sets.filter("user_id != set_id").select("user_id")
    )
    entries = anti_join_lookup(book_sets, duplicate_users, "user_id").selectExpr(
        "user_id as set_id", "size", "isbn"
    )
    exact_matches = (
        user_sets.filter("user_id != set_id")
        .selectExpr("set_id", "set_id", "size", "1D")
        .distinct()
    )
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    matches = materialize(
        _find_similar_sets(entries, min_books, threshold).union(exact_matches)
    )

    small_set_users = join_lookup(
        user_sets.selectExpr("user_id as one", "set_id as small"), matches, "small"
    )
    return (
        join_lookup(
            small_set_users,
            user_sets.selectExpr("user_id as other", "set_id as large"),
            "large",
        )
        .filter("small != large or one < other")
        .withColumns(
            {"user_a": F.least("one", "other"), "user_b": F.greatest("one", "other")}
        )
        .select("user_a", "user_b", "common_books", "jaccard")
    )
