"""Bloom filter joins that avoid shuffling unmatched rows when only a few rows match.

A size-bounded Bloom filter of the lookup's join keys is broadcast. It only prefilters the input to the
exact join, so a saturated filter affects performance but not correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.plans.joins import (
    JoinKeys,
    SkewedRows,
    as_list,
    join_for_reuse,
    prepare_lookup,
)
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.sizing import estimated_bytes, fits_broadcast, scanned_bytes

# This many keys per filter page keeps the false positive rate below 2%.
KEYS_PER_PAGE = 80

# Caps the filter size at 32 MB.
MOST_PAGES = 2**18

_WORDS_PER_PAGE = 16

# Hash layout, from the least significant bit: word index, three bit positions in that word, page index.
_WORD = f"int(_hash & {_WORDS_PER_PAGE - 1})"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (4, 10, 16)
)
_PAGE = "shiftrightunsigned(_hash, 22)"


def _build_bloom_page() -> Column:
    return F.array(
        *(
            F.expr(f"bit_or(if({_WORD} = {i}, {_BITS}, 0L))")
            for i in range(_WORDS_PER_PAGE)
        )
    )


def _bloom_page_might_contain(words_col: str) -> Column:
    return F.expr(f"(~{words_col}[{_WORD}] & ({_BITS})) = 0")


def build_bloom_filters(rows: DataFrame, key: str, member_col: str) -> DataFrame:
    """Build a single-page Bloom filter, ``members``, of the ``member_col`` values for each ``key``."""
    hashed_df = rows.select(key, F.xxhash64(member_col).alias("_hash"))
    return hashed_df.groupBy(key).agg(_build_bloom_page().alias("members"))


def filter_possible_members(rows: DataFrame, value: Column) -> DataFrame:
    """Keep the ``rows`` whose ``members`` filter might contain ``value``, which must have the members' type."""
    return (
        rows.withColumn("_hash", F.xxhash64(value))
        .filter(_bloom_page_might_contain("members"))
        .drop("_hash", "members")
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: list[str]
) -> list[DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the materialized ``lookup``."""
    page_index = F.expr(_PAGE) % min(lookup.count() // KEYS_PER_PAGE + 1, MOST_PAGES)
    # Equal numbers of different types hash differently, so cast both sides to the key types of ``rows``.
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    ).alias("_hash")
    by_page = (
        lookup.select(key_hash)
        .withColumn("_page", page_index)
        .repartition("_page")
        .groupBy("_page")
    )
    pages_df = F.broadcast(
        materialize(by_page.agg(_build_bloom_page().alias("_words")))
    )
    might_match = (page_index == F.col("_page")) & _bloom_page_might_contain("_words")
    probe_df = rows.select("*", key_hash)
    return [
        probe_df.join(pages_df, might_match, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    ]


def _should_use_bloom_filter(rows: DataFrame, lookup: DataFrame) -> bool:
    return not fits_broadcast(lookup) and 2 * estimated_bytes(lookup) < scanned_bytes(
        rows
    )


def _join_with_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, lookup, as_list(on))
    joined_df = SkewedRows(candidates_df, on, origin=rows).join(lookup, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return materialize(joined_df).unionByName(unmatched_df, allowMissingColumns=True)


def join_few(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which should be cheap to scan, to a ``lookup`` that matches few of them."""
    lookup = prepare_lookup(lookup, rows, as_list(on))
    if _should_use_bloom_filter(rows, lookup):
        return _join_with_bloom_filter(rows, lookup, on, how)
    return SkewedRows(rows, on).join(lookup, how)


def anti_join_lookup(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Anti-join ``rows`` to a materialized ``lookup`` with few matches; the result is cheap to rescan."""
    join_fn = (
        _join_with_bloom_filter
        if _should_use_bloom_filter(rows, lookup)
        else join_for_reuse
    )
    return join_fn(rows, lookup, on, "left_anti")
