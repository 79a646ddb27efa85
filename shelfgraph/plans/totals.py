"""Per-key aggregates added to every row with a single shuffle instead of a group-by and a join."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window

from shelfgraph.plans.joins import SkewedRows, join_lookup
from shelfgraph.plans.scratch import materialize


def with_totals(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add per-key ``aggregates`` to ``df``, which should be cheap to scan and have no null ``key``.

    ``merge`` optionally pre-aggregates rows within each key, reusing the same shuffle. Only hot keys
    that are too large for one task are aggregated separately and joined back.
    """
    regular_df, hot_df = SkewedRows(df, key).split()
    if merge:
        regular_df = merge(regular_df.repartition(key))
        hot_df = materialize(merge(hot_df))
    hot_totals_df = hot_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    window_cols = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    return regular_df.withColumns(window_cols).unionByName(
        join_lookup(hot_df, hot_totals_df, key)
    )
