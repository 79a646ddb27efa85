"""Top-N selection and row numbering that never send a whole group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import materialize
from shelfgraph.plans.sizing import estimate_task_count

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() is the partition ID times this value, plus the row's index in the partition.
IDS_PER_PARTITION = 2**33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit on both sides of the shuffle, so a group of any size shuffles at most
    ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def top_overall(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the global top ``n`` rows, with a 1-based rank in ``place`` computed after the limit."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def number_rows(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Materialize ``df`` and add 1-based row numbers; ``order_by`` must define a total order.

    Rows are numbered within the partitions of a range sort; only the partition row counts are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id_expr = f"int(_id div {IDS_PER_PARTITION})"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return sorted_df.select(
        *df.columns,
        F.expr(f"{offset_expr} + _id % {IDS_PER_PARTITION}").alias(output_col),
    )


def number_within(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Like :func:`number_rows`, but restart the numbering for each group. Handles groups of any size."""
    numbered_df = number_rows(df, [*keys, *order_by], output_col)
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    group_row_number = F.col(output_col) - F.col("_start") + 1
    return (
        join_lookup(numbered_df, offsets_df, keys)
        .withColumn(output_col, group_row_number)
        .drop("_start")
    )


def position_band(position: Column) -> Column:
    """Bucket positions into bands: 1, 2 to 3, 4 to 7 and so on, doubling up to 1,024 per band.

    Joining on the band turns a top-n range join into an equi-join that matches fewer than 2n entries.
    """
    bit_length = F.length(F.bin(position))
    return (
        F.when(position < 1024, bit_length)
        .otherwise(10 + F.shiftright(position, 10))
        .cast("int")
    )


def explode_position_bands(depth: Column) -> Column:
    """Generate one row for each band that contains a position from 1 to ``depth``."""
    return F.explode(F.sequence(F.lit(1), position_band(depth)))


def join_top_entries(
    requests: DataFrame, ranking: DataFrame, *, within: Sequence[str] = ()
) -> DataFrame:
    """Join each materialized request to the ranking entries whose ``position`` is at most its ``depth``.

    The ranking is either global or partitioned by the ``within`` columns.
    """
    max_depth, avg_depth = (
        requests.agg(F.max("depth"), F.ceil(F.avg("depth"))).fillna(0).first()
    )
    top_entries_df = ranking.filter(F.col("position") <= max_depth)
    request_bands_df = requests.withColumn(
        "_band", explode_position_bands(F.col("depth"))
    )
    joined_df = join_lookup(
        request_bands_df.repartition(
            estimate_task_count(requests, growth=avg_depth), *request_bands_df.columns
        ),
        top_entries_df.withColumn("_band", position_band(F.col("position"))),
        [*within, "_band"],
    )
    return joined_df.filter(F.col("position") <= F.col("depth")).drop("_band", "depth")
