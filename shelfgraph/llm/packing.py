"""Best-fit bin packing of token pieces into sequences, using bulk-synchronous iterations.

Each iteration range-partitions and sorts the pending pieces together with the gaps (free space) of
open sequences, by descending size. Assignment then reduces to bracket matching: gaps open brackets
and pieces close them, so each piece matches the smallest gap that fits it and has not been taken by a
higher-ranked piece. Bracket depth is a running sum computed within each range partition. The gaps are
then updated for the next iteration. About ten iterations pack a corpus of any size; only per-length
and per-partition counts are collected to the driver.
"""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.llm.corpus import hint_hash_join
from shelfgraph.llm.token_pieces import MAX_SEQUENCE_LENGTH
from shelfgraph.plans.ordering import number_rows
from shelfgraph.plans.scratch import IterationCheckpoints, Workspace, materialize
from shelfgraph.plans.sizing import estimate_task_count
from shelfgraph.reporting import log_metrics

# Pieces and gaps share one ``id, size, bracket`` DataFrame; a gap's id is its sequence id.
_GAP, _PIECE = 1, -1

# Approximate ratio of in-memory size to Parquet size for sorted ids and small size values.
_COMPRESSION = 8

Counts = dict[int, int]


def _total_size(counts: Counts) -> int:
    return sum(size * count for size, count in counts.items())


def _min_new_sequences(piece_counts: Counts, gap_counts: Counts, capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed for the pending pieces."""
    max_gap = max(gap_counts, default=0)
    oversized = {
        size: piece_counts[size]
        for size in sorted(piece_counts, reverse=True)
        if size > max_gap
    }
    volume_bound = math.ceil(
        max(_total_size(oversized), _total_size(piece_counts) - _total_size(gap_counts))
        / capacity
    )
    cumulative_counts = zip(oversized, accumulate(oversized.values()))
    count_bounds = (
        math.ceil(count / (capacity // size)) for size, count in cumulative_counts
    )
    return max([volume_bound, *count_bounds])


def _build_free_slots(
    gaps: DataFrame, piece_counts: Counts, gap_counts: Counts
) -> DataFrame:
    """Split gaps that fit several of the longest pieces into slots that can be filled in one iteration."""
    max_length = max(piece_counts)
    num_large_gaps = sum(
        count for size, count in gap_counts.items() if size >= max_length
    )
    max_slots = 2 * sum(piece_counts.values()) // max(num_large_gaps, 1) + 1
    with_slot_counts = gaps.withColumn(
        "parts", F.expr(f"least(greatest(size div {max_length}, 1), {max_slots}L)")
    )
    size_expr = f"if(part = 1, size - (parts - 1) * {max_length}, {max_length}) as size"
    return with_slot_counts.selectExpr(
        "*", "explode(sequence(1, parts)) as part"
    ).selectExpr("id", size_expr, "bracket")


def _match_pieces_to_slots(
    events: DataFrame, checkpoints: IterationCheckpoints
) -> DataFrame:
    """Add the ``sequence`` id and remaining capacity (``room``) to each slot and matched piece.

    Slot rows are dropped, except for the ``last`` row of a sequence that received no pieces.
    """
    order = [F.desc("size"), F.desc("bracket"), F.asc("id")]
    partitioned = checkpoints.save(
        events.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )
    partition_sums = dict(partitioned.groupBy("range").sum("bracket").collect())
    depth_offsets = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums))), initial=0
    )
    depth_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.expr(
        f"array({', '.join(f'{offset}L' for offset in depth_offsets)})[range]"
    ) + F.sum("bracket").over(depth_window)
    with_levels = partitioned.withColumn(
        "level", depth + (F.col("bracket") == _PIECE).cast("long")
    )

    # Gaps and pieces alternate within a level, so each level has at most two rows per size.
    slot_sequence = F.when(F.col("bracket") == _GAP, F.col("id"))
    matched_sequence = F.lag(slot_sequence).over(
        Window.partitionBy("level").orderBy(*order)
    )
    matched = with_levels.withColumn(
        "sequence", F.coalesce(slot_sequence, matched_sequence)
    )

    sequence_window = Window.partitionBy(
        F.coalesce("sequence", -1 - F.col("id"))
    ).orderBy(F.desc("bracket"), *order)
    free_space = F.sum(F.col("bracket") * F.col("size")).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    updated = matched.withColumns(
        {"room": free_space, "last": F.lead("id").over(sequence_window).isNull()}
    )
    result = updated.filter(f"last or bracket = {_PIECE}").drop("range", "level")
    return result.coalesce(estimate_task_count(partitioned, growth=_COMPRESSION))


def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return ``id, sequence_id, offset`` for ``id, size`` pieces numbered from 0 by descending size."""
    spark = pieces.sparkSession
    checkpoints = IterationCheckpoints()
    # Two pieces over half the capacity cannot share a sequence, so each starts one with its own id.
    large, small = (pieces.filter(f"2 * size {op} {capacity}") for op in (">", "<="))
    assignments = [large.selectExpr("id", "id as sequence_id", "0L as offset")]
    num_sequences = large.count()
    initial_gaps = large.selectExpr("id", f"{capacity} - size", f"{_GAP}")
    events = small.withColumn("bracket", F.lit(_PIECE)).union(initial_gaps)
    while True:
        counts = events.groupBy("bracket", "size").count().collect()
        if not (
            piece_counts := {
                size: count for bracket, size, count in counts if bracket == _PIECE
            }
        ):
            log_metrics("packing", sequences=num_sequences, steps=len(assignments))
            return reduce(DataFrame.union, assignments)
        min_length = min(piece_counts)
        gap_counts = {
            size: count
            for bracket, size, count in counts
            if bracket == _GAP and size >= min_length
        }
        # Fill the gaps left by large pieces first, while exact fits are still common.
        num_new = (
            0
            if gap_counts and len(assignments) == 1
            else _min_new_sequences(piece_counts, gap_counts, capacity)
        )
        gap_counts[capacity] = gap_counts.get(capacity, 0) + num_new
        new_gaps = spark.range(num_sequences, num_sequences + num_new).selectExpr(
            "id", f"{capacity}L", f"{_GAP}"
        )
        num_sequences += num_new
        slots = _build_free_slots(
            events.filter(f"bracket = {_GAP} and size >= {min_length}").union(new_gaps),
            piece_counts,
            gap_counts,
        )
        matches = materialize(
            _match_pieces_to_slots(
                slots.union(events.filter(f"bracket = {_PIECE}")), checkpoints
            )
        )

        assigned_pieces = matches.filter(f"bracket = {_PIECE} and sequence is not null")
        assignments.append(
            assigned_pieces.selectExpr("id", "sequence", f"{capacity} - room - size")
        )
        events = matches.filter("last").selectExpr(
            "coalesce(sequence, id) as id",
            "if(sequence is null, size, room) as size",
            f"if(sequence is null, {_PIECE}, {_GAP}) as bracket",
        )


def pack_pieces(pieces: DataFrame, *, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must have ``doc_id, piece, length`` columns.

    Every row, including duplicates, is assigned exactly once, and sequences are filled contiguously
    from offset 0. Ties on length are broken by ascending id, nulls first. A length that is null or not
    between 1 and ``capacity`` raises an error. Empty input produces no sequences.
    """
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(
        F.raise_error(f"Every piece must hold between 1 and {capacity} tokens.")
    )
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), validated_length.alias("size")
    )
    with Workspace(pieces.sparkSession) as workspace:
        ranked = number_rows(
            materialize(rows), [F.desc("size"), "row.doc_id", "row.piece"], "id"
        )
        ranked = ranked.withColumn("id", F.col("id") - 1)
        assignments = hint_hash_join(
            _assign_sequences(ranked.select("id", "size"), capacity)
        )
        return workspace.keep(
            ranked.join(assignments, "id").select("row.*", "sequence_id", "offset")
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` training rows from packed pieces with token ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
