"""Byte-exact substring deduplication using longest previous factors over a suffix array.

Sorting every suffix would shuffle the corpus many times over, so the suffix array is built in
slices, and only for suffixes that could match:

1. Suffixes are keyed by the hash of their anchor (:mod:`shelfgraph.llm.anchors`). Suffixes with a
   long enough common prefix share an anchor, so those with a unique anchor need no sorting.
2. Spark sorts the rest by anchor and content. Previous and next smaller positions in that order
   give each suffix's longest previous factor (:mod:`shelfgraph.llm.previous_factors`).
3. Frequent anchors are salted into slices of bounded size. The first occurrences in each slice go
   through the same steps again with longer anchors, until no anchor needs slicing.

Hashes only determine which suffixes are compared; every match is verified on the bytes. Repeats with a
minimum word count, regardless of word length, are found by running the same steps on word codes
(:mod:`shelfgraph.llm.word_codes`).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.llm.anchors import AnchorFinder
from shelfgraph.llm.batches import flat_bytes, run_starts, rebatch_by_key
from shelfgraph.llm.corpus import (
    DOC,
    join_results,
    hint_hash_join,
    document_key,
    prepare_for_python_tasks,
    temp_column_name,
    text_or_empty,
    text_workspace,
)
from shelfgraph.llm.previous_factors import ByteStringMatrix, find_long_previous_factors
from shelfgraph.llm.word_codes import CODE_BYTES, word_spans_to_byte_ranges, word_codes
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import Workspace, materialize

MIN_BYTES = 400
MIN_WORDS = 51
SLICE_SIZE = 256

_MAX_ANCHOR_CHOICES = 256
_CHOICES_SHRINK_FACTOR = 16
_RUNS_PER_BATCH = 2_048

_RUNS_SCHEMA = (
    f"{DOC}, origin long, start long, count int, lead int, key long, echo boolean"
)
_SUFFIXES_SCHEMA = (
    f"slice long, sliced boolean, {DOC}, anchor long, before binary, after binary"
)
_OUTCOMES_SCHEMA = f"{DOC}, start long, end long, undecided binary"


def _find_runs(
    batches: Iterator[pa.RecordBatch], length: int, choices: int, seed: int
) -> Iterator:
    finder = AnchorFinder(length, choices, seed)
    for batch in batches:
        if run_batches := [
            pa.record_batch(runs) for runs in finder.runs(*flat_bytes(batch["bytes"]))
        ]:
            runs = pa.concat_batches(run_batches)
            passage_keys = batch.select(["doc", "origin"]).take(runs["text"])
            runs = runs.drop_columns("text")
            yield pa.record_batch(
                passage_keys.columns + runs.columns,
                passage_keys.column_names + runs.column_names,
            )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes before and after each candidate anchor, skipping duplicate passage rows."""
    seen = set()
    for batch in batches:
        passage_keys = zip(
            *(
                column.to_pylist()
                for column in (*batch["doc"].flatten(), batch["origin"])
            )
        )
        unseen_rows = {
            key: row for row, key in enumerate(passage_keys) if key not in seen
        }
        seen.update(unseen_rows)
        batch = batch.take(pa.array(unseen_rows.values(), pa.int64()))
        parent_rows = pc.list_parent_indices(batch["runs"]).to_numpy()
        data, offsets = flat_bytes(batch["bytes"])
        all_runs = batch["runs"].flatten()
        for first in range(0, len(parent_rows), _RUNS_PER_BATCH):
            runs, row = (
                all_runs[first : first + _RUNS_PER_BATCH],
                parent_rows[first : first + _RUNS_PER_BATCH],
            )
            start, count, lead = (
                runs.field(name).to_numpy() for name in ("start", "count", "lead")
            )
            data_start = offsets[row] + start
            yield pa.record_batch(
                {
                    "slice": runs.field("slice"),
                    "sliced": runs.field("sliced"),
                    "doc": batch["doc"].take(row),
                    "anchor": batch["origin"].to_numpy()[row] + start + lead,
                    "before": _substrings(data, data_start, data_start + lead),
                    "after": _substrings(
                        data, data_start + lead, data_start + count + length - 1
                    ),
                }
            )


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    # Copy to bytes: Arrow never releases a memoryview it converts, which would leak every batch.
    bounds = zip(starts.tolist(), ends.tolist())
    return pa.array([data[start:end].tobytes() for start, end in bounds], pa.binary())


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of each run of consecutive true values."""
    row, column = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return row[::2], column[::2], column[1::2] - 1


def _factorise(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator:
    """Yield the byte ranges to remove, plus undecided ranges (with their bytes) that may repeat in other slices."""
    for batch in rebatch_by_key(batches, "slice", _RUNS_PER_BATCH):
        anchor = batch["anchor"].to_numpy()
        doc_id, digest = batch["doc"].flatten()
        has_id = doc_id.is_valid().to_numpy(zero_copy_only=False)
        sort_keys = (anchor, digest.to_numpy(), doc_id.fill_null(0).to_numpy(), has_id)
        order, position = np.lexsort(sort_keys), np.zeros(len(batch), np.int64)
        position[order] = np.cumsum(
            run_starts(*(column[order] for column in sort_keys))
        )

        data, offsets = flat_bytes(batch["before"])
        before = ByteStringMatrix(data[::-1], len(data) - offsets[1:], np.diff(offsets))
        data, offsets = flat_bytes(batch["after"])
        after = ByteStringMatrix(data, offsets[:-1], np.diff(offsets))
        is_repeat, is_source = find_long_previous_factors(
            batch["slice"].to_numpy(), position, before, after, length
        )

        lookback = np.arange(is_repeat.shape[1])
        in_bounds = (lookback <= before.sizes[:, None]) & (
            lookback >= length - after.sizes[:, None]
        )
        is_undecided = (
            in_bounds
            & ~is_repeat
            & batch["sliced"].to_numpy(zero_copy_only=False)[:, None]
        )
        data, offsets = flat_bytes(
            pc.binary_join_element_wise(batch["before"], batch["after"], b"")
        )
        for mask in (is_repeat if keep_first else is_repeat | is_source, is_undecided):
            row, min_lookback, max_lookback = _find_true_runs(mask)
            anchor_offset = offsets[row] + before.sizes[row]
            text = pa.nulls(len(row), pa.binary())
            if mask is is_undecided:
                text = _substrings(
                    data,
                    anchor_offset - max_lookback,
                    anchor_offset - min_lookback + length,
                )
            span = {
                "start": anchor[row] - max_lookback,
                "end": anchor[row] - min_lookback + length,
            }
            yield pa.record_batch(
                {"doc": batch["doc"].take(row), **span, "undecided": text}
            )


def _filter_shared_runs(runs_df: DataFrame, slice_size: int) -> DataFrame:
    """Collect each passage's runs whose anchor occurs more than once, assigning each to a salted slice."""
    counts_df = (
        runs_df.groupBy("key").agg(F.count("*").alias("runs")).filter("runs > 1")
    )
    slice_counts_df = counts_df.select(
        "key", F.ceil(F.col("runs") / slice_size).alias("slices")
    )
    salt = F.pmod(F.xxhash64("doc", "origin", "start", "key"), "slices")
    slice_cols = F.xxhash64("key", salt).alias("slice"), (F.col("slices") > 1).alias(
        "sliced"
    )
    run = F.struct("start", "count", "lead", *slice_cols)
    return (
        join_lookup(runs_df, slice_counts_df, "key")
        .groupBy("doc", "origin")
        .agg(F.collect_set(run).alias("runs"))
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges, returning ``doc, spans`` with the spans sorted."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("span", F.count_if("opens").over(doc_window))
    merged_df = numbered_df.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _repeated_spans(
    docs: DataFrame, bytes_col: Column, length: int, keep_first: bool, slice_size: int
) -> DataFrame:
    spark = docs.sparkSession
    passages_df = prepare_for_python_tasks(docs.select("doc_id", "text")).select(
        document_key(), F.lit(0).cast("long").alias("origin"), bytes_col.alias("bytes")
    )
    # An anchor's hash covers at least a third of the window to keep chance matches rare.
    choices = min(2 ** (max(2 * length // 3, 1).bit_length() - 1), _MAX_ANCHOR_CHOICES)
    span_dfs = []
    while not span_dfs or not passages_df.isEmpty():
        find_runs = partial(
            _find_runs, length=length, choices=choices, seed=len(span_dfs)
        )
        runs_df = materialize(passages_df.mapInArrow(find_runs, _RUNS_SCHEMA))
        with Workspace(spark) as workspace:
            shared_runs_df = materialize(
                _filter_shared_runs(runs_df.filter("not echo"), slice_size)
            )
            candidates_df = passages_df.join(
                hint_hash_join(shared_runs_df), ["doc", "origin"]
            )
            suffixes_df = candidates_df.mapInArrow(
                partial(_extract_suffixes, length=length), _SUFFIXES_SCHEMA
            )
            suffix_array_df = suffixes_df.repartition("slice").sortWithinPartitions(
                "slice", "after"
            )
            factorise = partial(_factorise, length=length, keep_first=keep_first)
            outcomes_df = workspace.keep(
                suffix_array_df.mapInArrow(factorise, _OUTCOMES_SCHEMA)
            )
        local_repeats_df = runs_df.filter("echo").withColumn(
            "start", F.col("origin") + F.col("start")
        )
        span_dfs.append(
            outcomes_df.filter("undecided is null").select("doc", "start", "end")
        )
        span_dfs.append(
            local_repeats_df.select(
                "doc", "start", F.col("start") + F.col("count") + length - 1
            )
        )
        undecided_df = outcomes_df.filter("undecided is not null").distinct()
        passages_df = materialize(
            undecided_df.selectExpr("doc", "start as origin", "undecided as bytes")
        )
        choices = max(choices // _CHOICES_SHRINK_FACTOR, 1)
    return _merge_spans(reduce(DataFrame.union, span_dfs))


def _repeated_word_spans(
    docs: DataFrame, min_words: int, keep_first: bool, slice_size: int
) -> DataFrame:
    """Return ``doc, word_spans``: maximal word index ranges covered by repeats of ``min_words`` words."""

    @F.arrow_udf("binary")
    def encode_words(texts: pa.Array) -> pa.Array:
        return word_codes(texts)

    spans_df = _repeated_spans(
        docs,
        encode_words(text_or_empty()),
        min_words * CODE_BYTES,
        keep_first,
        slice_size,
    )
    # A match can extend into an adjacent word's code by chance, so trim it to whole words.
    trim_expr = f"struct(ceil(span.start / {CODE_BYTES}) as start, span.end div {CODE_BYTES} as end)"
    word_spans_expr = f"filter(transform(spans, span -> {trim_expr}), span -> span.end - span.start >= {min_words})"
    return spans_df.selectExpr("doc", f"{word_spans_expr} as word_spans")


def _union_byte_and_word_spans(
    text: Column, spans: Column, word_spans: Column
) -> Column:
    """Merge byte and word spans into maximal byte ranges. Only texts with word spans are sent to Python."""

    def merge_row_spans(
        text: bytes, byte_ranges: list[dict], word_ranges: list[dict]
    ) -> list[dict]:
        ranges = [(span["start"], span["end"]) for span in byte_ranges]
        merged = []
        for start, end in sorted(ranges + word_spans_to_byte_ranges(text, word_ranges)):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        return merged

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def union_spans(
        texts: pa.Array, byte_ranges: pa.Array, word_ranges: pa.Array
    ) -> pa.Array:
        rows = map(
            merge_row_spans,
            texts.to_pylist(),
            byte_ranges.to_pylist(),
            word_ranges.to_pylist(),
        )
        return pa.array(
            rows, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    udf_input = F.when(F.size(word_spans) > 0, text).otherwise("").cast("binary")
    return union_spans(udf_input, spans, word_spans)


def _split_around_spans(texts: pa.Array, span_lists: pa.Array) -> Iterator[list[bytes]]:
    """Yield the segments of each text that lie outside its spans."""
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
        starts, ends = [0, *(span["end"] for span in spans)], [
            *(span["start"] for span in spans),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _remove_spans(text: Column, spans: Column) -> tuple[Column, Column]:
    """Remove ``spans`` and return the remainder as bytes and as a string without partial characters.

    Texts with no spans are not sent to Python.
    """

    @F.arrow_udf("binary")
    def remaining_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _split_around_spans(texts, span_lists)), pa.binary()
        )

    @F.arrow_udf("string")
    def remaining_text(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        decoded = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _split_around_spans(texts, span_lists)
        )
        return pa.array(decoded, pa.string())

    # Block predicate pushdown, which would evaluate the UDF a second time for a filter on its result.
    remaining_text = remaining_text.asNondeterministic()
    has_spans = F.size(spans) > 0
    udf_input = F.when(has_spans, text).otherwise("").cast("binary")
    return (
        F.when(has_spans, remaining_bytes(udf_input, spans)).otherwise(
            text.cast("binary")
        ),
        F.when(has_spans, remaining_text(udf_input, spans)).otherwise(text),
    )


def _with_spans(
    docs: DataFrame,
    length: int,
    min_words: int | None,
    keep_first: bool,
    slice_size: int,
) -> tuple[DataFrame, Column, Column, str]:
    """Return ``docs`` with a temporary column, that column's byte spans and word spans, and its name."""
    if length < 1 or slice_size < 2:
        raise ValueError("min_bytes must be at least 1 and slice_size at least 2.")
    if min_words is not None and min_words < 1:
        raise ValueError("A passage must have at least one word.")
    with text_workspace(docs.sparkSession) as workspace:
        bytes_col = text_or_empty().cast("binary")
        spans_df = workspace.keep(
            _repeated_spans(docs, bytes_col, length, keep_first, slice_size)
        )
    if min_words is None:
        spans_df = spans_df.withColumn("word_spans", F.slice("spans", 1, 0))
    else:
        with text_workspace(docs.sparkSession) as workspace:
            word_spans_df = _repeated_word_spans(
                docs, min_words, keep_first, slice_size
            )
            spans_df = workspace.keep(spans_df.join(word_spans_df, "doc", "full"))
    temp_col = temp_column_name()
    spans, word_spans = (
        F.coalesce(F.col(temp_col)[name], F.array()) for name in ("spans", "word_spans")
    )
    return join_results(docs, spans_df, temp_col), spans, word_spans, temp_col


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    slice_size: int = SLICE_SIZE,
    mark_words: int | None = None,
) -> DataFrame:
    """Return ``docs`` with ``removed_spans``, ``kept_bytes`` and ``kept_text`` columns added.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier
    (ordered by ID, then offset), or anywhere else if ``keep_first`` is false. Matches may overlap and
    may occur within one document, but never cross document boundaries, and all are evaluated against
    the original input. ``removed_spans`` lists the maximal ``start, end`` byte ranges. ``kept_text`` is
    ``kept_bytes`` without the characters that a span boundary splits.

    If ``mark_words`` is set, ``repeated_word_spans`` lists the word index ranges found by applying the
    same rule to passages of that many words, regardless of byte length. These spans are only reported
    and do not affect the other output columns.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``; a null text gives
    empty results. Duplicate rows are treated as the same document, not as repeats of each other.
    ``slice_size`` bounds the memory per anchor and does not affect the result. Long texts are not
    truncated, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    annotated_df, spans, word_spans, temp_col = _with_spans(
        docs, min_bytes, mark_words, keep_first, slice_size
    )
    kept_bytes, kept_text = _remove_spans(text_or_empty(), spans)
    output_cols = {
        "removed_spans": spans,
        "kept_bytes": kept_bytes,
        "kept_text": kept_text,
    }
    if mark_words is not None:
        output_cols["repeated_word_spans"] = word_spans
    return annotated_df.withColumns(output_cols).drop(temp_col)


def deduplicate_passages(
    docs: DataFrame, *, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Keep only the first occurrence of each passage in ``text``, preserving the input columns.

    A passage is ``min_bytes`` bytes long or, if ``min_words`` is set, that many words of any length.
    Documents reduced to whitespace or nothing are dropped, and ``n_chars``, if present, is updated to
    match the new text. Rows with nothing to remove are returned unchanged.
    """
    annotated_df, spans, word_spans, temp_col = _with_spans(
        docs, min_bytes, min_words, True, SLICE_SIZE
    )
    if min_words is not None:
        annotated_df = annotated_df.withColumn(
            temp_col, _union_byte_and_word_spans(F.col("text"), spans, word_spans)
        )
        spans = F.col(temp_col)
    has_spans = F.size(spans) > 0
    deduped_df = annotated_df.withColumn("text", _remove_spans(F.col("text"), spans)[1])
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
        )
    return deduped_df.filter(~has_spans | F.col("text").rlike(r"\S")).drop(temp_col)
