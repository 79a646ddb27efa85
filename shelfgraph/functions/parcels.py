"""Serialize lists shared by many tasks into compressed per-task Arrow payloads (parcels).

Shuffling the replicated lists as rows takes several times more space and requires per-row conversion.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICES_PER_BATCH = 8


def _flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and clear ``buffer`` to avoid holding the rows in memory twice."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def coalesce_batches(
    batches: Iterator[pa.RecordBatch],
    entries: int,
    size_fn: Callable[[pa.RecordBatch], int],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive ``batches`` until their size reaches ``entries``; the last may be smaller."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += size_fn(batch)
        if size >= entries:
            yield _flush_buffer(buffer)
            size = 0
    if buffer:
        yield _flush_buffer(buffer)


def _get_list_sizes(lists: pa.RecordBatch) -> np.ndarray:
    """Return each list's size, counted as its entries plus its destination tasks."""
    return sum(
        pc.list_value_length(lists[name]).to_numpy() for name in ("col", "tasks")
    )


def _rebatch_lists(
    batches: Iterator[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the lists to a size of about ``entries``, regardless of input batch size."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        slice_ids = np.cumsum(_get_list_sizes(batch)) * _SLICES_PER_BATCH // entries
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    return coalesce_batches(
        chain.from_iterable(map(split_batch, batches)),
        entries,
        lambda lists: _get_list_sizes(lists).sum(),
    )


def _downcast_integer_lists(lists: pa.Array) -> pa.Array:
    """Downcast integer lists to the smallest type that fits; return other arrays unchanged."""
    if not (
        pa.types.is_list(lists.type) and pa.types.is_integer(lists.type.value_type)
    ):
        return lists
    values = lists.flatten().to_numpy()
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    return _replace_list_values(lists, values.astype(dtype, copy=False))


def _replace_list_values(lists: pa.ListArray, entries: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]), entries
    )


def _delta_encode(lists: pa.ListArray) -> pa.ListArray:
    """Encode each list as its first value followed by deltas, which are small if the list is sorted."""
    values = lists.flatten().to_numpy().astype(np.int64)
    lengths = lists.value_lengths().to_numpy()
    deltas = np.diff(values, prepend=0)
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    deltas[starts] = values[starts]
    return _replace_list_values(lists, deltas)


def _delta_decode(deltas: pa.ListArray) -> pa.ListArray:
    """Invert :func:`_delta_encode`; integer overflow wraps around and still gives the correct values."""
    values = np.cumsum(deltas.flatten().to_numpy(), dtype=np.int64)
    lengths = deltas.value_lengths().to_numpy()
    values -= np.repeat(np.append(0, values)[np.cumsum(lengths) - lengths], lengths)
    return _downcast_integer_lists(_replace_list_values(deltas, values))


def _encode_lists(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Delta-encode integer ``col`` ids and downcast integer lists for replication, shuffle and task storage."""
    if pa.types.is_integer(lists["col"].type.value_type):
        lists = lists.drop_columns("col").append_column(
            "gaps", _delta_encode(lists["col"])
        )
    return pa.record_batch(
        [_downcast_integer_lists(column) for column in lists.columns],
        lists.column_names,
    )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def pack_lists(
    batches: Iterator[pa.RecordBatch], entries: int, task_range: range = range(2**31)
) -> Iterator[pa.RecordBatch]:
    """Group lists by their destination ``tasks`` and yield ``task, parcel`` rows for ``task_range``.

    ``entries`` is the approximate number of list entries and task ids, combined, held in memory at once.
    """
    for batch in _rebatch_lists(batches, entries):
        lists = _encode_lists(batch.drop_columns("tasks"))
        task_ids = batch["tasks"].flatten().to_numpy()
        selected_idx = np.flatnonzero(
            (task_ids >= task_range[0]) & (task_ids <= task_range[-1])
        )
        task_order = selected_idx[np.argsort(task_ids[selected_idx], kind="stable")]
        unique_task_ids, starts = np.unique(task_ids[task_order], return_index=True)
        parent_idx = pc.list_parent_indices(batch["tasks"]).to_numpy()[task_order]
        for task_id, row_idx in zip(unique_task_ids, np.split(parent_idx, starts[1:])):
            yield pa.record_batch(
                {
                    "task": np.int32([task_id]),
                    "parcel": [serialize_batch(lists.take(row_idx))],
                }
            )


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch into one ``bundle`` value that can be reread without per-entry conversion."""
    for batch in batches:
        yield pa.record_batch({"bundle": [serialize_batch(batch)]})


def pack_bundled_lists(
    batches: Iterator[pa.RecordBatch], entries: int, task_range: range
) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of :func:`bundle` and apply :func:`pack_lists`."""
    return pack_lists(
        (
            deserialize_batch(payload)
            for batch in batches
            for payload in batch["bundle"]
        ),
        entries,
        task_range,
    )


def unpack_lists(task_table: pa.Table) -> pa.Table:
    """Replace each row that has a ``parcel`` with its deserialized lists, keeping all other rows."""
    parcel_tables = (
        pa.table(deserialize_batch(payload))
        for payload in task_table["parcel"].drop_null()
    )
    lists = pa.concat_tables(
        parcel_tables, promote_options="permissive"
    ).combine_chunks()
    if "gaps" in lists.column_names:
        lists = lists.drop_columns("gaps").append_column(
            "col", _delta_decode(lists["gaps"].chunk(0))
        )
    non_parcel_rows = task_table.drop_columns("parcel").filter(
        task_table["parcel"].is_null()
    )
    return pa.concat_tables([non_parcel_rows, lists], promote_options="permissive")
