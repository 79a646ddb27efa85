"""Test that per-task memory in the sparse matrix product is bounded regardless of data distribution."""

import tracemalloc
from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa

from shelfgraph.functions import cells, parcels


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def to_list_array(values: np.ndarray, length: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, length), values)


def test_row_with_a_million_cells_is_scored_in_chunks():
    terms = np.arange(1_000_000)
    left = pa.table({"task": [0], "key": [1], "row": [-1], "weight": [1.0]})
    right = pa.table(
        {
            "key": [1],
            "col": to_list_array(terms, len(terms)),
            "value": to_list_array(terms, len(terms)),
        }
    )
    task_input = pa.concat_tables([left, right], promote_options="permissive")
    selection = cells.CellSelection(itemgetter("total", "support"), 2, 1, False, 9)
    top_cells, peak_bytes = measure_peak_memory(
        lambda: cells.best_cells(task_input, selection)
    )
    assert top_cells["col"].to_pylist() == [999_999, 999_998]
    assert peak_bytes < 80 * len(terms)


def test_coalesce_batches_releases_input_batches():
    baseline_bytes = pa.total_allocated_bytes()
    batches = (pa.record_batch({"col": pa.repeat(i, 100_000)}) for i in range(20))
    coalesced = parcels.coalesce_batches(batches, 1_000_000, len)
    first_batch = next(coalesced)
    assert (
        len(first_batch) == 1_000_000
        and pa.total_allocated_bytes() - baseline_bytes < 1.5 * first_batch.nbytes
    )


def test_short_lists_with_high_fan_out_are_packed_in_chunks():
    keys = np.arange(50_000)
    task_ids = np.arange(40, dtype=np.int32)
    tasks_per_key = to_list_array(np.tile(task_ids, len(keys)), len(task_ids))
    lists = pa.record_batch(
        {"key": keys, "col": to_list_array(keys, 1), "tasks": tasks_per_key}
    )
    packed = parcels.pack_lists(iter([lists]), entries=100_000)
    row_count, peak_bytes = measure_peak_memory(
        lambda: sum(
            len(parcels.deserialize_batch(batch["parcel"][0])) for batch in packed
        )
    )
    assert row_count == len(keys) * len(task_ids)
    assert peak_bytes < 5 * row_count


def test_task_downcasts_values_for_storage_and_upcasts_for_scoring():
    entries = np.arange(100_000)
    columns = {
        "col": entries,
        "value": entries % 11,
        "support": entries % 2,
        "col_size": entries % 128,
    }
    lists = pa.record_batch(
        {"key": range(100)}
        | {name: to_list_array(columns[name], 1000) for name in columns}
    )
    packed = parcels.pack_lists(
        iter([lists.append_column("tasks", pa.array([[0]] * 100))]), entries=20_000
    )
    left = pa.table({"task": np.int32([0]), "key": [99], "row": [-1], "weight": [1.0]})
    task_input = parcels.unpack_lists(
        pa.concat_tables(
            [left, pa.Table.from_batches(packed)], promote_options="permissive"
        )
    )
    selection = cells.CellSelection(
        lambda candidates: (candidates["col_size"], candidates["col_size"] ** 3),
        1,
        1,
        True,
        9,
    )
    top_cells = cells.best_cells(task_input, selection).select(["col", "support"])
    assert top_cells.to_pylist() == [{"col": 99_071, "support": 127**3}]
    assert task_input.nbytes < lists.nbytes / 4
