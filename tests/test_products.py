"""Tests for the sparse matrix product against a brute-force reference implementation."""

import math
import random
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgraph.functions import parcels
from shelfgraph.functions.cells import CellSelection, best_cells, packed_dot_products

GET_TOTAL_AND_SUPPORT = itemgetter("total", "support")
IDS = st.integers(0, 6)


def brute_force_top_k_product(
    left: dict, right: dict, k: int | None, min_support: int, skip_diagonal: bool
) -> list:
    totals = Counter()
    supports = Counter()
    cells_by_row = defaultdict(list)
    for (row, left_key), weight in left.items():
        for (right_key, col), value in right.items():
            if left_key == right_key and not (skip_diagonal and row == col):
                totals[row, col] += weight * value
                supports[row, col] += 1
    for (row, col), total in totals.items():
        if supports[row, col] >= min_support and not math.isnan(total):
            cells_by_row[row].append((-total, col))
    return [
        (row, col, totals[row, col], supports[row, col], rank)
        for row, cells in cells_by_row.items()
        for rank, (_, col) in enumerate(sorted(cells)[:k], start=1)
    ]


@settings(deadline=None)
@given(st.integers(1, 20), st.integers(0, 2**32))
def test_packed_dot_products_match_dense_dot_products(weight_bits, seed):
    rng = np.random.default_rng(seed)
    slot_bits = weight_bits + 4
    left, right = rng.integers(2**weight_bits, size=(2, 30, 15)) * (
        rng.random((2, 30, 15)) < 0.3
    )

    def pack_vectors(vectors: np.ndarray) -> np.ndarray:
        words = np.zeros((8, len(vectors)), np.int64)
        for row, vector in enumerate(vectors):
            for slot, index in enumerate(np.flatnonzero(vector)):
                word, slot_in_word = divmod(slot, 63 // slot_bits)
                words[word, row] |= (
                    index + 1 << weight_bits | vector[index]
                ) << slot_in_word * slot_bits
        return words

    actual = packed_dot_products(
        pack_vectors(left), pack_vectors(right), slot_bits, weight_bits
    )
    assert (actual == (left * right).sum(axis=1)).all()


def test_lists_replicated_to_all_tasks_round_trip_at_under_quarter_size():
    cols = np.random.default_rng(0).integers(10**7, size=(200, 50)).tolist()
    lists = pa.record_batch({"key": range(200), "col": cols, "value": [[1] * 50] * 200})
    packed = list(
        parcels.pack_lists(
            [lists.append_column("tasks", pa.array([[0, 1, 2]] * 200))], entries=10**6
        )
    )
    assert [batch["task"].to_pylist() for batch in packed] == [[0], [1], [2]]
    for batch in packed:
        assert batch.nbytes < lists.nbytes / 4
        assert (
            parcels.unpack_lists(pa.table(batch)).drop_columns("task").to_pydict()
            == lists.to_pydict()
        )


def pack_for_single_task(cols: list[list[int]], entries: int) -> pa.Table:
    lists = {
        "key": range(len(cols)),
        "col": pa.array(cols, pa.list_(pa.int64())),
        "tasks": [[0]] * len(cols),
    }
    return pa.Table.from_batches(parcels.pack_lists([pa.record_batch(lists)], entries))


def test_sorted_lists_compress_below_id_bit_width():
    cols = np.sort(np.random.default_rng(0).integers(2**26, size=(500, 200))).tolist()
    packed = pack_for_single_task(cols, 10**6)
    assert parcels.unpack_lists(packed)["col"].to_pylist() == cols
    assert 8 * packed.nbytes < 25 * 500 * 200


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.sampled_from([-129, 127, 128])),
        min_size=1,
    )
)
def test_packing_round_trips_ids_of_any_size_and_order(cols):
    assert (
        parcels.unpack_lists(pack_for_single_task(cols, 8))["col"].to_pylist() == cols
    )
