"""Per-task kernel for sparse matrix multiplication: sum the terms and keep the top-k cells per row.

:mod:`shelfgraph.plans.products` partitions the work and passes each task an Arrow table of bounded size.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of terms processed per chunk, small enough to fit in the CPU cache.
_TERMS_PER_CHUNK = 2**16

_INDEXED_CELLS_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "col": pa.int64(),
        "score": pa.float64(),
        "support": pa.int64(),
        "place": pa.int32(),
    }
)

Columns = dict[str, np.ndarray]
Scorer = Callable[[Columns], tuple[np.ndarray, np.ndarray]]


class CellSelection(NamedTuple):
    """Criteria for selecting cells in each row; ``scorer`` returns each cell's score and support."""

    scorer: Scorer
    count: int | None
    min_support: int
    skip_diagonal: bool
    tie_digits: int


def _unpack_slots(
    words: Sequence[np.ndarray], pair_idx: np.ndarray, slot_bits: int
) -> Iterator[np.ndarray]:
    """Yield the bit-packed slots at ``pair_idx``, lowest first, until only zeros remain in each word."""
    for word in words:
        remaining = word[pair_idx]
        while remaining.any():
            yield remaining & (2**slot_bits - 1)
            remaining = remaining >> slot_bits


def packed_dot_products(
    left: Sequence[np.ndarray],
    right: Sequence[np.ndarray],
    slot_bits: int,
    weight_bits: int,
) -> np.ndarray:
    """Compute dot products of sparse vectors packed as slots of index (high bits) and weight (low bits)."""
    dot_products = np.zeros(len(left[0]))
    weight_mask = 2**weight_bits - 1
    pair_idx = np.flatnonzero(np.minimum(left[0], right[0]))
    right_slots = list(_unpack_slots(right, pair_idx, slot_bits))
    for left_slot in _unpack_slots(left, pair_idx, slot_bits):
        nonzero_idx = np.flatnonzero(left_slot)
        left_slot = left_slot[nonzero_idx]
        for right_slot in (slot[nonzero_idx] for slot in right_slots):
            match_idx = np.flatnonzero(left_slot ^ right_slot <= weight_mask)
            dot_products[pair_idx[nonzero_idx[match_idx]]] += np.multiply(
                left_slot[match_idx] & weight_mask,
                right_slot[match_idx] & weight_mask,
                dtype=float,
            )
    return dot_products


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort; sorting keys with their indices in the low bits is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ``ids`` and each input id's index into them."""
    if pa.types.is_integer(ids.type):
        # Sorting integers is faster than hashing them because a task's ids are mostly unique.
        values = ids.to_numpy()
        order = (
            stable_argsort(values.astype(np.int64))
            if values.min(initial=0) >= 0
            else np.argsort(values)
        )
        sorted_ids = values[order]
        codes = np.empty(len(values), np.int64)
        is_first = sorted_ids != np.append(~sorted_ids[:1], sorted_ids[:-1])
        codes[order] = np.cumsum(is_first) - 1
        return pa.array(sorted_ids[is_first]), codes
    encoded = ids.combine_chunks().dictionary_encode()
    codes = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
    return (
        encoded.dictionary.take(stable_argsort(codes)),
        codes[encoded.indices.to_numpy()],
    )


def _iter_row_chunks(left: Columns) -> Iterator[Columns]:
    """Yield ``left`` in chunks of about ``_TERMS_PER_CHUNK`` terms, without splitting a matrix row."""
    row_to_chunk = (
        np.cumsum(np.bincount(left["row"], left["width"])) // _TERMS_PER_CHUNK
    )
    row_order = stable_argsort(left["row"])
    for entry_idx in np.split(
        row_order, np.flatnonzero(np.diff(row_to_chunk[left["row"][row_order]])) + 1
    ):
        yield {name: values[entry_idx] for name, values in left.items()}


def _upcast_integers(values: np.ndarray) -> np.ndarray:
    """Upcast signed integers to int64, since their narrow storage types would overflow in a scorer."""
    return values.astype(np.int64, copy=False) if values.dtype.kind == "i" else values


def _sum_terms(left: Columns, right: Columns, num_cols: int) -> Iterator[Columns]:
    """Sum terms into cells, ordered by row and column, with the pass-through values from both sides.

    A row with far more terms than the chunk size is yielded in several batches, without splitting a cell.
    """
    term_to_left = np.repeat(np.arange(len(left["row"]), dtype=np.int32), left["width"])
    right_offsets = left["list_end"] - np.cumsum(left["width"])
    cell_keys = right["col"][np.arange(len(term_to_left)) + right_offsets[term_to_left]]
    cell_keys += ((left["row"] - left["row"][0]) * num_cols)[term_to_left]
    order = stable_argsort(cell_keys)
    cell_keys = cell_keys[order]

    split_points = np.searchsorted(
        cell_keys, cell_keys[2 * _TERMS_PER_CHUNK :: 2 * _TERMS_PER_CHUNK]
    )
    for term_idx, batch_keys in zip(
        np.split(order, split_points), np.split(cell_keys, split_points)
    ):
        left_idx = term_to_left[term_idx]
        is_first = np.diff(batch_keys, prepend=-1) > 0
        right_idx = term_idx + right_offsets[left_idx]
        cell_idx = np.cumsum(is_first) - 1
        cells = {
            "total": np.bincount(
                cell_idx, left["weight"][left_idx] * right["value"][right_idx]
            ),
            "support": np.bincount(
                cell_idx, right["support"][right_idx] if "support" in right else None
            ),
        }
        for side, entries, first_idx in (
            ("row", left, left_idx[is_first]),
            ("col", right, right_idx[is_first]),
        ):
            cells |= {
                name: _upcast_integers(entries[name][first_idx])
                for name in entries
                if name.startswith(side)
            }
        yield cells


def _score_and_filter_cells(
    cells: Columns, excluded_cols: np.ndarray, selection: CellSelection
) -> Columns:
    score, support = selection.scorer(cells)
    is_eligible = ~np.isnan(score) & (support >= selection.min_support)
    candidate_idx = np.flatnonzero(
        is_eligible & (cells["col"] != excluded_cols[cells["row"]])
    )
    scored_cells = {
        "row": cells["row"],
        "col": cells["col"],
        "score": score,
        "support": support,
    }
    return {name: values[candidate_idx] for name, values in scored_cells.items()}


def _top_k_per_row(cells: Columns, selection: CellSelection) -> Columns:
    """Return the top-k cells per row by score; ties preserve input order."""
    row_idx = cells["row"] - cells["row"][:1]
    sort_keys = -np.rint(cells["score"] * 10.0**selection.tie_digits)
    unique_keys = np.unique(sort_keys)
    order = stable_argsort(
        row_idx * len(unique_keys) + np.searchsorted(unique_keys, sort_keys)
    )
    cells_per_row = np.bincount(row_idx)
    rank = (
        np.arange(1, len(row_idx) + 1)
        - (np.cumsum(cells_per_row) - cells_per_row)[row_idx]
    )

    top_k = slice(None) if selection.count is None else rank <= selection.count
    return {name: values[order[top_k]] for name, values in cells.items()} | {
        "place": rank[top_k]
    }


def _select_top_cells(
    batches: Iterator[Columns], excluded_cols: np.ndarray, selection: CellSelection
) -> Columns:
    """Return the top-k eligible cells per row across batches; ties preserve column order."""
    top_cells = [
        _top_k_per_row(
            _score_and_filter_cells(cells, excluded_cols, selection), selection
        )
        for cells in batches
    ]
    if len(top_cells) == 1:
        return top_cells[0]
    return _top_k_per_row(
        {
            name: np.concatenate([cells[name] for cells in top_cells])
            for name in top_cells[0]
        },
        selection,
    )


def best_cells(task_table: pa.Table, selection: CellSelection) -> pa.Table:
    """Multiply a task's left entries by its lists of right entries and return the top cells per row."""
    list_columns = [
        field.name for field in task_table.schema if pa.types.is_list(field.type)
    ]
    keys, key_codes = factorize_ids(task_table["key"])
    is_left = task_table["row"].is_valid().to_numpy()

    right_idx = np.flatnonzero(~is_left)[stable_argsort(key_codes[~is_left])]
    lists = task_table.select(list_columns).take(right_idx)
    col_ids, col_codes = factorize_ids(pc.list_flatten(lists["col"]))
    right = {
        name: col_codes if name == "col" else pc.list_flatten(lists[name]).to_numpy()
        for name in list_columns
    }
    lengths = pc.list_value_length(lists["col"]).to_numpy()
    entries_per_key = np.bincount(key_codes[right_idx], lengths, len(keys)).astype(
        np.int64
    )

    left_table = task_table.drop_columns(["task", "key", *list_columns]).filter(is_left)
    row_ids, row_codes = factorize_ids(left_table["row"])
    left = {
        name: row_codes if name == "row" else left_table[name].to_numpy()
        for name in left_table.column_names
    }
    left |= {
        "width": entries_per_key[key_codes[is_left]],
        "list_end": np.cumsum(entries_per_key)[key_codes[is_left]],
    }

    excluded_cols = np.full(len(row_ids), -1)
    if selection.skip_diagonal:
        excluded_cols = (
            pc.index_in(row_ids, col_ids.cast(row_ids.type)).fill_null(-1).to_numpy()
        )
    summed_chunks = (
        _sum_terms(chunk, right, len(col_ids)) for chunk in _iter_row_chunks(left)
    )
    top_cells = pa.concat_tables(
        pa.table(_select_top_cells(batches, excluded_cols, selection)).cast(
            _INDEXED_CELLS_SCHEMA
        )
        for batches in summed_chunks
    ).combine_chunks()
    decoded_ids = {
        "row": row_ids.take(top_cells["row"]),
        "col": col_ids.take(top_cells["col"]),
    }
    return pa.table(
        {
            name: decoded_ids.get(name, top_cells[name])
            for name in top_cells.column_names
        }
    )
