"""Working on Arrow batches inside tasks, in portions of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any of the ``columns``."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The first row of each run of equal rows, followed by the number of rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, all in one array."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in portions that exceed ``limit`` by no more than their last item."""
    for start, stop in pairwise(
        run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` without copying them, and the offset of each text."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers, with the shifts and factors of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (seed + 1) % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` into ones of about ``rows`` rows that split no group.

    The caller must have bounded the size of the groups.
    """
    held: list[pa.RecordBatch] = []
    for part in (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    ):
        held.append(part)
        if sum(map(len, held)) >= rows:
            joined = pa.concat_batches(held)
            last_group = run_bounds(joined[key].to_numpy())[-2]
            held = [joined[last_group:]]
            if last_group:
                yield joined[:last_group]
    if sum(map(len, held)):
        yield pa.concat_batches(held)
