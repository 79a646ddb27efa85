"""Content-defined selection of anchor positions (minimizers) for suffix sorting.

The anchor of a window of ``length`` bytes is the position, among its first ``choices``, whose n-gram
has the smallest rolling hash. Identical windows get the same anchor regardless of their location.
Adjacent windows usually share an anchor, so they are processed together as a run.
"""

from collections.abc import Iterator

import numpy as np

from shelfgraph.llm.batches import run_bounds, run_starts, mix64

_WINDOWS_PER_CHUNK = 65_536


class AnchorFinder:
    """Splits texts into runs of windows that share an anchor. ``choices`` must be a power of two."""

    def __init__(self, length: int, choices: int, seed: int) -> None:
        self._length, self._choices = length, choices
        size = _WINDOWS_PER_CHUNK + length
        base = int(mix64(np.zeros(1), seed)[0]) | 1
        self._powers = np.cumprod(np.full(size, base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size + 1, pow(base, -1, 2**64), np.uint64)
        )[1:]
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_bits = np.uint64(2 ** size.bit_length() - 1)

    def runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the runs in a buffer of concatenated texts, one chunk at a time.

        Each run has a ``text`` index, the ``start`` and ``count`` of its windows, the anchor's offset
        from the start (``lead``) and the anchor's hash (``key``). ``echo`` flags runs that repeat the
        immediately preceding bytes.
        """
        start_limits = np.maximum(offsets[1:] - self._length + 1, offsets[:-1])
        boundaries = np.unique(np.concatenate([offsets, start_limits]))
        for chunk_start in range(0, len(data) - self._length + 1, _WINDOWS_PER_CHUNK):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self._length - 1
            ]
            hashes, minimizers = self._smallest_hashes(chunk)
            is_run_start = run_starts(minimizers)
            first, last = np.searchsorted(
                boundaries, [chunk_start, chunk_start + len(is_run_start)]
            )
            is_run_start[boundaries[first:last] - chunk_start] = True
            starts = np.flatnonzero(is_run_start)
            counts = np.diff(starts, append=len(is_run_start))
            text_indices = (
                np.searchsorted(offsets, chunk_start + starts, side="right") - 1
            )
            in_bounds = chunk_start + starts < start_limits[text_indices]
            starts = starts[in_bounds]
            counts = counts[in_bounds]
            text_indices = text_indices[in_bounds]
            anchors = (minimizers[starts] & self._position_bits).astype(np.int64)
            is_repeat = self._echoes(
                chunk, text_indices, starts, counts, hashes[anchors]
            )
            output_indices = np.flatnonzero(~is_repeat | run_starts(is_repeat))
            yield {
                "text": text_indices[output_indices],
                "start": (chunk_start + starts - offsets[text_indices])[output_indices],
                "count": np.add.reduceat(counts, output_indices).astype(np.int32),
                "lead": (anchors - starts)[output_indices].astype(np.int32),
                "key": hashes[anchors[output_indices]].view(np.int64),
                "echo": is_repeat[output_indices],
            }

    def _smallest_hashes(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's hash and each window's minimum, with its position in the low bits."""
        ngram_size = self._length - self._choices + 1
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        ) * self._inverse_powers[: len(prefix_sums) - ngram_size]
        minimizers = hashes & ~self._position_bits | self._positions[: len(hashes)]
        for level in range(self._choices.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(2**level)], minimizers[2**level :])
        return hashes, minimizers

    def _echoes(self, chunk, text_indices, starts, counts, keys) -> np.ndarray:
        """Flag repeated runs. Periodic text has one run per period, and only the first two need sorting."""
        is_repeat = np.zeros(len(starts), bool)
        bounds = run_bounds(text_indices, counts, keys)
        for group in np.flatnonzero(np.diff(bounds) > 2):
            runs = slice(bounds[group], bounds[group + 1])
            period = counts[runs][0]
            run_offsets = starts[runs] - starts[runs][0]
            run_bytes = period + self._length - 1
            segment = chunk[starts[runs][0] : starts[runs][-1] + run_bytes]
            mismatch_counts = np.concatenate(
                [[0], np.cumsum(segment[period:] != segment[:-period])]
            )
            equals_next = (
                mismatch_counts[run_offsets[:-1] + run_bytes]
                == mismatch_counts[run_offsets[:-1]]
            )
            is_repeat[runs][2:] = equals_next[:-1] & equals_next[1:]
        return is_repeat
