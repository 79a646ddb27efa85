"""Longest previous factors (LPF) in slices of a sparse suffix array.

A suffix's longest match at any earlier position is with the nearest preceding or following suffix in
suffix order that starts earlier: its previous or next smaller value (Crochemore and Ilie, 2008).
Input suffixes start at anchors and are already sorted. The order of suffixes starting before the
anchors is derived by induced sorting: it is unchanged while the preceding bytes match, and at the
first mismatch a stable sort on that byte splits the slice.
"""

import numpy as np

from shelfgraph.llm.batches import run_bounds, run_starts


class ByteStringMatrix:
    """Variable-length byte strings stored as matrix rows, each valid up to its size."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        width = int(sizes.max()) + 1
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        self.bytes = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        self.sizes = sizes

    def common_prefixes(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's common prefix length with its predecessor; the first row gets its own size."""
        strings, lcp = self.bytes[rows], self.sizes[rows]
        mismatches = strings[1:] != strings[:-1]
        mismatches[:, -1] = True
        lcp[1:] = np.minimum(np.minimum(lcp[1:], lcp[:-1]), mismatches.argmax(axis=1))
        return lcp


def previous_smaller(
    position: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's nearest predecessor with a smaller position, and their common prefix length.

    ``lcp`` holds each suffix's longest common prefix length with its immediate predecessor, or -1 at
    the start of a slice. The returned length is -1 if no such predecessor exists.
    """
    source = np.arange(len(position)) - 1
    match_len = lcp.copy()
    active = np.arange(len(position))
    while len(
        active := active[
            (match_len[active] >= 0) & (position[source[active]] >= position[active])
        ]
    ):
        skipped = source[active]
        match_len[active], source[active] = (
            np.minimum(match_len[active], match_len[skipped]),
            source[skipped],
        )
    return source, match_len


def next_smaller(
    position: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`previous_smaller`, but search the following suffixes."""
    source, match_len = previous_smaller(position[::-1], np.append(lcp[1:], -1)[::-1])
    return len(position) - 1 - source[::-1], match_len[::-1]


def find_long_previous_factors(
    group: np.ndarray,
    position: np.ndarray,
    left_context: ByteStringMatrix,
    right_context: ByteStringMatrix,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the suffixes with a previous factor of at least ``length`` bytes and of their sources.

    Anchors must be sorted by ``group`` and then by ``right_context``, the bytes that follow them.
    ``left_context`` holds the preceding bytes in reverse order. Mask entry ``[i, offset]`` refers to the
    suffix starting ``offset`` bytes before anchor ``i``.
    """
    width = left_context.bytes.shape[1]
    duplicate_deltas, source_deltas = (
        np.zeros((len(group), width + 1), np.int32) for _ in range(2)
    )
    anchors = np.arange(len(group))
    while len(anchors):
        bounds = run_bounds(group)
        starts, sizes = bounds[:-1], np.diff(bounds)
        left_lcp = left_context.common_prefixes(anchors)
        left_lcp[starts] = left_context.sizes[anchors[starts]]
        left_lcp = np.repeat(np.minimum.reduceat(left_lcp, starts), sizes)
        lcp = right_context.common_prefixes(anchors)
        lcp[starts] = -1
        for nearest_smaller in (previous_smaller, next_smaller):
            source, match_len = nearest_smaller(position[anchors], lcp)
            long_matches = np.flatnonzero(
                (match_len >= 0) & (left_lcp + match_len >= length)
            )
            for deltas, rows in (
                (duplicate_deltas, long_matches),
                (source_deltas, source[long_matches]),
            ):
                np.add.at(deltas, (anchors[rows], length - match_len[long_matches]), 1)
                np.add.at(deltas, (anchors[rows], left_lcp[long_matches] + 1), -1)

        can_extend = (left_context.sizes[anchors] > left_lcp) & np.repeat(
            sizes > 1, sizes
        )
        subgroup_keys = (
            np.cumsum(run_starts(group)) * 256 + left_context.bytes[anchors, left_lcp]
        )[can_extend]
        order = np.argsort(subgroup_keys, kind="stable")
        anchors, group = anchors[can_extend][order], subgroup_keys[order]
    return tuple(
        deltas.cumsum(axis=1, dtype=np.int32)[:, :width] > 0
        for deltas in (duplicate_deltas, source_deltas)
    )
