"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfgraph.llm.batches import (
    byte_sizes,
    flat_bytes,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    run_bounds,
    run_starts,
    mix64,
    rebatch_by_key,
)
from shelfgraph.llm.union_find import union_pairs

# Sized to fit in the CPU cache, since every hash function scans the whole batch.
_BYTES_PER_BATCH = 96 * 1024
_LINES_PER_BATCH = 1_024
_SHINGLES_PER_PRODUCT = 8_192


def _code_points(lines: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    text = str(flat_bytes(lines)[0].data, "utf-8") + "\0" * padding
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(lines).to_numpy()
    )


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard threshold for near-duplicate lines, and the MinHash banding that finds candidate pairs.

    With the defaults, a pair at the threshold shares a band with probability 99.2%, and a pair with
    similarity 0.85 with probability 99.95%.
    """

    similarity: float = 0.8
    shingle_chars: int = 5
    bands: int = 16
    band_rows: int = 6

    def band_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each ``node, line`` row to one ``bucket, node`` row per band. Lines need at least one shingle."""
        weights = mix64(np.arange(self.bands * self.band_rows)) | 1
        multipliers = (weights >> 32).astype(np.uint32) | 1
        for batch in batches:
            signatures = np.empty((len(weights), len(batch)), np.uint32)
            for chunk in chunk_by_size(byte_sizes(batch["line"]), _BYTES_PER_BATCH):
                hashes, starts = self._shingle_hashes(batch["line"][chunk])
                permuted = np.empty_like(hashes)
                for multiplier, min_hashes in zip(multipliers, signatures[:, chunk]):
                    np.minimum.reduceat(
                        np.multiply(hashes, multiplier, out=permuted),
                        starts,
                        out=min_hashes,
                    )
            keys = (
                (signatures * weights[:, None])
                .reshape(self.bands, self.band_rows, -1)
                .sum(axis=1)
            )
            nodes = np.repeat(batch["node"].to_numpy(), self.bands)
            yield pa.record_batch(
                {"bucket": keys.T.ravel().view(np.int64), "node": nodes}
            )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of each tile's similar lines from ``tile, node, line`` rows sorted by tile."""
        for batch in rebatch_by_key(batches, "tile", _LINES_PER_BATCH):
            bounds = run_bounds(batch["tile"].to_numpy())
            roots = np.arange(len(batch))
            for tiles in chunk_by_size(
                np.add.reduceat(byte_sizes(batch["line"]), bounds[:-1]),
                _BYTES_PER_BATCH,
            ):
                start = bounds[tiles.start]
                end = bounds[tiles.stop]
                local_bounds = bounds[tiles.start : tiles.stop + 1] - start
                left, right = self._alike_pairs(batch["line"][start:end], local_bounds)
                roots[start:end] = start + union_pairs(
                    np.arange(end - start), left, right
                )
            edges = pa.record_batch(
                {"node": batch["node"], "other": batch["node"].take(roots)}
            )
            yield edges.filter(roots != np.arange(len(batch)))

    def _shingle_hashes(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit shingle hash per character position and the start offset of each line."""
        code_points, offsets = _code_points(lines, self.shingle_chars)
        hashes = np.zeros(offsets[-1], np.uint32)
        for shift in range(self.shingle_chars):
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        # Replace shingles that run past the end of a line with that line's first shingle.
        hashes[offsets[1:, None] - np.arange(1, self.shingle_chars)] = hashes[
            offsets[:-1, None]
        ]
        return hashes, offsets[:-1]

    def _shingle_numbers(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free integer ID for each shingle and the shingle count of each line."""
        code_points, offsets = _code_points(lines, self.shingle_chars)
        char_id_lookup = np.cumsum(np.bincount(code_points) > 0) - 1
        char_ids = char_id_lookup[code_points]
        alphabet_size = int(char_id_lookup[-1]) + 1
        ids, id_bound = np.zeros(offsets[-1], np.int64), 1
        for shift in range(self.shingle_chars):
            if id_bound * alphabet_size >= 2**63:
                ids, id_bound = np.unique(ids, return_inverse=True)[1], len(ids)
            ids = ids * alphabet_size + char_ids[shift : shift + len(ids)]
            id_bound = id_bound * alphabet_size
        counts = np.diff(offsets) - self.shingle_chars + 1
        return ids[concat_ranges(offsets[:-1], counts)], counts

    def _alike_pairs(self, lines: pa.Array, tile_bounds: np.ndarray) -> np.ndarray:
        """Return the index pairs of similar lines within each tile.

        A single sort orders the shingles of all tiles, which is enough to resolve two-line tiles.
        """
        shingle_ids, counts = self._shingle_numbers(lines)
        tile_sizes = np.diff(tile_bounds)
        index_bits = len(lines).bit_length()
        if int(shingle_ids.max()).bit_length() + 2 * index_bits > 63:
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
        tile_prefixes = np.arange(len(tile_bounds)) << 63 - index_bits
        line_keys = np.repeat(tile_prefixes[:-1], tile_sizes) | np.arange(len(lines))
        packed_keys = np.sort(np.repeat(line_keys, counts) | shingle_ids << index_bits)
        packed_keys = packed_keys[run_starts(packed_keys)]
        bounds = packed_keys.searchsorted(tile_prefixes)
        is_new_shingle = run_starts(packed_keys >> index_bits)

        union_sizes = np.add.reduceat(is_new_shingle, bounds[:-1])
        is_similar = (tile_sizes == 2) & (
            (np.diff(bounds) - union_sizes) / union_sizes >= self.similarity
        )
        pairs = [tile_bounds[:-1][is_similar] + np.array([[0], [1]])]
        for tile in np.flatnonzero(tile_sizes > 2):
            tile_slice = slice(bounds[tile], bounds[tile + 1])
            start = tile_bounds[tile]
            rows = (packed_keys[tile_slice] & 2**index_bits - 1) - start
            columns = is_new_shingle[tile_slice].cumsum() - 1
            pairs.append(start + self._alike_rows(rows, columns, tile_sizes[tile]))
        return np.concatenate(pairs, axis=1)

    def _alike_rows(
        self, rows: np.ndarray, columns: np.ndarray, num_lines: int
    ) -> np.ndarray:
        """Return the index pairs of similar lines from a sparse line-by-shingle incidence matrix.

        Line ``rows[i]`` contains shingle ``columns[i]``. ``columns`` must be sorted in ascending order.
        """
        intersections = np.zeros((num_lines, num_lines))
        for start_column in range(0, columns[-1] + 1, _SHINGLES_PER_PRODUCT):
            chunk = slice(
                *columns.searchsorted(
                    [start_column, start_column + _SHINGLES_PER_PRODUCT]
                )
            )
            incidence = np.zeros(
                (num_lines, columns[chunk][-1] + 1 - start_column), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start_column] = 1
            intersections += incidence @ incidence.T
        sizes = intersections.diagonal()
        return np.array(
            (
                intersections / (sizes + sizes[:, None] - intersections)
                >= self.similarity
            ).nonzero()
        )
