"""Fixed-width word encoding, which lets a byte-level search match passages word by word.

Words are separated by any run of ASCII whitespace. Each code is a 32-bit hash, so two different words at
the same position in a passage collide with a probability of about one in four billion.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfgraph.llm.batches import byte_sizes, sizes_to_offsets

CODE_BYTES = 4

_WORD = re.compile(rb"\S+")


def word_codes(texts: pa.Array) -> pa.Array:
    """Return the concatenated word codes of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    is_word = byte_sizes(tokens.flatten()) > 0
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    codes = np.fromiter(map(xxhash.xxh32_intdigest, unique_words), np.uint32)[
        words.indices.to_numpy()[is_word]
    ]
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    ].tolist()
    return pa.array(
        [codes[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def word_spans_to_byte_ranges(
    text: bytes, word_spans: list[dict]
) -> list[tuple[int, int]]:
    """Convert half-open ``[start, end)`` word spans to byte ranges in ``text``."""
    word_ranges = [match.span() for match in _WORD.finditer(text)] if word_spans else []
    return [
        (word_ranges[span["start"]][0], word_ranges[span["end"] - 1][1])
        for span in word_spans
    ]
