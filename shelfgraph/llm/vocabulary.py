"""Tokenizer file loading and a cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfgraph.llm.batches import sizes_to_offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``$TOKENIZER_DIR`` if no path is given."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def build_id_lists(ids: list[int], sizes: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), pa.array(ids, pa.int32()), TOKEN_IDS_TYPE
    )


class WordEncodingCache:
    """Caches the token IDs that ``encode`` returns for distinct words, until it reaches ``max_bytes``."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int
    ) -> None:
        self._encode, self._most_bytes = encode, max_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], TOKEN_IDS_TYPE)}
        )

    def ids_of(self, words: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token IDs for each list of words."""
        dict_encoded = words.flatten().cast(pa.string()).dictionary_encode()
        positions = pc.index_in(self._known["word"], dict_encoded.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.setdiff1d(
            np.arange(len(dict_encoded.dictionary)), hits, assume_unique=True
        )
        new_words = dict_encoded.dictionary.take(misses)
        new_entries = pa.table({"word": new_words, "ids": self._encode(new_words)})
        lookup = pa.concat_tables(
            [self._known.filter(positions.is_valid()), new_entries]
        )["ids"].combine_chunks()
        if self._known.nbytes < self._most_bytes:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup_rows = np.argsort(np.concatenate([hits, misses])).astype(np.int32)
        token_ids = lookup.take(lookup_rows[dict_encoded.indices.to_numpy()])
        word_offsets = sizes_to_offsets(pc.list_value_length(words).to_numpy())
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values, TOKEN_IDS_TYPE
        )
