"""Tokenize documents and split them into chunks that fit in a training sequence."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfgraph.llm.batches import (
    byte_sizes,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from shelfgraph.llm.corpus import prepare_for_python_tasks, text_or_empty
from shelfgraph.llm.vocabulary import (
    TOKEN_IDS_TYPE,
    WordEncodingCache,
    build_id_lists,
    read_tokenizer_file,
)

MAX_SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
TOKENIZER_NAME = "word_bpe_49k.json"

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ID_BYTES = 4
_BYTES_PER_BATCH = 2 * 2**20
_MAX_CACHE_BYTES = 40 * 2**20
_WORDS_PER_CALL = 128
_WHITE_SPACE_PROBE = " One two,\n\nthree\t4  five\r\x0b\x0csix "


def _encode_words(tokenizer: Tokenizer, distinct: pa.Array) -> pa.ListArray:
    words = distinct.to_pylist()
    ids = []
    token_counts = np.zeros(len(distinct), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        token_counts[start : start + len(batch)] = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(batch)
        )
    return build_id_lists(ids, token_counts)


def _text_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token IDs.

    If the tokenizer only splits words on whitespace, use cached per-word encoding, which gives the same
    IDs much faster.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordEncodingCache(partial(_encode_words, tokenizer), _MAX_CACHE_BYTES)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        return cache.ids_of(pc.ascii_split_whitespace(texts))

    def encode_by_text(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ),
            TOKEN_IDS_TYPE,
        )

    probe = pa.array([_WHITE_SPACE_PROBE])
    return (
        encode_by_word
        if encode_by_word(probe).equals(encode_by_text(probe))
        else encode_by_text
    )


def _tokenize_and_chunk_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator:
    # Workers retain broadcast values across a job's tasks, so storing the encoder there reuses its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _text_encoder(shared.value["definition"])
    for batch in batches:
        for row_slice in chunk_by_size(byte_sizes(batch["text"]), _BYTES_PER_BATCH):
            encoded = shared.value["encoder"](batch["text"][row_slice])
            # Arrow's allocator would otherwise retain the freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            token_counts = pc.list_value_length(encoded).to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
            ).astype("<u4")
            num_chunks = token_counts // capacity + 1
            row = np.repeat(np.arange(len(token_counts)), num_chunks)
            chunk_index = concat_ranges(np.zeros_like(num_chunks), num_chunks)
            length = np.minimum(
                token_counts[row] + 1 - chunk_index * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(length * _ID_BYTES)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(row),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * capacity,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(row), buffers
                    ).cast(pa.binary()),
                }
            )


def tokenize_and_chunk(
    docs: DataFrame,
    *,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns one ``doc_id, piece, start, length, ids`` row per chunk. ``ids`` holds little-endian 32-bit
    token IDs, and ``start`` is the chunk's token offset within its document. A null or empty text gives
    one chunk containing only ``end_id``. Duplicate rows each produce their own chunks, null document IDs
    stay null, other columns are dropped, and empty input gives empty output.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_file, TOKENIZER_NAME)
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    texts_df = prepare_for_python_tasks(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return texts_df.mapInArrow(
        partial(
            _tokenize_and_chunk_batches, shared=shared, capacity=capacity, end_id=end_id
        ),
        _PIECES_SCHEMA,
    )
