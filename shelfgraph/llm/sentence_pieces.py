"""SentencePiece encoding and decoding, without a shuffle.

The ``sentencepiece`` package loads the model and normalises the text. Each task then segments its
distinct words using shared-prefix Viterbi (:mod:`shelfgraph.llm.lattice`).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfgraph.llm.batches import byte_sizes, sizes_to_offsets, chunk_by_size
from shelfgraph.llm.corpus import (
    TEXT_BYTES_AT_ONCE,
    prepare_for_python_tasks,
    text_or_empty,
)
from shelfgraph.llm.lattice import WORD_BOUNDARY_MARKER, PieceLattice
from shelfgraph.llm.vocabulary import (
    WordEncodingCache,
    build_id_lists,
    read_tokenizer_file,
)

MODEL_NAME = "piece_bpe_32k.model"

_IDS_PER_BATCH = 2**20
_MAX_CACHE_BYTES = 96 * 2**20


def _text_encoder(model: SentencePieceProcessor) -> Callable[[pa.Array], pa.ListArray]:
    lattice = PieceLattice(model)
    line_break = " \n " if lattice.stands_alone("\n") else "\n"

    def encode_words(distinct_words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(distinct_words)
        ids = []
        sizes = []
        for word_ids in lattice.segment(distinct_words.take(order).to_pylist()):
            ids += word_ids
            sizes.append(len(word_ids))
        return build_id_lists(ids, sizes).take(np.argsort(order))

    def pretokenize(text: str) -> str:
        """Normalise text and delimit words with spaces, which is safe once original spaces become markers."""
        delimited = (
            model.normalize(text)
            .replace(WORD_BOUNDARY_MARKER, f" {WORD_BOUNDARY_MARKER}")
            .replace(f"{WORD_BOUNDARY_MARKER} ", WORD_BOUNDARY_MARKER)
        )
        return delimited.replace("\n", line_break)

    def encode(texts: pa.Array) -> pa.ListArray:
        return cache.ids_of(
            pc.split_pattern(
                pa.array(map(pretokenize, texts.to_pylist()), pa.string()), " "
            )
        )

    cache = WordEncodingCache(encode_words, _MAX_CACHE_BYTES)
    return encode


def encode_texts(docs: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of the full text, to ``docs``; null or empty text gives an empty list.

    Rows are encoded independently, so document ids, duplicates and other columns do not affect the
    result. Empty input produces empty output, and an existing ``ids`` column is overwritten.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"model": read_tokenizer_file(model_file, MODEL_NAME)}
    )

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse the broadcast value across a job's tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _text_encoder(
                SentencePieceProcessor(model_proto=broadcast.value["model"])
            )
        chunks = chunk_by_size(byte_sizes(texts), TEXT_BYTES_AT_ONCE)
        return pa.concat_arrays(
            [broadcast.value["encoder"](texts[chunk]) for chunk in chunks]
        )

    return prepare_for_python_tasks(docs).withColumn(
        "ids", encode_batch(text_or_empty())
    )


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes([int(model.id_to_piece(piece_id).strip("<>"), 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ").encode()


def decode_ids(encoded: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """Decode the token ``ids`` in ``encoded`` and add the text as a ``decoded`` column.

    A null or empty list decodes to an empty string. Control tokens produce no output, null and
    out-of-vocabulary ids map to the unknown token, and invalid UTF-8 bytes become U+FFFD. The result is
    the normalised text, with the word boundary marker U+2581 replaced by a space.
    """
    model = SentencePieceProcessor(
        model_proto=read_tokenizer_file(model_file, MODEL_NAME)
    )
    piece_bytes = pa.array(
        [_piece_to_bytes(model, piece_id) for piece_id in range(model.get_piece_size())]
    )
    unknown_id = model.unk_id()
    dummy_prefix = b" " * model.normalize("a").startswith(WORD_BOUNDARY_MARKER)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for chunk in chunk_by_size(sizes, _IDS_PER_BATCH):
            ids = id_lists[chunk].flatten().fill_null(unknown_id).to_numpy()
            pieces = piece_bytes.take(
                np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unknown_id)
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(sizes_to_offsets(sizes[chunk]), pieces), b""
            )
            decoded = (
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in joined.to_pylist()
            )
            texts.append(pa.array(decoded, pa.string()))
        return pa.concat_arrays(texts)

    return encoded.withColumn("decoded", decode_batch("ids"))
