import bisect
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfgraph.llm.packing import assemble_sequences, pack_pieces
from shelfgraph.llm.token_pieces import tokenize_and_chunk
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import documents, edge_case_rows, with_conflicting_columns

pytestmark = pytest.mark.together

_LENGTHS_SCHEMA = "doc_id long, piece int, length long"


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows: list[tuple], capacity: int = 2048, name: str = "word_bpe_49k.json"
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(_tokenizer_file(name))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def validate_and_count_sequences(packed_df, capacity: int = 2048) -> int:
    """Assert that each sequence is filled from offset 0 with no gaps or overlaps, and return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


def best_fit_decreasing(lengths: list[int], capacity: int = 2048) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rows = edge_case_rows() + [
        (20, "a " * 2047),
        (21, "a " * 2048),
        (22, "it's e\u0301 \u0301x ΟΔΟΣ a\u00a0b 12<|endoftext|>"),
    ]
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file=_tokenizer_file(name),
    )
    assert_same_rows(pieces_df, expected_pieces(rows, name=name))


@pytest.mark.parametrize(
    "shape", ["long_tailed", "uniform", "all_equal", "all_tiny", "all_full"]
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, shape):
    rng = random.Random(0)
    sample_length = {
        "long_tailed": lambda: int(rng.lognormvariate(6.3, 1)) % 2048 + 1,
        "uniform": lambda: rng.randint(1, 2048),
        "all_equal": lambda: 700,
        "all_tiny": lambda: 1,
        "all_full": lambda: 2048,
    }[shape]
    rows = [(doc_id, 0, sample_length()) for doc_id in range(3000)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    packed_df = pack_pieces(create_df(session, rows, _LENGTHS_SCHEMA))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), rows)
    assert validate_and_count_sequences(packed_df) <= 1.005 * best_fit_decreasing(
        [row[2] for row in rows]
    )


def test_packing_uses_best_fit_and_resolves_conflicts_by_rank(spark):
    rows = [(1, 0, 8), (2, 0, 7), (3, 0, 6), (4, 0, 3), (5, 0, 3), (6, 0, 2), (7, 0, 1)]
    packed_df = pack_pieces(create_df(spark, rows, _LENGTHS_SCHEMA), capacity=10)
    expected = [
        (1, 0, 0),
        (6, 0, 8),
        (2, 1, 0),
        (4, 1, 7),
        (3, 2, 0),
        (5, 2, 6),
        (7, 2, 9),
    ]
    assert_same_rows(packed_df.select("doc_id", "sequence_id", "offset"), expected)


def test_assembled_sequences_round_trip_edge_case_pieces(shuffling_spark):
    pieces_df = tokenize_and_chunk(
        documents(shuffling_spark, edge_case_rows())
    ).selectExpr("*", "1 as id", "2 as size", "3 as offset")
    sequences = collect_rows(assemble_sequences(pack_pieces(pieces_df)))
    unpacked_pieces = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in sequences
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 2048])
    ]
    assert_same_rows(
        unpacked_pieces,
        [(piece[0], piece[4]) for piece in expected_pieces(edge_case_rows())],
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="between 1 and 2048"):
        pack_pieces(create_df(spark, [(1, 0, length)], _LENGTHS_SCHEMA))


def test_empty_input_returns_no_sequences(spark):
    assert collect_rows(pack_pieces(tokenize_and_chunk(documents(spark, [])))) == []
