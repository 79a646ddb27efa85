import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfgraph.llm.lattice import WORD_BOUNDARY_MARKER, PieceLattice
from shelfgraph.llm.sentence_pieces import MODEL_NAME, decode_ids, encode_texts
from shelfgraph.llm.vocabulary import read_tokenizer_file
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Appending these protobuf bytes to a serialized model overrides its type with "unigram".
_UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(None, MODEL_NAME))


@pytest.fixture(scope="module")
def lattice(model):
    return PieceLattice(model)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aeinrst .\r\né字😀") | st.text(), max_size=8))
def test_lattice_segmentation_matches_sentencepiece(model, lattice, texts):
    texts = sorted(texts, key=model.normalize)
    assert list(lattice.segment([model.normalize(text) for text in texts])) == list(
        map(model.encode, texts)
    )


def test_unigram_segmentation_selects_highest_scoring_path():
    unigram = SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, MODEL_NAME) + _UNIGRAM_MODEL_TYPE_PROTO
    )
    words = sorted(set(generate_text(1, 2000).split()))
    for word, ids in zip(
        words,
        PieceLattice(unigram).segment([WORD_BOUNDARY_MARKER + word for word in words]),
    ):
        assert unigram.decode(ids) == word
        assert sum(map(unigram.get_score, ids)) >= sum(
            map(unigram.get_score, unigram.encode(word))
        )


def test_each_trie_node_is_scored_once(model):
    lattice = PieceLattice(model)
    words = sorted(
        {WORD_BOUNDARY_MARKER + word for word in generate_text(2, 3000).split()}
    )
    list(lattice.segment(words))
    assert lattice.nodes_scored == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@pytest.mark.together
def test_edge_case_encoding_matches_sentencepiece_and_round_trips(spark, model):
    rows = edge_case_rows() + [
        (20, "  two  spaces \n\n and\r\n" + " " * 40),
        (21, "<s> \ufffd</s>"),
    ]
    decoded_df = decode_ids(
        encode_texts(with_conflicting_columns(documents(spark, rows)))
    )
    expected = [
        (
            doc_id,
            model.encode(text or ""),
            (text or "").replace(WORD_BOUNDARY_MARKER, " "),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(decoded_df.select("doc_id", "ids", "decoded"), expected)


@pytest.mark.together
def test_decodes_null_special_and_invalid_ids(spark, model):
    word_ids = model.encode("word")
    unk_text = model.decode([model.unk_id()])
    id_lists = [
        None,
        [],
        [model.bos_id(), *word_ids, model.eos_id()],
        [*word_ids, None, -1, 10**6],
        [model.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_ids(
        create_df(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    )
    assert_same_rows(
        decoded_df.drop("ids"),
        list(enumerate(["", "", "word", "word" + 3 * unk_text, "\ufffd"])),
    )


@pytest.mark.together
def test_empty_input_returns_no_rows(spark):
    assert collect_rows(decode_ids(encode_texts(documents(spark, [])))) == []
