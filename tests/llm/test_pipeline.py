import zlib

import pytest

import corpus_pipeline
from shelfgraph.plans.scratch import materialize
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, validate_and_count_sequences

pytestmark = pytest.mark.together

_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write_tables(spark, folder: str, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = create_df(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        _DOCUMENTS_SCHEMA,
    )
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return folder


def test_each_stage_removes_only_its_injected_defects(spark, new_folder):
    clean_docs = {doc_id: generate_text(doc_id, 700) for doc_id in range(60)}
    passage = generate_text(999, 120)
    clean_docs[0] += f" [{passage}]"
    junk_docs = {
        doc_id: " | ".join(generate_text(doc_id, 200).split())
        for doc_id in range(100, 110)
    }
    injected_docs = {
        110: "Too short.",
        200: clean_docs[1].replace("K", "k"),
        201: apply_random_edits(clean_docs[2], 1),
        202: f"{generate_text(202, 300)} ({passage}) {generate_text(203, 300)}",
    }
    labels = [
        (doc_id, int(doc_id in clean_docs)) for doc_id in [*clean_docs, *junk_docs][::2]
    ]
    packed_df = corpus_pipeline.run(
        spark,
        _write_tables(
            spark,
            new_folder(),
            list((clean_docs | junk_docs | injected_docs).items()),
            labels,
        ),
    )
    expected_docs = clean_docs | {
        200: injected_docs[200],
        202: injected_docs[202].replace(passage, ""),
    }
    del expected_docs[1]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(list(expected_docs.items()))
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(packed_df) < len(expected)


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        ("quality_rules", 8),
        ("exact_dedup", 13),
        ("simhash_near_dedup", 12),
        ("suffix_array_dedup", 17),
    ],
)
def test_cleaning_stage_preserves_schema_for_edge_case_and_empty_input(
    spark, new_folder, stage, rows_left, is_empty
):
    folder = _write_tables(
        spark, new_folder(), [] if is_empty else edge_case_rows(), [(None, None)]
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    cleaned_df = materialize(
        dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    )
    assert (cleaned_df.dtypes, cleaned_df.count()) == (
        docs_df.dtypes,
        0 if is_empty else rows_left,
    )


def test_empty_corpus_returns_no_sequences(spark, new_folder):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, _write_tables(spark, new_folder(), [], []))
        )
        == []
    )


def test_removes_later_duplicates_over_fifty_words_regardless_of_byte_length(spark):
    over_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in [("é", 51), ("b", 50)]
    )
    rows = [
        (1, f"{over_limit} and {at_limit}"),
        (2, f"before {over_limit} after"),
        (3, f"with {at_limit} too"),
        (4, over_limit),
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, create_df(spark, rows, "doc_id long, text string"), ""
    )
    assert_same_rows(deduped_df, [rows[0], (2, "before  after"), rows[2]])
