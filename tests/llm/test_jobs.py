"""Test the jobs on sample data against reference SQL, brute force, tokenizers and held-out labels."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from shelfgraph.llm import jobs, jobs_sql
from shelfgraph.llm.sentence_pieces import MODEL_NAME
from shelfgraph.llm.vocabulary import read_tokenizer_file
from tests.comparing import assert_same_rows, fetch_rows, collect_rows
from tests.llm.test_packing import (
    best_fit_decreasing,
    expected_pieces,
    validate_and_count_sequences,
)
from tests.llm.test_simhash import expected_groups
from tests.llm.test_suffix_dedup import expected_removals, expected_repeated_words

pytestmark = pytest.mark.together


def _query(data_dir: str, query: str, **extra_tables) -> list[tuple]:
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "pages", "labels")
    }
    return fetch_rows(data_dir, query, **tables, **extra_tables)


@pytest.fixture(scope="module")
def texts(medium_data):
    return _query(medium_data, "SELECT doc_id, text FROM documents")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS),
    ],
    ids=["exact_duplicates", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, medium_data, job, statement):
    assert_same_rows(job(spark, medium_data), _query(medium_data, statement))


def test_quality_rules_match_reference_sql_and_agree_with_labels(spark, medium_data):
    verdicts = jobs.quality_rule_verdicts(spark, medium_data)
    assert_same_rows(
        verdicts.drop("kept", "anomaly"),
        _query(medium_data, jobs_sql.BASE_RULE_STATISTICS),
    )
    agreement_sql = """
        SELECT avg((kept = (quality = 1 AND NOT base_failed))::INT) FROM found JOIN labels USING (doc_id)"""
    assert _query(medium_data, agreement_sql, found=verdicts.toArrow())[0][0] > 0.99


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "least"),
    [
        (jobs.quality_scores, "quality", 3, 1, 0.97),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.92),
    ],
)
def test_classifiers_meet_min_accuracy_on_held_out_documents(
    spark, medium_data, texts, job, label, folds, fold, least
):
    predictions = collect_rows(job(spark, medium_data))
    assert sorted(row[0] for row in predictions) == sorted(
        doc_id for doc_id, _ in texts
    )
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    true_labels = dict(_query(medium_data, f"SELECT doc_id, {label} FROM labels"))
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in true_labels
    ]
    assert sum(is_correct) >= least * len(is_correct) > 0


def test_near_duplicates_match_brute_force(spark, medium_data, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(texts)
    ]
    assert_same_rows(jobs.simhash_near_duplicates(spark, medium_data), expected)


def test_repeated_passages_match_brute_force(spark, medium_data, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            texts, expected_removals(texts, 400, keep_first=False)
        )
    ]
    expected = [
        (*row, repeated_words)
        for row, repeated_words in zip(expected, expected_repeated_words(texts, 51))
    ]
    assert_same_rows(jobs.repeated_passages(spark, medium_data), expected)


def test_line_dedup_removes_duplicates_and_retains_most_lines(
    spark, medium_data, texts
):
    input_lines = {
        line for _, text in texts for line in text.split("\n") if line.strip()
    }
    deduplicated = collect_rows(jobs.repeated_lines(spark, medium_data))
    output_lines = [
        line for *_, text in deduplicated for line in text.split("\n") if line.strip()
    ]
    assert (
        len(deduplicated) == len(texts)
        and set(output_lines) < input_lines
        and len(set(output_lines)) == len(output_lines) > 0.9 * len(input_lines)
    )


def test_sentence_piece_ids_match_model_and_round_trip(spark, medium_data, texts):
    model = SentencePieceProcessor(model_proto=read_tokenizer_file(None, MODEL_NAME))
    encoded = jobs.sentence_piece_ids(spark, medium_data).select(
        "doc_id", "ids", "round_trip"
    )
    assert_same_rows(
        encoded, [(doc_id, model.encode(text), True) for doc_id, text in texts]
    )


def test_packs_all_chunks_within_tolerance_of_best_fit_decreasing(
    spark, medium_data, texts
):
    chunks = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(texts)]
    packed = jobs.packed_documents(spark, medium_data)
    assert_same_rows(packed.drop("sequence_id", "offset"), chunks)
    assert validate_and_count_sequences(packed) <= 1.005 * best_fit_decreasing(
        [chunk[3] for chunk in chunks]
    )
