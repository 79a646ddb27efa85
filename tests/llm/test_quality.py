import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfgraph.llm.isolation_forest import IsolationForest
from shelfgraph.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    fit_isotonic_knots,
)
from shelfgraph.llm.quality_rules import drop_low_quality, fit_quality_rules
from shelfgraph.llm.text_statistics import with_text_counts
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.together

_LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic low-quality text: menus, symbol runs and numeric tables, all of which pass the base rules.
_JUNK_GENERATORS = (
    lambda words: " | ".join(words) + " |",
    lambda words: "### ".join(words) + "$$$",
    lambda words: " ".join(f"{len(word) * 7919 + i}" for i, word in enumerate(words)),
)
_EDGE_CASE_LABELS = [(None, 1), (4, None), (5, 7), (6, 0), (6, 1), (10**6, 0)]


def _labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(100, 900):
        text = generate_text(doc_id, rng.randint(60, 400))
        is_good = rng.random() > 0.2
        rows.append(
            (doc_id, text if is_good else rng.choice(_JUNK_GENERATORS)(text.split()))
        )
        labels.append((doc_id, int(is_good)))
    return rows, labels


_ROWS, _TRUTH = _labelled_corpus()


def _base_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def _count_holdout_errors(predictions_df) -> int:
    prediction_by_id = dict(collect_rows(predictions_df))
    return sum(prediction_by_id[doc_id] != label for doc_id, label in _TRUTH[1::2])


@pytest.mark.parametrize("labels", [[], [(8, 1)], [(8, 0)], _EDGE_CASE_LABELS])
def test_only_base_rules_apply_without_labels_for_both_classes(spark, labels):
    numbers = " ".join(map(str, range(50)))
    rows = edge_case_rows() + [
        (20, numbers),
        (21, numbers[2:]),
        (22, numbers + " a" * 50),
        (23, numbers + " a" * 51),
    ]
    rows += [(24, "a <b>\n\n \n \na <b>\na <b>\r\nA <b>")]
    counts_df = with_text_counts(with_conflicting_columns(documents(spark, rows)))
    result_df = fit_quality_rules(
        counts_df, create_df(spark, labels, _LABELS_SCHEMA)
    ).judge(counts_df)
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    expected = [
        (doc_id, *(counts := _base_counts(text or "")), not counts[-1])
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select(columns), expected)


def test_isolation_forest_detects_outliers_even_in_zero_variance_features():
    sample = np.random.default_rng(0).normal(size=(1000, 3)) * [1, 1, 0]
    forest = IsolationForest(
        sample, np.array([-9.0, -9, 0]), np.array([9.0, 9, 1]), 100, 128, seed=0
    )
    inlier_score, outlier_score, off_plane_score = forest.anomaly(
        np.array([[0, 0, 0], [8, 0, 0], [0, 0, 1]])
    )
    assert inlier_score < 0.5 < min(outlier_score, off_plane_score)


def test_rules_reject_unlabelled_junk_and_keep_prose(spark):
    docs_df = with_conflicting_columns(documents(spark, _ROWS + edge_case_rows()))
    filtered_df = drop_low_quality(
        docs_df, create_df(spark, _TRUTH[::2] * 2 + _EDGE_CASE_LABELS, _LABELS_SCHEMA)
    )
    assert filtered_df.columns == docs_df.columns
    kept_ids = {doc_id for (doc_id,) in collect_rows(filtered_df.select("doc_id"))}
    assert sum((doc_id in kept_ids) != label for doc_id, label in _TRUTH[1::2]) <= 4


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    features = FourierFeatures(np.full(4, 2.0), 20_000, seed=0)(points)
    kernel = np.exp(-((points - points[:, None]) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_calibration_pools_adjacent_violators():
    knots = fit_isotonic_knots(
        np.array([0.0, 1, 2, 3]), np.array([0.1, 0.8, 0.4, 0.9]), np.array([1, 1, 3, 1])
    )
    assert knots == pytest.approx(np.array([[0, 1.75, 3], [0.1, 0.5, 0.9]]))


def test_classifier_matches_dense_ridge_fit_and_is_accurate_on_holdout(shuffling_spark):
    counts_df = with_text_counts(
        with_conflicting_columns(documents(shuffling_spark, _ROWS + edge_case_rows()))
    )
    model = fit_quality_classifier(
        counts_df,
        create_df(shuffling_spark, _TRUTH[::2] + _EDGE_CASE_LABELS, _LABELS_SCHEMA),
    )
    ratios_by_id = dict(collect_rows(counts_df.select("doc_id", "ratios")))
    features = model.features(
        np.array([ratios_by_id[doc_id] for doc_id, _ in _TRUTH[::2]])
    )
    labels = np.array([label for _, label in _TRUTH[::2]])
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(256), features.T @ (labels - labels.mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scored_df = model.score(counts_df)
    assert scored_df.filter("score between 0 and 1").count() == len(
        _ROWS + edge_case_rows()
    )
    assert _count_holdout_errors(scored_df.selectExpr("doc_id", "score >= 0.5")) <= 4


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(8, 1), (1, 1)], 1.0), ([(2, 0)], 0.0)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, score):
    counts_df = with_text_counts(documents(spark, edge_case_rows()))
    scored_df = fit_quality_classifier(
        counts_df, create_df(spark, labels, _LABELS_SCHEMA)
    ).score(counts_df)
    assert collect_rows(scored_df.select("score")) == [(score,)] * len(edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    labels_df = create_df(spark, _TRUTH, _LABELS_SCHEMA)
    assert collect_rows(drop_low_quality(docs_df, labels_df)) == []
    assert (
        collect_rows(
            fit_quality_classifier(with_text_counts(docs_df), labels_df).score(
                with_text_counts(docs_df)
            )
        )
        == []
    )
