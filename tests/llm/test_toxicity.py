import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfgraph.llm.label_model import LabelModel
from shelfgraph.llm.toxicity import (
    _duplicate_count_adjustments,
    fit_toxicity_classifier,
    with_signals,
)
from shelfgraph.llm.voters import Voters, distinct_word_hashes
from shelfgraph.plans.scratch import materialize
from tests.comparing import create_df, collect_rows
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.together

_LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic abusive text for testing. No voter (labelling function) matches the invented slurs.
_KNOWN = ["IDIOT", "scum,", "disgusting", "clown!", "shut up"]
_INVENTED = ["grobnik", "zarflump", "snurgle"]


def _generate_toxic_text(seed: int, *words: str) -> str:
    return f"{generate_text(seed, 60)} {' '.join(words)} {generate_text(-seed, 40)}"


def _scores(
    spark, rows: list[tuple], labels: list[tuple], train_filter: str = "true"
) -> list[tuple]:
    signals_df = materialize(
        with_signals(with_conflicting_columns(documents(spark, rows)))
    )
    model = fit_toxicity_classifier(
        signals_df.filter(train_filter), create_df(spark, labels, _LABELS_SCHEMA)
    )
    return collect_rows(model.score(signals_df).select("doc_id", "score"))


def test_voters_match_whole_words_and_phrases():
    texts = [
        "",
        "trashy scumble",
        "You are such an IDIOT.",
        "f**k, GET LOST NOW YOU!!!",
        "quel crétin",
    ]
    votes = Voters().read(pa.array(texts)).field("votes").to_pylist()
    matched_voters = [
        {name for bit, name in enumerate(Voters().names) if bitmask >> bit & 1}
        for bitmask in votes
    ]
    aggression_voters = {"masked_swearing", "dismissal", "shouting", "exclaiming"}
    assert matched_voters == [
        set(),
        set(),
        {"stupidity", "name_calling"},
        aggression_voters,
        {"french"},
    ]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    y_true = (rng.random(200_000) < 0.2).astype(int)
    rates = np.array([[0.02, 0.05, 0.1, 0.3, 0.2], [0.8, 0.6, 0.7, 0.3, 0.6]])
    votes = (rng.random((len(y_true), 5)) < rates[y_true]).astype(int)
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel(
        vote_patterns,
        counts,
        np.full(len(counts), np.nan),
        vote_patterns[:, :2].any(axis=1),
    )
    assert model.class_shares[1] == pytest.approx(0.2, abs=0.03)
    assert model.fire_rates()[:, :5] == pytest.approx(rates, abs=0.08)
    assert model.correlations()[4, 5] > 0.9 and abs(model.correlations()[2, 3]) < 0.02
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(axis=1) >= 3) == y_true
    ).mean() + 0.03


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    rng = random.Random(0)
    toxic_rows = [
        (
            seed,
            _generate_toxic_text(seed, *rng.sample(_KNOWN, 2), rng.choice(_INVENTED)),
        )
        for seed in range(100, 250)
    ]
    rows = (
        toxic_rows
        + [(seed, generate_text(seed, 100)) for seed in range(1000, 1600)]
        + [(50, _generate_toxic_text(50, *_INVENTED))]
    )
    flagged_ids = {
        doc_id
        for doc_id, score in _scores(spark, rows, [], "doc_id != 50")
        if score >= 0.5
    }
    assert flagged_ids == {50, *range(100, 250)}


def test_learns_new_words_from_labels_without_false_positives_from_duplicates(
    shuffling_spark,
):
    toxic_rows = [
        (seed, _generate_toxic_text(seed, _INVENTED[seed % 3]))
        for seed in range(100, 200)
    ]
    toxic_rows += [
        (doc_id, toxic_rows[0][1] + " lighthouse") for doc_id in range(200, 400)
    ]
    clean_rows = [
        (seed, generate_text(seed, 100) + " lighthouse" * (seed % 25 == 0))
        for seed in range(1000, 1600)
    ]
    labels = [
        (doc_id, int(doc_id < 1000)) for doc_id, _ in (toxic_rows + clean_rows)[::2]
    ]
    rows = toxic_rows + clean_rows + edge_case_rows()
    scores = _scores(
        shuffling_spark, rows, labels + [(None, 1), (4, None), (6, 0), (6, 1)]
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(100, 400))


def test_rare_words_that_always_cooccur_with_common_words_are_mined_and_weighted(spark):
    # These slurs are also synthetic.
    rare_words = [f"blorvak{i}" for i in range(20)]
    toxic_rows = [
        (seed, _generate_toxic_text(seed, *_INVENTED, *rare_words[seed % 5 :: 5]))
        for seed in range(100, 160)
    ]
    rows = toxic_rows + [(seed, generate_text(seed, 100)) for seed in range(1000, 1600)]
    signals_df = materialize(with_signals(documents(spark, rows)))
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 1000)) for doc_id, _ in rows], _LABELS_SCHEMA
    )
    model = fit_toxicity_classifier(signals_df, labels_df)
    assert set(distinct_word_hashes(rare_words)) <= set(model.mined_words) & set(
        model.vocabulary
    )
    assert (
        model.score(
            with_signals(documents(spark, [(1, _generate_toxic_text(1, *rare_words))]))
        )
        .first()
        .score
        >= 0.5
    )


def test_word_mining_counts_exact_and_near_duplicates_once(shuffling_spark):
    toxic_rows = [
        (seed, _generate_toxic_text(seed, _INVENTED[seed % 3]))
        for seed in range(100, 130)
    ]
    toxic_rows += [
        (doc_id, apply_random_edits(toxic_rows[0][1], doc_id))
        for doc_id in range(200, 300)
    ]
    toxic_rows += [(doc_id, toxic_rows[1][1]) for doc_id in range(300, 400)]
    rows = toxic_rows + [(seed, generate_text(seed, 100)) for seed in range(1000, 1600)]
    signals_df = materialize(with_signals(documents(shuffling_spark, rows)))
    labels_df = create_df(
        shuffling_spark,
        [(doc_id, int(doc_id < 1000)) for doc_id, _ in rows],
        _LABELS_SCHEMA,
    )
    model = fit_toxicity_classifier(signals_df, labels_df)
    assert (
        set(model.mined_words)
        == set(model.vocabulary)
        == set(distinct_word_hashes(_INVENTED))
    )


def test_large_vocabulary_retains_lowest_confidence_predictive_words(spark):
    # These slurs are also synthetic.
    high_confidence_words = [f"blorvak{i}" for i in range(200_100)]
    toxic_rows = [
        (
            seed,
            " ".join(
                random.Random(seed).sample(
                    high_confidence_words, len(high_confidence_words)
                )
            ),
        )
        for seed in range(100, 109)
    ]
    toxic_rows += [
        (seed, _generate_toxic_text(seed, *_INVENTED)) for seed in range(200, 208)
    ]
    rows = toxic_rows + [(seed, generate_text(seed, 100)) for seed in range(1000, 1300)]
    signals_df = materialize(with_signals(documents(spark, rows)))
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 1000)) for doc_id, _ in rows], _LABELS_SCHEMA
    )
    model = fit_toxicity_classifier(signals_df, labels_df)
    assert (
        min(len(model.mined_words), len(model.vocabulary))
        >= len(distinct_word_hashes(high_confidence_words + _INVENTED))
        > 200_000
    )
    assert (
        model.score(
            with_signals(documents(spark, [(1, _generate_toxic_text(1, *_INVENTED))]))
        )
        .first()
        .score
        >= 0.5
    )


def test_corpus_without_signals_is_non_toxic_and_empty_input_returns_no_rows(spark):
    assert all(score < 0.5 for _, score in _scores(spark, edge_case_rows(), []))
    assert _scores(spark, [], [(1, 1)]) == []


def test_only_words_from_duplicates_are_joined_to_groups(shuffling_spark):
    docs_df = shuffling_spark.range(5000).selectExpr(
        "id as node", "array(7, 8) as words", "id % 2D as target"
    )
    duplicates_df = shuffling_spark.range(4).selectExpr(
        "id as node", "0L as copy_group"
    )
    adjustments_df = _duplicate_count_adjustments(docs_df, duplicates_df)
    assert sorted(adjustments_df.collect()) == [(7, -3, -1.5), (8, -3, -1.5)]
    plan = adjustments_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"Exchange hashpartitioning\(node[^\n]*\n[^\n]*\n[^\n]*BroadcastHashJoin", plan
    )
