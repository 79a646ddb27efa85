"""Quality filtering using two fixed thresholds followed by an isolation forest on text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.corpus import get_consistent_labels, text_or_empty
from shelfgraph.llm.isolation_forest import IsolationForest
from shelfgraph.llm.text_statistics import (
    RATIO_COUNT,
    as_matrix,
    count_text,
    with_text_counts,
)
from shelfgraph.plans.scratch import Workspace, materialize
from shelfgraph.reporting import log_metrics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_THRESHOLD_STEPS = 1_000


def _fails_base_rules(counts):
    """Flag short or repetitive text. Return a bool for one text's counts, or a Column for a DataFrame."""
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def score_anomalies(ratios: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(as_matrix(ratios)))

    return score_anomalies("ratios")


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly threshold above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def judge(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``anomaly`` to the output of :func:`with_text_counts`.

        Null and empty texts fail the base rules. Identical texts always get the same result, and a
        score equal to the threshold passes. Empty input produces empty output, and existing output
        columns are overwritten.
        """
        failed = _fails_base_rules(doc_stats)
        anomaly = _anomaly_score(self.forest)
        result_cols = {
            "base_failed": failed,
            "kept": ~failed & (anomaly <= self.threshold),
            "anomaly": anomaly,
        }
        return doc_stats.withColumns(result_cols)

    def keeps(self, text: Column) -> Column:
        """Compute the ``kept`` flag of :meth:`judge` directly from non-null text, in one Python worker."""
        forest, threshold = self.forest, self.threshold

        @F.arrow_udf("boolean")
        def passes_rules(texts: pa.Array) -> pa.Array:
            text_counts = list(map(count_text, texts.to_pylist()))
            is_inlier = (
                forest.anomaly(np.array([counts.ratios for counts in text_counts]))
                <= threshold
            )
            return pa.array(
                is_inlier & ~np.fromiter(map(_fails_base_rules, text_counts), bool)
            )

        return passes_rules(text.cast("binary"))


def _calibrate_threshold(forest: IsolationForest, labelled: DataFrame) -> float:
    """Return the median of the thresholds with the fewest errors, or 1 if rejecting rows does not help."""
    score_bin = F.ceil(_anomaly_score(forest) * _THRESHOLD_STEPS).alias("step")
    accepted_counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for label, bin_index, count in (
        labelled.select("label", score_bin).groupBy("label", "step").count().collect()
    ):
        accepted_counts[label, bin_index:] += count
    errors = accepted_counts[0] + accepted_counts[1, -1] - accepted_counts[1]
    best_bins = np.flatnonzero(errors == errors.min())
    threshold_bin = (
        _THRESHOLD_STEPS
        if best_bins[-1] == _THRESHOLD_STEPS or not accepted_counts[1, -1]
        else int(best_bins[len(best_bins) // 2])
    )
    log_metrics(
        "quality rules",
        labelled=int(accepted_counts[:, -1].sum()),
        misjudged=int(errors[threshold_bin]),
    )
    return threshold_bin / _THRESHOLD_STEPS


def fit_quality_rules(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityRules:
    """Fit quality rules to the output of :func:`with_text_counts` using ``doc_id, quality`` labels.

    Only rows that pass the base rules are used, and all of them determine the feature ranges for random
    splits. The trees are trained on at most ``trees * rows_per_tree`` rows labelled good, so that common
    low-quality text is not learned as normal. All labelled rows are used to calibrate the threshold.
    Null and conflicting labels are ignored; unless both classes are present, the forest rejects nothing.
    """
    with Workspace(doc_stats.sparkSession):
        base_results = materialize(
            doc_stats.select(
                "doc_id", "ratios", _fails_base_rules(doc_stats).alias("failed")
            )
        )
        passing = base_results.filter("not failed")
        labelled = materialize(
            passing.join(get_consistent_labels(labels, "quality"), "doc_id")
        )
        bound_exprs = (
            F.coalesce(agg_func(F.col("ratios")[i]), F.lit(0.0))
            for agg_func in (F.min, F.max)
            for i in range(RATIO_COUNT)
        )
        low, high = np.reshape(
            passing.agg(F.array(*bound_exprs)).first()[0], (2, RATIO_COUNT)
        )
        shuffled_positives = labelled.filter("label = 1").orderBy(
            F.xxhash64("doc_id", F.lit(seed)), "ratios"
        )
        sample = (
            shuffled_positives.limit(trees * rows_per_tree)
            .toArrow()["ratios"]
            .combine_chunks()
        )
        forest = IsolationForest(
            as_matrix(sample), low, high, trees, rows_per_tree, seed
        )
        return QualityRules(forest, _calibrate_threshold(forest, labelled))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit quality rules to ``docs`` and return the rows that pass. Text is read twice and never shuffled."""
    rules = fit_quality_rules(with_text_counts(docs.select("doc_id", "text")), labels)
    return docs.filter(rules.keeps(text_or_empty()))
