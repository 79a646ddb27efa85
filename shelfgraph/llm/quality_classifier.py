"""Quality classifier using kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) reduce Gaussian kernel regression to a linear problem
of fixed dimension. Each partition computes partial sums of the normal equations, so training uses
every labelled row while shuffling only fixed-size matrices.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.corpus import get_consistent_labels
from shelfgraph.llm.text_statistics import RATIO_COUNT, as_matrix
from shelfgraph.plans.scratch import Workspace, materialize
from shelfgraph.plans.sizing import estimate_task_count

_NUM_FOLDS = 3
_SCORE_STEPS = 500


class FourierFeatures:
    """Random features approximating the kernel ``exp(-|x - y|^2 / 2)`` on inputs divided by ``scales``."""

    def __init__(self, scales: np.ndarray, count: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._frequencies = rng.standard_normal((len(scales), count)) / scales[:, None]
        self._phases = rng.uniform(0, 2 * np.pi, count)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self._phases)) * np.cos(
            points @ self._frequencies + self._phases
        )


def fit_isotonic_knots(
    scores: np.ndarray, rates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run pool adjacent violators (PAVA) over ascending ``scores``; return each pool's mean score and rate."""
    pools: list[np.ndarray] = []
    for pool in np.stack([scores * weights, rates * weights, weights], axis=1):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    sums = np.transpose(pools)
    return sums[:2] / sums[2]


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge ``weights`` over ``features``, with calibration ``knots`` that map scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a good label, to the output of :func:`with_text_counts`.

        The score depends only on the full text, so duplicate rows score the same. Null and empty texts
        are also scored. Empty input produces empty output, and an existing ``score`` is overwritten.
        """
        features = self.features
        weights = self.weights
        knots = self.knots

        @F.arrow_udf("double")
        def predict_probability(ratios: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(features(as_matrix(ratios)) @ weights, *knots).clip(0, 1)
            )

        return doc_stats.withColumn("score", predict_probability("ratios"))


def _partial_normal_equations(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures, width: int
) -> Iterator:
    """Yield this partition's ``Z'[Z y]`` for each fold, flattened to ``cell, value`` rows."""
    sums = np.zeros((_NUM_FOLDS, width, width + 1))
    for batch in batches:
        rows = np.column_stack(
            [features(as_matrix(batch["ratios"])), batch["target"].to_numpy()]
        )
        for fold in range(_NUM_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[fold] += fold_rows[:, :width].T @ fold_rows
    yield pa.record_batch(
        {"cell": np.arange(sums.size, dtype=np.int32), "value": sums.ravel()}
    )


def _normal_equations(
    training: DataFrame, features: FourierFeatures, width: int
) -> np.ndarray:
    sum_partition = partial(_partial_normal_equations, features=features, width=width)
    partial_sums = training.coalesce(estimate_task_count(training)).mapInArrow(
        sum_partition, "cell int, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(_NUM_FOLDS, width, width + 1)


def _calibrate(
    training: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    """Fit isotonic calibration knots to finely binned out-of-fold scores."""

    @F.arrow_udf("double")
    def score_out_of_fold(ratios: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (features(as_matrix(ratios)) * out_of_fold_weights[folds.to_numpy()])
            .sum(axis=1)
            .clip(-2, 2)
        )

    score_bin = (
        F.round(score_out_of_fold("ratios", "fold") * _SCORE_STEPS) / _SCORE_STEPS
    ).alias("step")
    bin_stats = (
        training.select(score_bin, "label")
        .groupBy("step")
        .agg(F.avg("label"), F.count("*"))
    )
    return fit_isotonic_knots(*np.transpose(sorted(bin_stats.collect())))


def fit_quality_classifier(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    width: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier to all rows from :func:`with_text_counts` that have a ``doc_id, quality`` label.

    ``width`` is the number of features, and ``bandwidth`` is the kernel bandwidth in standard deviations
    of each statistic. Null and conflicting labels are ignored, and duplicate rows each count. If only
    one class is present, every score equals that label; with no labels, every score is 0.5.
    """

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :width] + ridge * np.eye(width), equations[:, width]
        )

    with Workspace(doc_stats.sparkSession):
        training = materialize(
            doc_stats.select("doc_id", "ratios").join(
                get_consistent_labels(labels, "quality"), "doc_id"
            )
        )
        stddevs_expr = F.array(
            *(F.stddev_pop(F.col("ratios")[i]) for i in range(RATIO_COUNT))
        )
        positive_rate, stddevs = training.agg(F.avg("label"), stddevs_expr).first()
        features = FourierFeatures(
            bandwidth * np.array([stddev or 1.0 for stddev in stddevs]), width, seed
        )
        if positive_rate is None:
            return QualityClassifier(
                features, np.zeros(width), np.array([[0.0], [0.5]])
            )
        # Hash the statistics so that duplicates share a fold and cannot leak labels into calibration.
        fold = F.pmod(F.xxhash64("ratios"), F.lit(_NUM_FOLDS))
        training = training.withColumns(
            {"fold": fold, "target": F.col("label") - positive_rate}
        )
        fold_sums = _normal_equations(training, features, width)
        knots = _calibrate(
            training,
            features,
            np.array(
                [
                    solve_ridge(fold_sums.sum(axis=0) - held_out)
                    for held_out in fold_sums
                ]
            ),
        )
        return QualityClassifier(features, solve_ridge(fold_sums.sum(axis=0)), knots)
