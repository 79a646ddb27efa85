"""Toxicity scoring with weak supervision.

1. A single pass over the texts extracts each document's word hashes and its lexicon and pattern votes.
2. Labels, if available, are used to mine additional lexicons of toxic words. Each group of exact or
   near duplicates (:mod:`shelfgraph.llm.copies`) counts once during word selection.
3. A generative label model (:mod:`shelfgraph.llm.label_model`) weights the voters and converts each
   document's vote mask into a probabilistic label.
4. A logistic regression over words and votes is trained on the probabilistic labels of all documents,
   so it also learns words that no voter covers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph.llm.batches import sizes_to_offsets
from shelfgraph.llm.copies import find_duplicate_groups
from shelfgraph.llm.corpus import (
    hint_hash_join,
    prepare_for_python_tasks,
    get_consistent_labels,
    semi_join_by_row_number,
    text_or_empty,
    text_workspace,
    expand_struct,
)
from shelfgraph.llm.label_model import LabelModel
from shelfgraph.llm.voters import Voters, find_vocabulary_matches
from shelfgraph.plans.scratch import Workspace, materialize
from shelfgraph.plans.sizing import estimate_task_count
from shelfgraph.reporting import log_metrics

_MINED_VOTERS = 4

# Bounds the number of distinct vote masks, whose counts are collected to the driver.
_MAX_VOTERS = 20

# The z-score of the Wilson interval whose lower bound is used to rank words.
_CONFIDENCE = 2.0

# Size of the bitmap that filters out most unique documents before the join with the duplicate groups.
_DUPLICATE_FILTER_BITS = 16_000_000


def with_signals(docs: DataFrame, voters: Voters = Voters()) -> DataFrame:
    """Add the model inputs ``words``, ``votes`` and ``sketch``, treating null text as empty."""

    @F.arrow_udf("words array<int>, votes long, sketch array<long>")
    def extract_signals(texts: pa.Array) -> pa.Array:
        return voters.read(texts)

    return expand_struct(
        prepare_for_python_tasks(docs), extract_signals(text_or_empty())
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count documents and sum targets per word and duplicate group within each batch."""
    for words, target, duplicate_group in (batch.columns for batch in batches):
        groups = pc.dictionary_encode(duplicate_group, "encode")
        sizes = pc.list_value_length(words)
        keys = np.repeat(groups.indices.to_numpy().astype(np.int64) << 32, sizes)
        keys |= words.flatten().to_numpy().view(np.uint32)
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        toxic = np.bincount(inverse, np.repeat(target, sizes), len(unique_keys)).astype(
            float
        )
        word = unique_keys.astype(np.int32)
        group = groups.dictionary.take(unique_keys >> 32)
        yield pa.record_batch(
            {"word": word, "copy_group": group, "docs": counts, "toxic": toxic}
        )


def _aggregate_word_counts(docs: DataFrame) -> DataFrame:
    schema = "word int, copy_group long, docs long, toxic double"
    return docs.select("words", "target", "copy_group").mapInArrow(_count_words, schema)


def _duplicate_count_adjustments(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return per-word deltas to ``docs`` and ``toxic`` so that each duplicate group counts once."""
    bit = F.pmod("node", F.lit(_DUPLICATE_FILTER_BITS))
    candidates = semi_join_by_row_number(
        docs.withColumn("bit", bit), duplicates.withColumn("bit", bit), "bit"
    )
    return (
        _aggregate_word_counts(candidates.join(hint_hash_join(duplicates), "node"))
        .groupBy("word", "copy_group")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .groupBy("word")
        .agg(
            F.expr("sum(1 - docs) as docs"),
            F.expr("sum(toxic / docs - toxic) as toxic"),
        )
    )


def _mine_toxic_words(docs: DataFrame, duplicates: DataFrame) -> np.ndarray:
    """Return the words whose toxicity rate has a Wilson lower bound above 0.5, highest bound first.

    Every word of a heavily duplicated toxic text would otherwise look predictive, so the documents in a
    duplicate group that contain a word count as one document with their mean ``target``.
    """
    docs = docs.select("node", "words", F.col("target").cast("double"))
    n = F.sum("docs")
    toxic = F.sum("toxic")
    z = _CONFIDENCE
    lower_bound = (
        toxic + z**2 / 2 - z * F.sqrt(toxic * (1 - toxic / n) + z**2 / 4)
    ) / (n + z**2)
    with Workspace(docs.sparkSession):
        raw_counts = _aggregate_word_counts(
            docs.withColumn("copy_group", F.lit(0).cast("long"))
        ).drop("copy_group")
        adjusted_counts = raw_counts.unionByName(
            materialize(_duplicate_count_adjustments(docs, duplicates))
        )
        word_scores = adjusted_counts.groupBy("word").agg(
            F.round(lower_bound, 9).alias("floor")
        )
        toxic_words = word_scores.where("floor > 0.5").toArrow()
    return toxic_words.sort_by([("floor", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()


def _encode_vote_masks(
    word_lists: pa.Array, votes: pa.Array, mined_words: np.ndarray
) -> np.ndarray:
    """Build bitmasks with ``votes`` in the high bits and round-robin ``mined_words`` lexicons in the low bits."""
    vote_masks, (
        rows,
        positions,
    ) = votes.to_numpy() << _MINED_VOTERS, find_vocabulary_matches(
        word_lists, mined_words
    )
    np.bitwise_or.at(vote_masks, rows, 1 << positions % _MINED_VOTERS)
    return vote_masks


def _features(
    word_lists: pa.Array, vote_masks: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of each active feature; voter features precede word features."""
    vote_rows, voter_indices = np.nonzero(
        vote_masks[:, None] >> np.arange(_MAX_VOTERS) & 1
    )
    word_rows, word_indices = find_vocabulary_matches(word_lists, vocabulary)
    return np.concatenate([vote_rows, word_rows]), np.concatenate(
        [voter_indices, _MAX_VOTERS + word_indices]
    )


def _with_vote_masks(docs: DataFrame, mined_words: np.ndarray) -> DataFrame:
    @F.arrow_udf("long")
    def encode_votes(word_lists: pa.Array, votes: pa.Array) -> pa.Array:
        return pa.array(_encode_vote_masks(word_lists, votes, mined_words))

    return docs.withColumn("ballot", encode_votes("words", "votes"))


def _with_features(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<long>")
    def extract_features(word_lists: pa.Array, vote_masks: pa.Array) -> pa.Array:
        rows, feature_indices = _features(word_lists, vote_masks.to_numpy(), vocabulary)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(word_lists)))
        return pa.ListArray.from_arrays(
            offsets, feature_indices[np.lexsort((feature_indices, rows))]
        )

    return docs.withColumn("features", extract_features("words", "ballot"))


def _fit_label_model(docs: DataFrame, voters: Voters) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each distinct vote mask (``ballot``)."""
    mask_counts = (
        docs.groupBy("ballot", "label")
        .count()
        .toPandas()
        .sort_values(["ballot", "label"])
    )
    vote_masks = mask_counts["ballot"].to_numpy(np.int64)
    counts = mask_counts["count"].to_numpy(np.int64)
    vote_matrix = (
        vote_masks[:, None] >> np.arange(_MINED_VOTERS + len(voters.names)) & 1
    )
    has_lexicon_match = vote_matrix[:, : _MINED_VOTERS + len(voters.lexicons)].any(
        axis=1
    )
    model = LabelModel(
        vote_matrix, counts, mask_counts["label"].to_numpy(float), has_lexicon_match
    )
    vote_masks, first_indices = np.unique(vote_masks, return_index=True)
    posteriors = pa.table(
        {"ballot": vote_masks, "posterior": model.posterior(vote_matrix[first_indices])}
    )
    return model, docs.sparkSession.createDataFrame(posteriors)


def _indicator_vector(indices_col: str, width: int) -> Column:
    """Build a sparse binary vector from sorted indices, via JSON to avoid a UDF or a feature name list."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        F.col(indices_col).alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices_col)).alias("values"),
    )
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]


def _fit_logistic_regression(
    docs: DataFrame, width: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression of a soft ``target`` on feature indices, pooling rows with equal features."""
    pooled = docs.groupBy("features").agg(
        F.sum(1 - F.col("target")).alias("clean"), F.sum("target").alias("toxic")
    )
    weighted_labels = F.posexplode(F.array("clean", "toxic")).alias("label", "weight")
    examples = pooled.select("features", weighted_labels)
    # A pseudocount of 0.5 per class keeps the intercept finite.
    examples = materialize(
        examples.union(docs.sparkSession.range(2).selectExpr("array()", "id", "0.5d"))
    )
    vectorized = examples.withColumn("features", _indicator_vector("features", width))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    model = estimator.fit(vectorized.coalesce(estimate_task_count(examples)))
    return model.coefficients.toArray(), model.intercept


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over voter and word features, with the label model used to train it."""

    label_model: LabelModel
    mined_words: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, signals: DataFrame) -> DataFrame:
        """Add ``score``, the probability of toxicity, to the output of :func:`with_signals`.

        The score depends only on the full text, so duplicate rows score the same. Null and empty texts get
        the intercept-only score. Empty input gives empty output, and an existing ``score`` is replaced.
        """
        mined_words = self.mined_words
        vocabulary = self.vocabulary
        weights, intercept = self.weights, self.intercept

        @F.arrow_udf("double")
        def predict_probability(word_lists: pa.Array, votes: pa.Array) -> pa.Array:
            rows, indices = _features(
                word_lists,
                _encode_vote_masks(word_lists, votes, mined_words),
                vocabulary,
            )
            margin = intercept + np.bincount(rows, weights[indices], len(word_lists))
            return pa.array(np.exp(-np.logaddexp(0, -margin)))

        return signals.withColumn("score", predict_probability("words", "votes"))


def fit_toxicity_classifier(
    signals: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    *,
    max_labels: int = 500_000,
    penalty: float = 0.1,
) -> ToxicityClassifier:
    """Fit a classifier on the materialized output of :func:`with_signals` and ``doc_id, toxic`` labels.

    ``labels`` may be empty. Up to ``max_labels`` are sampled at random; null and conflicting labels are
    ignored. Every mined word gets a weight, with no vocabulary limit, and ``penalty`` is the L2
    regularization strength in units of documents. Duplicates count once in word selection but individually
    when fitting the weights. With no training rows, every score is 0.5.
    """
    if _MINED_VOTERS + len(voters.names) > _MAX_VOTERS:
        raise ValueError(f"There may be at most {_MAX_VOTERS - _MINED_VOTERS} voters.")
    with text_workspace(signals.sparkSession):
        sampled = materialize(
            get_consistent_labels(labels, "toxic")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_labels)
        )
        node = F.xxhash64("sketch").alias("node")
        duplicates = find_duplicate_groups(signals.select(node, "sketch"))
        docs = signals.select("doc_id", "words", "votes", node).join(
            F.broadcast(sampled), "doc_id", "left"
        )
        labelled = docs.where("label is not null").withColumnRenamed("label", "target")
        mined_words = _mine_toxic_words(labelled, duplicates)
        with_votes = _with_vote_masks(docs, mined_words)
        label_model, posteriors = _fit_label_model(with_votes, voters)
        with_posteriors = with_votes.join(F.broadcast(posteriors), "ballot", "left")
        training_docs = with_posteriors.withColumn(
            "target", F.coalesce("label", "posterior")
        )
        vocabulary = _mine_toxic_words(training_docs, duplicates)
        featurized = _with_features(training_docs, vocabulary)
        weights, intercept = _fit_logistic_regression(
            featurized, _MAX_VOTERS + len(vocabulary), penalty
        )
    voter_names = [*(f"mined_{i}" for i in range(_MINED_VOTERS)), *voters.names]
    log_metrics("telling words", voting=len(mined_words), weighted=len(vocabulary))
    log_metrics(
        "voter accuracies",
        **dict(zip(voter_names, label_model.accuracies().round(3).tolist())),
    )
    return ToxicityClassifier(label_model, mined_words, vocabulary, weights, intercept)
