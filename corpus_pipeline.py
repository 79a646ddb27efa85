"""Corpus pipeline: quality filtering, three deduplication stages and training sequence packing.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
including extra columns of any name. Stages operate on full texts and return empty output for empty input.
Null text is treated as empty, and null ids sort first. Exact and near deduplication keep one row from
each set of duplicate rows; the other stages process duplicate rows identically.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.llm.corpus import read_corpus_table, text_workspace
from shelfgraph.llm.exact_dedup import drop_exact_duplicates
from shelfgraph.llm.jobs import build_packing_plan
from shelfgraph.llm.quality_rules import drop_low_quality
from shelfgraph.llm.simhash import drop_near_duplicates
from shelfgraph.llm.suffix_dedup import MIN_WORDS, deduplicate_passages
from shelfgraph.plans.scratch import IterationCheckpoints


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the base rules and an isolation forest calibrated on the labels in ``sf_dir``."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of at least 400 bytes or more than 50 words."""
    return deduplicate_passages(docs, min_bytes=400, min_words=MIN_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints()
    with text_workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = checkpoints.save(stage(spark, docs, sf_dir))
        return workspace.keep(last_stage(spark, docs, sf_dir))
