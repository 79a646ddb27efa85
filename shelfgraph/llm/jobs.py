"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.llm.corpus import read_corpus_table, text_or_empty
from shelfgraph.llm.exact_dedup import exact_duplicate_groups
from shelfgraph.llm.line_dedup import remove_repeated_lines
from shelfgraph.llm.packing import pack_pieces
from shelfgraph.llm.quality_classifier import fit_quality_classifier
from shelfgraph.llm.quality_rules import fit_quality_rules
from shelfgraph.llm.sentence_pieces import decode_ids, encode_texts
from shelfgraph.llm.simhash import near_duplicate_groups
from shelfgraph.llm.suffix_dedup import MIN_WORDS, remove_repeated_passages
from shelfgraph.llm.text_statistics import with_text_counts
from shelfgraph.llm.token_pieces import tokenize_and_chunk
from shelfgraph.llm.toxicity import fit_toxicity_classifier, with_signals
from shelfgraph.llm.url_filter import classify_urls
from shelfgraph.plans.scratch import Workspace, materialize

SITE_RULES = """
SELECT * FROM (
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
) AS rules(verdict, host, path)
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Group identical documents, ignoring ASCII case, and mark the largest id in each group as kept.

    With a ``state_dir``, subsequent runs are incremental and ingest only new files.
    """
    return exact_duplicate_groups(
        spark, f"{data_dir}/documents.parquet", state_dir=state_dir
    ).drop("locator")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all occurrences of repeated passages.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, regardless of byte length.
    """
    deduplicated = remove_repeated_passages(
        _read_texts(spark, data_dir), keep_first=False, mark_words=MIN_WORDS
    )

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    return deduplicated.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sum_span_lengths("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("repeated_word_spans").alias("n_repeated_words"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    deduplicated = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "n_lines - size(kept_lines) as n_removed",
        "kept_text as text",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and the isolation forest."""
    text_counts = materialize(
        with_text_counts(_read_texts(spark, data_dir)).drop("text")
    )
    evaluated = fit_quality_rules(
        text_counts, read_corpus_table(spark, data_dir, "labels")
    ).judge(text_counts)
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    held_out = _in_fold(1, 3)
    text_counts = materialize(
        with_text_counts(_read_texts(spark, data_dir)).drop("text")
    )
    model = fit_quality_classifier(
        text_counts, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(text_counts), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    held_out = _in_fold(0, 5)
    with Workspace(spark) as workspace:
        features = materialize(with_signals(_read_texts(spark, data_dir)).drop("text"))
        model = fit_toxicity_classifier(
            features, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        )
        return workspace.keep(_select_predictions(model.score(features), held_out))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to a check for banned words in the hostname."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.sql(SITE_RULES)).drop("url")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document to token ids and report whether decoding them restores the original text."""
    decoded = decode_ids(
        encode_texts(_read_texts(spark, data_dir), model_file=model_file),
        model_file=model_file,
    )
    return decoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


def build_packing_plan(
    docs: DataFrame, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each token chunk of ``docs`` to a sequence, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(docs, tokenizer_file=tokenizer_file)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences using best-fit bin packing."""
    return build_packing_plan(
        _read_texts(spark, data_dir), tokenizer_file=tokenizer_file
    )
