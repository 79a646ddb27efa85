"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ren tas vu zel po dri né ßu an the or ing sch 字".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "kept",
    "fingerprint",
    "component_id",
    "locator",
    "size",
    "start",
    "spans",
    "line",
    "count",
    "label",
    "score",
    "length",
    "ids",
    "piece",
    "offset",
    "n_words",
    "host",
    "_metadata",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words. Different seeds give unrelated texts."""
    rng = random.Random(seed)
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = (
            "."
            if i == num_words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        )
        parts.append(
            (word.title() if not parts or "." in parts[-1] else word) + separator
        )
    return "".join(parts)


def apply_random_edits(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "two words"),
        (7, "É é İ ẞ \x00 \x1c   😀 <|endoftext|> ▁"),
        (8, generate_text(8, 300)),
        (8, generate_text(8, 300)),
        (9, generate_text(9, 120)),
        (9, generate_text(10, 120)),
        (None, generate_text(11, 120)),
        (None, None),
        (-(2**63), generate_text(12, 90)),
        (2**63 - 1, generate_text(12, 90)),
        (13, generate_text(13, 40_000)),
        (14, "ab " * 30_000),
        (15, "z" * 70_000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
