"""Document-level text statistics for quality filtering, and the ratios used as model features."""

import math
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.corpus import prepare_for_python_tasks, text_or_empty, expand_struct

# Byte classes of UTF-8 text.
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER, _DIGITS, _PUNCTUATION = map(
    str.encode, (string.ascii_uppercase, string.digits, string.punctuation)
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

_WINDOW_WORDS = 3


class TextCounts(NamedTuple):
    """Word, line and character counts for one text.

    Words are split on ASCII whitespace and compared without normalization. Blank lines are ignored.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_ended_lines: int
    n_top_word: int
    n_upper: int
    n_digits: int
    n_punctuation: int

    @property
    def ratios(self) -> list[float]:
        """Return ``RATIO_COUNT`` finite feature values, scaled to suit texts of any length."""
        words, chars, lines = (
            max(count, 1) for count in (self.n_words, self.word_chars, self.n_lines)
        )
        return [
            math.log1p(self.n_words),
            math.log1p(self.word_chars / words),
            self.n_symbols / chars,
            min(self.n_symbols / words, 1.0),
            self.n_dup_lines / lines,
            self.n_repeat_words / words,
            self.n_ended_lines / lines,
            self.n_top_word / words,
            self.n_upper / chars,
            self.n_digits / chars,
            self.n_punctuation / chars,
        ]


RATIO_COUNT = len(TextCounts(*[0] * len(TextCounts._fields)).ratios)


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    windows = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return 0
    is_repeated = (
        np.fromiter(map(window_counts.__getitem__, windows), np.int64, len(windows)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS))))


def count_text(text: bytes) -> TextCounts:
    def count_bytes(byte_class: bytes) -> int:
        return len(text) - len(text.translate(None, byte_class))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_WHITE_SPACE + _UTF8_CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_lines=len(lines),
        n_ended_lines=sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
        n_top_word=max(Counter(words).values(), default=0),
        n_upper=count_bytes(_UPPER),
        n_digits=count_bytes(_DIGITS),
        n_punctuation=count_bytes(_PUNCTUATION),
    )


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add a column for each :class:`TextCounts` field, plus ``ratios``. All values are 0 for a null text.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a trigram that occurs more than once, including its first occurrence.
    """
    result_type = pa.struct(
        {
            **dict.fromkeys(TextCounts._fields, pa.int64()),
            "ratios": pa.list_(pa.float64()),
        }
    )

    @F.arrow_udf(
        "".join(f"{name} long, " for name in TextCounts._fields)
        + "ratios array<double>"
    )
    def text_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [(*counts, counts.ratios) for counts in map(count_text, texts.to_pylist())],
            result_type,
        )

    return expand_struct(
        prepare_for_python_tasks(docs), text_counts(text_or_empty().cast("binary"))
    )


def as_matrix(ratio_lists: pa.Array) -> np.ndarray:
    return ratio_lists.flatten().to_numpy().reshape(len(ratio_lists), RATIO_COUNT)
