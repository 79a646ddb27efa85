import random
import sys
from collections import Counter

import numpy as np
import pytest
import xxhash

from shelfgraph.llm.anchors import AnchorFinder
from shelfgraph.llm.previous_factors import next_smaller, previous_smaller
from shelfgraph.llm.suffix_dedup import _substrings, remove_repeated_passages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import id_order
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.together


def expected_removals(rows: list[tuple], length: int, keep_first: bool) -> list[tuple]:
    """Return ``(doc_id, removed_spans, kept_bytes)`` for each row by counting every sliding window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text: bytes) -> list[bytes]:
        return [
            xxhash.xxh128_digest(text[i : i + length])
            for i in range(len(text) - length + 1)
        ]

    distinct_rows = sorted(
        set(rows),
        key=lambda row: (id_order(row[0]), xxhash.xxh64_intdigest(row[1], 42) ^ 2**63),
    )
    counts = Counter(
        digest for _, text in distinct_rows for digest in hash_windows(text)
    )
    seen = set()
    results = {}
    for doc_id, text in distinct_rows:
        is_removed = np.zeros(len(text), bool)
        for i, digest in enumerate(hash_windows(text)):
            if digest in seen if keep_first else counts[digest] > 1:
                is_removed[i : i + length] = True
            seen.add(digest)
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results[doc_id, text] = (
            doc_id,
            spans,
            np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
        )
    return [results[row] for row in rows]


def _assert_matches_brute_force(
    docs_df, rows: list[tuple], length: int, keep_first: bool, **options
) -> None:
    result_df = remove_repeated_passages(
        docs_df, min_bytes=length, keep_first=keep_first, **options
    )
    expected = expected_removals(rows, length, keep_first)
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"), expected
    )


def test_nearest_smaller_positions_give_the_longest_previous_factors():
    text = "abaabababbabbb"
    suffix_array = np.array(sorted(range(len(text)), key=lambda i: text[i:]))

    def common_prefix_length(a: int, b: int) -> int:
        return next(
            size
            for size in range(len(text))
            if text[a : a + size + 1] != text[b : b + size + 1]
        )

    lcp = np.array(
        [-1]
        + [common_prefix_length(a, b) for a, b in zip(suffix_array, suffix_array[1:])]
    )
    lpf = np.maximum(
        previous_smaller(suffix_array, lcp)[1], next_smaller(suffix_array, lcp)[1]
    ).clip(0)
    assert lpf[np.argsort(suffix_array)].tolist() == [
        0,
        0,
        1,
        3,
        2,
        4,
        3,
        2,
        1,
        4,
        3,
        2,
        2,
        1,
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_and_shared_passages_match_brute_force(spark, keep_first):
    passage = generate_text(0, 150)
    overlapping_texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 30)}"
        for seed in range(100, 160)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(1, 600), seed, 3) for seed in range(20)
    ]
    below_min = "".join(map(str, range(1000, 1100)))[1:]
    at_min = "".join(map(str, range(2000, 2100)))
    boundary_cases = [
        f"a{below_min}b",
        f"c{below_min}d",
        f"a{at_min}b",
        at_min,
        at_min[:200],
        at_min[200:],
    ]
    rows = edge_case_rows() + list(
        enumerate(
            overlapping_texts + near_duplicates + boundary_cases + [passage * 3],
            start=100,
        )
    )
    _assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)),
        rows,
        400,
        keep_first,
        slice_size=16,
    )


@pytest.mark.parametrize(
    ("length", "keep_first"),
    [(1, True), (9, False), (14, True), (30, False), (30, True)],
)
def test_two_letter_and_periodic_texts_match_brute_force(
    shuffling_spark, length, keep_first
):
    rng = random.Random(length)

    def generate_two_letter_text() -> str:
        parts = (
            "".join(rng.choices("aé", k=rng.randint(1, 9))) * rng.choice([1, 1, 1, 12])
            for _ in range(12)
        )
        return "".join(parts)

    rows = [(rng.randrange(10**6), generate_two_letter_text()) for _ in range(60)]
    _assert_matches_brute_force(
        documents(shuffling_spark, rows), rows, length, keep_first, slice_size=64
    )


def test_periodic_text_produces_few_runs():
    data = np.frombuffer(b"start " + b"abc" * 100_000 + b" end", np.uint8)
    blocks = list(AnchorFinder(400, 256, 0).runs(data, np.array([0, len(data)])))
    assert sum(block["count"].sum() for block in blocks) == len(data) - 399
    assert sum(len(block["count"]) for block in blocks) < 50


def test_substring_extraction_does_not_retain_input_buffer():
    data = np.frombuffer(b"abcdef", np.uint8)
    refcount_before = sys.getrefcount(data)
    substrings = _substrings(data, np.array([0, 2, 6]), np.array([3, 6, 6])).to_pylist()
    refcount_after = sys.getrefcount(data)
    assert (substrings, refcount_after) == ([b"abc", b"cdef", b""], refcount_before)


def test_kept_text_drops_partial_utf8_characters(spark):
    rows = [(1, "xé0123456789é"), (2, "yĩ0123456789èz"), (3, None)]
    result_df = remove_repeated_passages(documents(spark, rows), min_bytes=10)
    expected = [
        (1, rows[0][1].encode(), rows[0][1]),
        (2, b"y\xc4\xa8z", "yz"),
        (3, b"", ""),
    ]
    assert_same_rows(result_df.select("doc_id", "kept_bytes", "kept_text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []


def expected_repeated_words(rows: list[tuple], length: int) -> list[int]:
    """For each row, count the words covered by a ``length``-word window that occurs more than once."""

    def hash_windows(text: str | None) -> list[bytes]:
        words = (text or "").encode().split()
        starts = range(len(words) - length + 1)
        return [xxhash.xxh128_digest(b" ".join(words[i : i + length])) for i in starts]

    counts = Counter(digest for _, text in set(rows) for digest in hash_windows(text))
    repeat_starts = (
        [i for i, digest in enumerate(hash_windows(text)) if counts[digest] > 1]
        for _, text in rows
    )
    return [
        len({i + offset for i in starts for offset in range(length)})
        for starts in repeat_starts
    ]


def test_repeated_word_spans_below_min_bytes_are_marked_but_not_removed(spark):
    words = [f"w{i}" for i in range(101)]
    passages = [
        " ".join(words[:51]),
        "\n ".join(words[:51]),
        " ".join(words[51:]),
        " ".join(words[51:]),
    ]
    rows = [
        (doc_id, f" a{doc_id} {text} z{doc_id}")
        for doc_id, text in enumerate(passages, 20)
    ] + edge_case_rows()
    marked_df = remove_repeated_passages(
        documents(spark, rows), keep_first=False, mark_words=51
    )
    count_expr = "aggregate(repeated_word_spans, 0L, (total, span) -> total + span.end - span.start)"
    counts = expected_repeated_words(rows, 51)
    assert counts[:4] == [51, 51, 0, 0]
    assert_same_rows(
        marked_df.selectExpr("doc_id", "removed_spans", "kept_bytes", count_expr),
        [
            (*row, count)
            for row, count in zip(
                expected_removals(rows, 400, keep_first=False), counts
            )
        ],
    )
