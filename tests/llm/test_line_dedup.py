from itertools import combinations

import pytest
import xxhash

from shelfgraph.llm import corpus
from shelfgraph.llm.line_dedup import remove_repeated_lines
from shelfgraph.llm.shingles import LineSimilarity
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import connected_components, id_order
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def _expected_rows(rows: list[tuple], config: LineSimilarity) -> list[tuple]:
    """Compute ``(doc_id, n_lines, kept_text)`` for each row by comparing all pairs of lines."""
    rows, shingle_size = [
        (doc_id, text or "") for doc_id, text in rows
    ], config.shingle_chars
    sorted_rows = sorted(
        set(rows),
        key=lambda row: (
            id_order(row[0]),
            xxhash.xxh64_intdigest(row[1].encode(), 42) ^ 2**63,
        ),
    )
    first_seen = {}
    for rank, (_, text) in enumerate(sorted_rows):
        for line_no, line in enumerate(text.split("\n")):
            if line.encode().strip():
                first_seen.setdefault(line, (rank, line_no))
    shingles = {
        line: {
            line[i : i + shingle_size]
            for i in range(max(len(line) - shingle_size + 1, 1))
        }
        for line in first_seen
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(first_seen, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= config.similarity
    ]
    retained_positions = {
        min(map(first_seen.get, component))
        for component in connected_components(first_seen, similar_pairs)
    }

    def build_expected_row(row: tuple) -> tuple:
        lines = row[1].split("\n")
        rank = sorted_rows.index(row)
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if line not in first_seen or (rank, line_no) in retained_positions
        ]
        return row[0], len(lines), "\n".join(retained_lines)

    return list(map(build_expected_row, rows))


def _generate_line(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).replace("\n", " ")


def _assert_matches_brute_force(
    docs, rows: list[tuple], config: LineSimilarity
) -> None:
    result = remove_repeated_lines(docs, likeness=config)
    assert_same_rows(
        result.select("doc_id", "n_lines", "kept_text"), _expected_rows(rows, config)
    )


@pytest.mark.together
def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    near_duplicates = [
        f"{apply_random_edits(_generate_line(seed % 30, 60), seed, seed % 3)}\n\nok\n{_generate_line(seed, 9)}\n"
        for seed in range(100, 220)
    ]
    large_alphabet_line = "".join(map(chr, range(0x4E00, 0x5200)))
    rows = edge_case_rows() + list(
        enumerate(
            [
                *near_duplicates,
                large_alphabet_line,
                large_alphabet_line + "!",
                "        \n         ",
            ],
            start=100,
        )
    )
    _assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, LineSimilarity()
    )


@pytest.mark.together
def test_transitive_near_duplicates_keep_only_first_line(spark):
    lines = [_generate_line(1, 80)]
    for seed in range(40):
        lines.append(apply_random_edits(lines[-1], seed))
    result = remove_repeated_lines(documents(spark, [(1, "\n".join(lines))]))
    assert collect_rows(result.select("kept_lines", "kept_text")) == [([0], lines[0])]


@pytest.mark.together
def test_finds_all_near_duplicates_in_skewed_lsh_bucket(shuffling_spark):
    """With one hash per band, most lines share a bucket, but only the paired lines and template variants match."""
    template = _generate_line(1, 30)
    paired_lines = [
        f"{template} {_generate_line(seed // 2, 10)}{'!' * (seed % 2)}"
        for seed in range(400)
    ]
    rows = list(
        enumerate(
            paired_lines + [apply_random_edits(template, seed) for seed in range(300)]
        )
    )
    _assert_matches_brute_force(
        documents(shuffling_spark, rows), rows, LineSimilarity(bands=4, band_rows=1)
    )


@pytest.mark.together
def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, []))) == []


def test_falls_back_to_join_when_candidate_bitmap_exceeds_broadcast_limit(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(corpus, "_MOST_BROADCAST_WORDS", 0)
    rows = [
        (seed, apply_random_edits(_generate_line(seed % 70, 60), seed))
        for seed in range(100)
    ]
    _assert_matches_brute_force(
        documents(shuffling_spark, rows), rows, LineSimilarity()
    )


@pytest.mark.together
def test_removes_sixty_character_line_differing_by_one_character(spark):
    line = "The quick brown fox jumps over a lazy dog by the old sawmill"
    rows = [(1, line), (2, line.replace("over", "ever"))]
    result = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(result.select("doc_id", "kept_text"), [(1, line), (2, "")])
