import random

import numpy as np
import pytest
import xxhash

from shelfgraph.llm.simhash import drop_near_duplicates, near_duplicate_groups
from shelfgraph.llm.union_find import find_roots
from shelfgraph.llm.vantage import VantagePointTree, find_near_pairs
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.brute_force import (
    ascii_lower,
    connected_components,
    id_order,
    split_words,
)
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.together


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def _fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [_fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    near_pairs = [
        (a, b)
        for a in indices
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (
            rows[member][0],
            _to_signed_int64(fingerprints[member]),
            min((rows[i][0] for i in group), key=id_order),
        )
        for group in connected_components(indices, near_pairs)
        for member in group
    ]


def _clustered_points() -> list[int]:
    """Generate 64-bit fingerprints: random points, chains, a dense cluster and a cluster sharing its high 32 bits."""
    rng = random.Random(1)

    def flip_random_bits(point: int, n_bits: int, width: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    points = [rng.getrandbits(64) for _ in range(1500)]
    for _ in range(1500):
        points.append(flip_random_bits(rng.choice(points), rng.randint(1, 5)))
    points += [flip_random_bits(points[0], rng.randint(1, 4)) for _ in range(600)]
    points += [
        flip_random_bits(points[1], rng.randint(1, 12), width=32) for _ in range(600)
    ]
    return sorted({*points, 0, 2**64 - 1})


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_vp_trees_find_each_near_pair_exactly_once(spark, max_distance):
    points = np.array(_clustered_points(), np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points ^ points[:, None]) <= max_distance, 1)
    )
    fingerprints = points.view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    pairs = collect_rows(find_near_pairs(fingerprints_df, max_distance, shard_size=400))
    assert sorted(map(sorted, pairs)) == sorted(
        sorted((fingerprints[a], fingerprints[b])) for a, b in zip(left, right)
    )
    spanning_edges = collect_rows(
        find_near_pairs(fingerprints_df, max_distance, shard_size=400, spanning=True)
    )
    assert connected_components(fingerprints, spanning_edges) == connected_components(
        fingerprints, pairs
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    tree = VantagePointTree(points, 0, 3, 64)
    visits, _, is_own_leaf = tree.route(points, np.ones(len(points), bool))
    assert sorted(visits[is_own_leaf]) == list(range(len(points)))
    assert len(visits) / len(points) < tree.leaves / 100


def test_union_find_merges_long_chains_and_hubs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain_edges = [(i, i + 1) for i in range(150)]
    hub_edges = [(-5, -i) for i in range(10, 2000)]
    edges = chain_edges + hub_edges + [(7000, 7001), (7001, 7000), (9000, 9000)]
    roots = collect_rows(
        find_roots(create_df(session, edges, "a long, b long").repartition(5))
    )
    nodes = [node for node, _ in roots]
    assert sorted(nodes) == sorted({node for edge in edges for node in edge} - {9000})
    assert connected_components(nodes, roots) == connected_components(nodes, edges[:-1])
    assert len({root for _, root in roots}) == 3


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_groups_match_brute_force(spark, shuffling_spark, session):
    originals = [generate_text(seed, 400) for seed in range(20)]
    near_duplicates = [
        apply_random_edits(originals[seed % 3], seed, seed % 4) for seed in range(150)
    ]
    rows = edge_case_rows() + list(enumerate(originals + near_duplicates, start=100))
    docs_df = with_conflicting_columns(
        documents(spark if session == "spark" else shuffling_spark, rows)
    )
    expected = expected_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert_same_rows(near_duplicate_groups(docs_df), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 900)),
        (2, apply_random_edits(generate_text(1, 900), 1)),
        (5, "b"),
        (5, "b"),
        (None, "c"),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (2, 5, None, 7)],
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
