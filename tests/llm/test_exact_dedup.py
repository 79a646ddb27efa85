import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from shelfgraph.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import ascii_lower, id_order
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.together


def _expected_rows(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0]), reverse=True):
        groups[ascii_lower(text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def _write_input_batch(spark, rows: list[tuple], folder: str) -> str:
    with_conflicting_columns(documents(spark, rows, 2)).write.mode("append").parquet(
        folder
    )
    return folder


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_groups_match_brute_force_on_edge_cases(
    spark, shuffling_spark, new_folder, session
):
    spark = spark if session == "spark" else shuffling_spark
    rows = (
        edge_case_rows()
        + [(20, "É"), (21, "é"), (22, "Éa"), (23, "ÉA")]
        + [(100 + n, "hot") for n in range(300)]
    )
    groups = exact_duplicate_groups(
        spark, _write_input_batch(spark, rows, f"{new_folder()}/a b+c%d")
    )
    assert_same_rows(groups.drop("locator"), _expected_rows(rows))
    assert not any(
        keyword in groups._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_persists_state_across_restarts_and_resolves_key_collisions(spark, new_folder):
    source, state_dir = new_folder(), new_folder()
    first_batch = [(doc_id, generate_text(doc_id % 400, 5)) for doc_id in range(500)]
    second_batch = [
        (doc_id, generate_text(doc_id % 600, 5)) for doc_id in range(-300, 0)
    ] + [(900, generate_text(1, 5))]
    for rows, cumulative_rows in (
        (first_batch, first_batch),
        (second_batch, first_batch + second_batch),
    ):
        _write_input_batch(spark, rows, source)
        groups = exact_duplicate_groups(
            spark, source, state_dir=state_dir, files_per_batch=1, key_bytes=1
        )
        assert_same_rows(groups.drop("locator"), _expected_rows(cumulative_rows))
    assert len(list(Path(state_dir, "progress/state/commits").glob("[0-9]*"))) == 4
    assert list(Path(state_dir, "progress/state/state").rglob("*.sst"))


def test_reads_all_partitions_of_partitioned_source(spark, new_folder):
    rows = [(doc_id, f"text {doc_id % 4}") for doc_id in range(12)]
    source = f"{new_folder()}/documents"
    documents(spark, rows).selectExpr("*", "doc_id % 3 as day").write.partitionBy(
        "day"
    ).parquet(source)
    assert_same_rows(
        exact_duplicate_groups(spark, source).drop("locator"), _expected_rows(rows)
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "key"),
        [(row[0], "extra") for row in _expected_rows(edge_case_rows()) if row[3]],
    )


def test_empty_input_returns_no_rows(spark, new_folder):
    assert (
        collect_rows(
            exact_duplicate_groups(spark, _write_input_batch(spark, [], new_folder()))
        )
        == []
    )
    assert collect_rows(drop_exact_duplicates(documents(spark, []))) == []
