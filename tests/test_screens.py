"""Tests that Bloom-filtered joins match regular joins while shuffling few rows."""

import pytest

from shelfgraph.plans import screens
from shelfgraph.plans.scratch import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.traffic import counting, instrument_joins_and_tables

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def rows(shuffling_spark):
    return materialize(
        shuffling_spark.range(NUM_ROWS).selectExpr("nullif(id div 2, 7) as key", "id")
    )


@pytest.fixture(scope="module")
def lookup(shuffling_spark):
    return shuffling_spark.range(-60, NUM_ROWS // 2, 30).selectExpr(
        "nullif(int(id), 0) as key", "-id as value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_unmatched_rows_are_not_shuffled(rows, lookup, how, monkeypatch):
    instrument_joins_and_tables(monkeypatch)
    with counting() as shuffle_metrics:
        joined_rows = collect_rows(screens.join_few(rows, lookup, "key", how))
    assert_same_rows(joined_rows, collect_rows(rows.join(lookup, "key", how)))
    assert 0 < shuffle_metrics.joined < NUM_ROWS / 10


def test_saturated_bloom_filter_does_not_change_results(rows, lookup, monkeypatch):
    monkeypatch.setattr(screens, "MOST_PAGES", 1)
    expected = collect_rows(rows.join(lookup, "key", "left_anti"))
    assert_same_rows(
        screens.anti_join_lookup(rows, materialize(lookup), "key"), expected
    )
