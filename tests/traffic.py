"""Instrumentation for counting rows in shuffled lookup joins and materialized user-level tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pytest

from shelfgraph.plans import scratch
from shelfgraph.plans.joins import SkewedRows
from shelfgraph.plans.sizing import fits_broadcast


@dataclass
class TrafficMetrics:
    joined: int = 0
    tables_per_user: int = 0


_traffic_metrics: ContextVar[TrafficMetrics | None] = ContextVar(
    "traffic", default=None
)


def instrument_joins_and_tables(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch lookup joins and scratch table writes to record metrics for :func:`counting`."""
    original_join = SkewedRows.join
    original_store = scratch._store

    def instrumented_join(skewed_rows, lookup, how="inner"):
        if (metrics := _traffic_metrics.get()) and not fits_broadcast(lookup):
            metrics.joined += skewed_rows._rows.count()
        return original_join(skewed_rows, lookup, how)

    def instrumented_store(df, directory):
        if metrics := _traffic_metrics.get():
            metrics.tables_per_user += (
                "user_id" in df.columns and "isbn" not in df.columns
            )
        return original_store(df, directory)

    monkeypatch.setattr(SkewedRows, "join", instrumented_join)
    monkeypatch.setattr(scratch, "_store", instrumented_store)


@contextmanager
def counting() -> Iterator[TrafficMetrics]:
    """Collect traffic metrics for the current thread within a ``with`` block."""
    token = _traffic_metrics.set(metrics := TrafficMetrics())
    try:
        yield metrics
    finally:
        _traffic_metrics.reset(token)
