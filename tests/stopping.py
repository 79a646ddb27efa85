"""Failure injection helpers that simulate a process crash at specific points in a job."""

import pytest

from shelfgraph.sources import files
from shelfgraph.sources.event_log import EventLog


class Stopped(Exception):
    """Raised to simulate process termination."""


def stop(*_arguments, **_options):
    raise Stopped


def inject_failure_once_per_table(
    monkeypatch: pytest.MonkeyPatch, version: int
) -> None:
    """Raise ``Stopped`` once per table, immediately after it commits ``version``."""
    original_touch = files.touch
    original_append_new = EventLog.append_new
    failed_tables = set()

    def fail_once(table: str) -> None:
        if table not in failed_tables:
            failed_tables.add(table)
            raise Stopped

    def touch_then_fail(spark, path):
        original_touch(spark, path)
        table, _, commit_marker = path.partition("/_commits/")
        if commit_marker.startswith(f"{version:010d}."):
            fail_once(table)

    def append_then_fail(log, batch, events):
        new_events = original_append_new(log, batch, events)
        if batch == version:
            fail_once(log.folder)
        return new_events

    monkeypatch.setattr(files, "touch", touch_then_fail)
    monkeypatch.setattr(EventLog, "append_new", append_then_fail)
