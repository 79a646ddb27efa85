"""Test that streaming results are unaffected by batching, input order, duplicates and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from shelfgraph.jobs import streams
from shelfgraph.sources.dataset import stream_table
from shelfgraph.streaming.runner import consume
from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    collect_rows,
    get_reference_sql,
)
from tests.stopping import inject_failure_once_per_table

pytestmark = pytest.mark.together

STREAMING_JOBS = [
    streams.stream_recommendations,
    streams.stream_rating_sessions,
    streams.stream_trending_books,
    streams.stream_book_scores,
    streams.stream_popular_books,
    streams.stream_unlisted_ratings,
    streams.stream_daily_author_ratings,
    streams.stream_ingest_events,
]


@pytest.fixture(scope="module", autouse=True)
def _second_batch_is_interrupted():
    with pytest.MonkeyPatch.context() as patch:
        inject_failure_once_per_table(patch, version=2)
        yield


@pytest.fixture(scope="module")
def split_feeds(new_folder):
    """Write the edge-case tables with each feed split across three files, out of time order.

    A fourth file contains only recent events, so that older stored rows can be skipped.
    """
    tables = made_up.generate_edge_case_tables(seed=2)
    feeds = {name: tables.pop(name) for name in ("rating_events", "book_changes")}
    cutoff = made_up.START + timedelta(days=9)
    recent_events = [
        event
        for event in feeds["rating_events"][::2]
        if event[5] and event[5] >= cutoff
    ]
    feeds["rating_events"] = [
        event for event in feeds["rating_events"] if event not in recent_events
    ]
    data_dir = made_up.write_tables(
        new_folder(), **tables, **{name: rows[::3] for name, rows in feeds.items()}
    )
    for name, rows in feeds.items():
        made_up.add_file(data_dir, name, rows[1::3])
        made_up.add_file(data_dir, name, rows[2::3])
    made_up.add_file(data_dir, "rating_events", recent_events)
    return data_dir


def restart_until_done(job, spark, data_dir, **options):
    """Run the job, restarting after injected failures, and return its result and restart count."""
    for restarts in range(5):
        try:
            return job(spark, data_dir, files_per_batch=1, **options), restarts
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
    raise AssertionError("the job makes no progress")


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, split_feeds, new_folder, job
):
    result_df, restarts = restart_until_done(
        job, spark, split_feeds, output_dir=new_folder()
    )
    assert restarts > 0
    assert_matches_sql(result_df, split_feeds, get_reference_sql(job))


def test_each_landing_file_is_ingested_exactly_once(spark, new_folder):
    options = {
        "delivery_dir": new_folder(),
        "output_dir": new_folder(),
        "min_ratings": 3,
    }

    def write_and_ingest(filename: str, *lines: str):
        Path(options["delivery_dir"], filename).write_text(
            "\n".join(['"User-ID";"ISBN";"Book-Rating"', *lines])
        )
        return restart_until_done(
            streams.stream_rating_files, spark, "unused", **options
        )[0]

    assert_same_rows(
        write_and_ingest("a.csv", "1;007;5", "2;007;", "3;;4"), [("007", 2, 1, False)]
    )
    assert_same_rows(
        write_and_ingest("b.csv", "1;007;5", "1;8;0"),
        [("007", 3, 2, False), ("8", 1, 1, False)],
    )
    assert_same_rows(
        write_and_ingest("c.csv", "4;007;1"), [("007", 4, 3, True), ("8", 1, 1, False)]
    )


def test_polling_stream_ingests_files_until_stopped(spark, new_folder):
    session = spark.newSession()
    data_dir = made_up.write_tables(new_folder())
    batches = Queue()
    stream_df = stream_table(session, data_dir, "target_list")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            consume,
            stream_df,
            lambda _, batch_df: batches.put(collect_rows(batch_df)),
            new_folder(),
            every="1 second",
        )
        try:
            assert batches.get(timeout=300) == []
            made_up.add_file(data_dir, "target_list", [(7,)])
            assert batches.get(timeout=300) == [(7,)]
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_finds_heavy_hitters_with_fixed_size_sketch(spark, new_folder):
    share = 0.02
    data_dir = made_up.write_tables(new_folder())
    output_dir = new_folder()
    for batch_id, burst_isbns in enumerate(
        [["early"] * 150, ["thin"] * 50, ["late"] * 900]
    ):
        isbns = [
            *burst_isbns,
            *["steady"] * 50,
            *(f"{batch_id} {i // 3}" for i in range(700)),
            None,
        ]
        made_up.add_file(
            data_dir, "rating_events", [(0, 1, isbn, 5, "rate") for isbn in isbns]
        )
    result_df, _ = restart_until_done(
        streams.approx_heavy_books, spark, data_dir, share=share, output_dir=output_dir
    )

    exact_counts = dict(
        fetch_rows(
            data_dir,
            "SELECT isbn, count(*) FROM rating_events WHERE isbn NOT NULL GROUP BY isbn",
        )
    )
    estimates = dict(collect_rows(result_df))
    error_bound = share * sum(exact_counts.values())
    assert set(estimates) == {"early", "steady", "late"}
    assert all(
        abs(estimate - exact_counts[isbn]) <= error_bound
        for isbn, estimate in estimates.items()
    )
    for snapshot in Path(output_dir, "heavy_books", "summary").glob("*.snapshot.*"):
        assert spark.read.parquet(str(snapshot)).count() <= 2 / share + 1
