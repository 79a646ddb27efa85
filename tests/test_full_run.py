"""Tests for the end-to-end batch job's outputs and metrics, and for the command-line interface."""

from datetime import date

import pytest

from shelfgraph import cli
from shelfgraph.jobs import full_run
from shelfgraph.jobs.filtering_sql import DATASET_STATS
from shelfgraph.jobs.registry import discover_jobs
from shelfgraph.jobs.shared_sql import DELIVERED_BOOKS, DELIVERED_RATINGS
from tests.comparing import (
    assert_job_matches_sql,
    fetch_rows,
    read_csv_files,
    collect_rows,
)
from tests.stopping import Stopped, stop

HEADERS = {
    "top_books": ["isbn", "title", "author", "pagerank"],
    "top_users": ["user_id", "pagerank"],
    "recommendations": [
        "target_user_id",
        "isbn",
        "title",
        "author",
        "avg_rating",
        "rating_count",
    ],
}


def test_rerun_after_failure_writes_outputs_and_metrics_without_duplicates(
    spark, small_data, tmp_path, monkeypatch, reported, caplog
):
    job = full_run.rank_and_recommend_run
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(full_run, "save_top_users", stop)
        job(spark, small_data, output_dir=output_dir)
    result_df = assert_job_matches_sql(job, spark, small_data, output_dir=output_dir)

    rows_by_output = {
        name: [row for row in collect_rows(result_df) if row[0] == name]
        for name in HEADERS
    }
    for name, header in HEADERS.items():
        (lines,) = read_csv_files(tmp_path / name)
        assert (lines[0], len(lines) - 1) == (header, len(rows_by_output[name]))

    metrics = reported()
    stats_sql = f"WITH ratings AS ({DELIVERED_RATINGS}), books AS ({DELIVERED_BOOKS}) {DATASET_STATS}"
    count_names = ("total_books", "total_ratings", "filtered_ratings", "popular_books")
    assert [tuple(metrics[name] for name in count_names)] == fetch_rows(
        small_data, stats_sql
    )
    [(num_targets,)] = fetch_rows(
        small_data, "SELECT count(DISTINCT user_id) FROM target_list"
    )
    assert metrics["targets_asked"] == num_targets
    assert metrics["targets_served"] == len(
        {row[1] for row in rows_by_output["recommendations"]}
    )
    assert metrics["recommendations"] == len(rows_by_output["recommendations"])
    for stage in ("loading", "filtering", "ranking", "recommending"):
        assert 0 < metrics[f"{stage}_seconds"] < metrics["total_seconds"]

    logged_rows = [
        record.figures
        for record in caplog.records
        if "avg_rating" in getattr(record, "figures", {})
    ]
    expected_order = sorted(
        (row[1], -row[5]) for row in rows_by_output["recommendations"]
    )
    assert [
        (row["target_user_id"], -row["avg_rating"]) for row in logged_rows
    ] == expected_order[:20]


def test_every_job_has_cli_command_and_description():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        assert job.__doc__ and parser.parse_args([name, "tables"]).job is job


def test_cli_options_are_parsed_as_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    kwargs = cli.get_job_kwargs(
        parse_args(
            [
                "rank_and_recommend_run",
                "tables",
                "--targets",
                "7",
                "8",
                "--reset",
                "0.2",
            ]
        )
    )
    assert kwargs["targets"] == ["7", "8"] and kwargs[
        "settings"
    ] == full_run.RunSettings(reset=0.2)
    assert parse_args(
        ["weekly_rank_history", "tables", "--redo", "2025-03-10"]
    ).redo == [date(2025, 3, 10)]


def test_cli_command_saves_result_and_reports_metrics(
    spark, small_data, tmp_path, reported
):
    argv = [
        "filter_ratings",
        small_data,
        "--min-ratings",
        "9",
        "--save-to",
        f"{tmp_path}/result",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    saved_rows = collect_rows(spark.read.parquet(f"{tmp_path}/result"))
    assert min(rating_count for *_, rating_count in saved_rows) >= 9
    assert reported() == {
        "filtered_ratings": len(saved_rows),
        "popular_books": len({row[0] for row in saved_rows}),
    }
