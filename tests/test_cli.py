"""End-to-end CLI tests, from data generation to report queries, plus edge cases for every job."""

import csv
import json
from pathlib import Path

import pytest

from intake_analytics.cli import main
from intake_analytics.jobs import describe, find_jobs
from intake_analytics.plans.quality.profiles import audit_run
from intake_analytics.plans.weekly.tables import RAW_FOODLOG, RAW_MEMBERS, REPORT
from intake_analytics.schemas import FOODLOG_SCHEMA, MEMBERS_SCHEMA
from intake_analytics.streaming.weekly_arrivals import QUARANTINE_BY_UPLOAD
from tests.helpers import (
    member,
    collect_rows,
    get_selected_jobs,
    run_concurrently,
    make_submission,
    write_lines,
)

ONE_ROW_JOBS = {
    "range_profile",
    "raw_daily_total_profile",
    "raw_mismatch_rate",
    "run_audit",
}


def test_weekly_pipeline_runs_end_to_end_on_generated_data(store, tmp_path, capsys):
    def run_cli(command, *args):
        assert main([command, "--store", store.root, *map(str, args)]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    assert main(["generate", "--folder", str(tmp_path), "--size", "500"]) == 0
    run_cli(
        "run",
        "--members",
        tmp_path / "members",
        "--foodlog",
        tmp_path / "foodlog",
        "--strict",
    )

    audit = audit_run(store.read(RAW_MEMBERS), store.read(RAW_FOODLOG)).first()
    assert (audit.heights_filled, audit.activity_filled) == (10, 10)
    assert audit.duplicates_removed == audit.staged_log_rows // 100
    assert 7 < audit.mismatches_pct < 10
    assert run_cli("audit") == [audit.asDict()]
    (realism,) = run_cli("realism")
    assert (realism["heights_missing"], realism["user_days"]) == (10, 3500)
    assert realism["duplicate_rows"] == audit.duplicates_removed
    comparison = run_cli(
        "compare", "--members", tmp_path / "members", "--foodlog", tmp_path / "foodlog"
    )
    assert comparison == [
        {"source": source} | realism for source in ("current", "delivered")
    ]
    run_cli("run", "--resume")

    assert [
        row["days_logged"] for row in run_cli("member", "--user-id", "U000007")
    ] == [7]
    assert [row["user_id"] for row in run_cli("page", "--offset", 498)] == [
        "U000499",
        "U000500",
    ]
    assert sum(row["total_users"] for row in run_cli("insights")) == 500
    run_cli("export", "--folder", tmp_path, "--single-file")
    (export_path,) = tmp_path.glob("weekly_report/*.csv")
    assert len(list(csv.DictReader(export_path.read_text().splitlines()))) == 500


def test_watch_builds_report_from_csv_uploads(store, tmp_path):
    # Use a synthetic member and one deliberately malformed CSV line.
    member_line = ",".join(map(str, member("a")))
    members_path = write_lines(
        tmp_path / "members.csv", ",".join(MEMBERS_SCHEMA.names), member_line
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    command = [
        "watch",
        "--store",
        store.root,
        "--members",
        members_path,
        "--inbox",
        str(inbox),
    ]
    assert main(command) == 0

    meal_line = ",".join(map(str, make_submission("L1", "a", "2024-01-01 12:00:00")))
    write_lines(
        inbox / "upload_date=2024-01-08/log.csv",
        ",".join(FOODLOG_SCHEMA.names),
        meal_line,
        'L2,"a',
    )
    assert main(command) == 0
    assert collect_rows(store.read(REPORT).select("user_id", "weekly_calories")) == [
        ("a", 400.0)
    ]
    assert collect_rows(store.read(QUARANTINE_BY_UPLOAD).select("line")) == [('L2,"a',)]


@pytest.mark.parametrize("command", ["stage", "aggregate", "insights", "publish"])
def test_command_fails_with_message_when_input_layer_is_missing(store, caplog, command):
    assert main([command, "--store", store.root]) == 1
    assert "absent or unfinished" in caplog.text


def test_jobs_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert describe(find_jobs()["raw_mismatch_rate"]) in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "job",
                "raw_mismatch_rate",
                "--tables",
                sample_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []


def test_job_state_persists_across_runs_in_named_store(store, awkward_dir, tmp_path):
    def run_erasure_job(run_name):
        options = [
            "--tables",
            awkward_dir,
            "--store",
            store.root,
            "--output",
            str(tmp_path / run_name),
        ]
        assert main(["job", "closed_account_erasure", *options]) == 0
        return sum(
            row.rows_erased for row in store.spark.read.parquet(options[-1]).collect()
        )

    assert run_erasure_job("first") > 0
    assert run_erasure_job("second") == 0


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_concurrently(
        lambda job: job(spark, empty_dir).collect(), get_selected_jobs(request)
    )


@pytest.mark.parametrize("job", find_jobs().values(), ids=list(find_jobs()))
def test_every_job_handles_empty_tables(on_empty, job):
    assert len(on_empty[job].result()) == (job.__name__ in ONE_ROW_JOBS)
