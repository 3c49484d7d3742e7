"""Test that jobs scanning the full log avoid map-side sorts and unnecessary shuffles."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark import SparkConf
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from intake_analytics.jobs import find_jobs
from intake_analytics.operators import dedup, spreading
from intake_analytics.plans.foods import portions
from intake_analytics.plans.history import erasure, foodlog
from intake_analytics.plans.weekly.report import get_staged_entries
from intake_analytics.schemas import FOODLOG_UPLOADS_SCHEMA
from intake_analytics.sources.partitions import unsorted_writes
from tests.compare import assert_same_rows
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    create_df,
    member,
    get_physical_plan,
    settings,
    make_submission,
)

JOBS = {job.__name__: job for job in find_jobs().values()}
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MONDAY = date(2024, 1, 8)
# Synthetic data: six users each log one shared food (soup) and one food unique to them.
LOG_ROWS = [
    (
        *make_submission(
            f"L{user}{day}{food}",
            f"u{user}",
            f"2024-01-0{day} 12:00:00",
            food,
            calories,
        ),
        MONDAY,
    )
    for user in range(6)
    for day in (1, 2)
    for food, calories in (("soup", 300.0 + 40 * user), (f"dish {user}", 500.0 + day))
]


@pytest.fixture
def folder(tables):
    return tables(
        members=[member("u0")],
        foodlog_uploads=LOG_ROWS,
        foodlog_week=[row[:-1] for row in LOG_ROWS],
    )


@pytest.fixture
def writes(monkeypatch):
    """Record each Parquet write's plan and concurrent writer limit (None if unpartitioned)."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        limit = (
            int(writer._spark.conf.get(OPEN_FILES_SETTING))
            if kwargs.get("partitionBy")
            else None
        )
        recorded_writes.append((get_physical_plan(writer._df), limit))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def test_erasure_writes_archive_without_sorting(spark, store, writes):
    rows = [
        (*row[:-1], MONDAY + timedelta(weeks=week))
        for row in LOG_ROWS
        for week in range(40)
    ]
    store.replace(
        erasure.ARCHIVE, create_df(spark, rows, FOODLOG_UPLOADS_SCHEMA).coalesce(1)
    )
    erasure.erase_users(store, create_df(spark, [("u0",)], "user_id string"))
    limits = [limit for _, limit in writes if limit is not None]
    assert len(limits) == 3 and all(limits)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    assert Counter(map(tuple, store.read(erasure.ARCHIVE).collect())) == Counter(
        row for row in rows if row[1] != "u0"
    )


def test_unsorted_writes_is_reentrant_and_respects_session_limit(spark):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 0
    other_session = spark.newSession()
    other_session.conf.set(OPEN_FILES_SETTING, 3)
    with unsorted_writes(other_session):
        assert other_session.conf.get(OPEN_FILES_SETTING) == "3"
    assert (
        spark.conf.get(OPEN_FILES_SETTING),
        other_session.conf.get(OPEN_FILES_SETTING),
    ) == ("0", "3")


def assert_single_shuffle_deduplication(*plans):
    """Assert one shuffle between scan and deduplication, with no map-side sort or aggregate."""
    dedup_count = 0
    for lines in map(str.splitlines, plans):
        for index, line in enumerate(lines):
            if "functions=[min(struct(" in line and "log_id" in line:
                subplan = "\n".join(lines[index:]).partition("Scan")[0]
                _, map_side_plan = subplan.split("Exchange hashpartitioning")
                assert "Sort" not in map_side_plan and "Aggregate" not in map_side_plan
                dedup_count += 1
    assert dedup_count


@pytest.mark.parametrize(
    "name",
    [
        "trusted_compliance",
        "unreliable_logger_detection",
        "foodlog_edit_upsert",
        "stream_over_target_alerts",
        "stream_daily_totals",
        "member_portion_factors",
        "stream_clean_entries",
        "daily_intake_vs_target_in_force",
        "status_transitions",
        "daily_totals",
        "late_row_restatement",
        "compliance_trend",
        "next_week_intake_forecast",
        "weekly_status_backfill",
        "rolling_intake",
        "weight_change_vs_intake",
    ],
)
def test_log_is_sorted_only_after_shuffle(spark, folder, writes, name):
    result_df = JOBS[name](spark, folder)
    assert_single_shuffle_deduplication(
        get_physical_plan(result_df), *(plan for plan, _ in writes)
    )


def test_deduplicate_handles_skewed_keys_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    row_id = col("id")
    user = when(row_id % 3 == 0, row_id).when(row_id % 3 == 1, -1)
    df = spark.range(30_000).select(
        user.alias("user"), when(row_id % 3 < 2, floor(row_id / 6)).alias("time"), "id"
    )
    keys = ["user", "time"]
    extra_aggs = [F.count("*").alias("copies")]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        deduplicated_df = dedup.deduplicate(
            df, keys, also=extra_aggs, mostly_unique=True
        )
        rows = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    expected = dedup.deduplicate(df, keys, also=extra_aggs).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    partition_sizes = Counter()
    for row in rows:
        partition_sizes[row.task] += row.copies
    hot_partition_size, *other_sizes = sorted(partition_sizes.values(), reverse=True)
    assert hot_partition_size == 10_000 and max(other_sizes) < 1500


def test_unreliable_logger_signals_reuse_one_shuffle(spark, folder, writes):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        JOBS["unreliable_logger_detection"](spark, folder)
    (signals_plan,) = (plan for plan, _ in writes if "clockwork_share" in plan)
    assert (
        signals_plan.count("FileScan") == 1
        and signals_plan.count("ReusedExchange") == 2
    )


def test_changed_days_are_shuffled_once_after_aggregation(spark, folder, writes):
    JOBS["stream_over_target_alerts"](spark, folder)
    (daily_totals_plan,) = (
        plan for plan, _ in writes if "Window" in plan and "daily_fat" in plan
    )
    assert daily_totals_plan.count("Exchange ") == 2


def test_portion_factors_do_not_depend_on_which_foods_are_broadcast(
    spark, monkeypatch, writes
):
    entries_df = create_df(spark, LOG_ROWS, FOODLOG_UPLOADS_SCHEMA)
    factors = []
    for broadcast_limit in (0, 3, 1000):
        monkeypatch.setattr(portions, "BROADCAST_FOODS", broadcast_limit)
        with settings(spark, CLUSTER_LIKE_SETTINGS):
            factors.append(
                portions.fit_portion_factors(entries_df, iterations=2).collect()
            )
    assert len(factors[0]) == 6
    assert_same_rows(factors[1], factors[0])
    assert_same_rows(factors[2], factors[0])
    last_plan_lines = writes[-1][0].splitlines()
    assert any(
        "BroadcastHashJoin [food_item" in line and "Inner" in line
        for line in last_plan_lines
    )


def test_single_upload_is_sorted_only_after_shuffle(spark, folder):
    assert_single_shuffle_deduplication(
        get_physical_plan(get_staged_entries(spark, folder))
    )


def get_shuffle_partition_counts(*plans):
    """Return the distinct partition counts of explicit repartitions in the plans."""
    return {
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", "\n".join(plans))
    }


@pytest.mark.parametrize(
    "filled, tasks", [(150, 150), (201, 200), (1000, 200), (1001, 1001)]
)
def test_caps_partition_count_at_bypass_threshold_unless_oversized(
    spark, monkeypatch, filled, tasks
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 200)
    df = spark.range(filled * 200).withColumn("key", floor(col("id") / 2))
    deduplicated_df = dedup.deduplicate(df, ["key"], mostly_unique=True)
    assert get_shuffle_partition_counts(get_physical_plan(deduplicated_df)) == {tasks}
    assert deduplicated_df.agg(F.count("*"), F.max(col("id") % 2)).first() == (
        filled * 100,
        0,
    )


@pytest.mark.parametrize(
    "job_name",
    [
        "unreliable_logger_detection",
        "trusted_compliance",
        "foodlog_edit_upsert",
        "stream_over_target_alerts",
        "stream_daily_totals",
        "member_portion_factors",
        "stream_clean_entries",
        "daily_intake_vs_target_in_force",
        "status_transitions",
        "daily_totals",
        "late_row_restatement",
        "compliance_trend",
        "next_week_intake_forecast",
        "weekly_status_backfill",
        "rolling_intake",
        "weight_change_vs_intake",
    ],
)
def test_large_log_shuffle_stays_within_bypass_threshold(
    spark, monkeypatch, folder, writes, job_name
):
    original_spread_of = spreading.Spread.of
    monkeypatch.setattr(
        spreading.Spread,
        "of",
        lambda *args: replace(original_spread_of(*args), tasks=40),
    )
    conf = SparkConf().set("spark.shuffle.sort.bypassMergeThreshold", "10")
    monkeypatch.setattr(spark.sparkContext, "getConf", lambda: conf)
    result_df = JOBS[job_name](spark, folder)
    assert get_shuffle_partition_counts(
        get_physical_plan(result_df), *(plan for plan, _ in writes)
    ) == {10}


def test_submission_versions_are_merged_with_single_sort(spark, store):
    upload_weeks = {
        "every": range(130),
        "once": [64],
        "edges": [0, 63, 64, 127, 128],
        "end": [63, 9],
    }
    rows = [
        (log_id, *LOG_ROWS[0][1:-1], MONDAY + timedelta(weeks=week))
        for log_id, weeks in upload_weeks.items()
        for week in weeks
    ]
    foodlog.upsert_submissions(
        store, create_df(spark, rows * 2, FOODLOG_UPLOADS_SCHEMA).coalesce(1)
    )
    latest_df = foodlog.read_submissions(store)
    plan = get_physical_plan(latest_df)
    assert plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan
    assert sorted(map(tuple, latest_df.collect())) == sorted(
        (
            log_id,
            *LOG_ROWS[0][1:-1],
            *(MONDAY + timedelta(weeks=agg_fn(weeks)) for agg_fn in (max, min)),
            len(weeks),
        )
        for log_id, weeks in upload_weeks.items()
    )
