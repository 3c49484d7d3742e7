"""Test that history tables stay consistent across incremental loads, reruns and failures."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from intake_analytics.plans.history import erasure, foodlog, members, sql, weekly_status
from intake_analytics.plans.weekly.report import get_staged_members
from intake_analytics.schemas import FOODLOG_UPLOADS_SCHEMA, MEMBER_UPDATES_SCHEMA
from intake_analytics.sources.tables import read_table
from tests.awkward import FIRST_MONDAY
from tests.compare import assert_matches_sql, assert_same_rows
from tests.helpers import (
    FailingStore,
    PlannedFailure,
    create_df,
    get_physical_plan,
    make_submission,
)

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (8, 15, 22))


@pytest.fixture
def uploads(spark, awkward_dir):
    return read_table(spark, awkward_dir, "foodlog_uploads")


def list_partition_files(store, table, partition_value):
    return sorted(Path(store.path(table)).glob(f"**/*={partition_value}/*.parquet"))


def test_merge_resumes_after_failure_and_is_idempotent(store, uploads, awkward_dir):
    with pytest.raises(PlannedFailure):
        foodlog.merge_uploads(
            FailingStore(store, foodlog.HISTORY, nth=2), uploads, per_step=1
        )
    assert foodlog.merge_uploads(store, uploads, per_step=1) > 0
    assert foodlog.merge_uploads(store, uploads) == 0
    history_df = store.read(foodlog.HISTORY).drop("week_start")
    assert_matches_sql(history_df, awkward_dir, sql.ENTRY_HISTORY)


def test_upload_is_marked_processed_only_after_successful_run(store, uploads):
    def process_new_uploads(df, fail=False):
        with foodlog.new_uploads(store, foodlog.HISTORY, df) as new_df:
            if fail:
                raise PlannedFailure
            return foodlog.upload_dates(new_df)

    first_date, *later_dates = foodlog.upload_dates(uploads)
    assert process_new_uploads(uploads.filter(col("upload_date") == first_date)) == [
        first_date
    ]
    with pytest.raises(PlannedFailure):
        process_new_uploads(uploads, fail=True)
    assert process_new_uploads(uploads) == later_dates
    assert process_new_uploads(uploads) == []


def test_upsert_is_order_independent_and_idempotent(store, uploads, awkward_dir):
    dates = foodlog.upload_dates(uploads)
    for index in (3, 0, 4, 1, 3, 2, 0):
        foodlog.upsert_submissions(
            store, uploads.filter(col("upload_date") == dates[index])
        )
    assert_matches_sql(
        foodlog.read_submissions(store), awkward_dir, sql.LATEST_SUBMISSIONS
    )
    missing_id_df = store.read(foodlog.SUBMISSIONS_WITHOUT_ID)
    assert_same_rows(
        missing_id_df.collect(), uploads.filter("log_id IS NULL").collect()
    )


def test_edit_supersedes_old_version_without_rewriting_partition(spark, store):
    original_rows = [
        (*make_submission("L1", "a", None), FIRST),
        (*make_submission("L2", "a", None), SECOND),
    ]
    edited_row = (*make_submission("L1", "a", None, food_item=None), THIRD)
    foodlog.upsert_submissions(
        store, create_df(spark, original_rows, FOODLOG_UPLOADS_SCHEMA)
    )
    files_before = list_partition_files(store, foodlog.SUBMISSIONS, FIRST)
    foodlog.upsert_submissions(
        store, create_df(spark, [edited_row], FOODLOG_UPLOADS_SCHEMA)
    )
    assert (
        files_before
        and list_partition_files(store, foodlog.SUBMISSIONS, FIRST) == files_before
    )
    expected = [(*edited_row, FIRST, 2), (*original_rows[1], SECOND, 1)]
    assert_same_rows(foodlog.read_submissions(store).collect(), expected)


def test_stale_and_replayed_updates_do_not_overwrite_newer_ones(
    spark, store, awkward_dir
):
    updates_df = read_table(spark, awkward_dir, "member_updates")
    is_recent = col("changed_at").cast("date") > FIRST_MONDAY + timedelta(days=20)
    initial_df = members.initial_profiles(read_table(spark, awkward_dir, "members"))
    for batch_df in (
        updates_df.filter(is_recent),
        updates_df.filter(~is_recent),
        initial_df,
        updates_df.filter(~is_recent),
    ):
        members.apply_updates(store, batch_df)
    assert_matches_sql(members.read_profiles(store), awkward_dir, sql.CURRENT_PROFILES)


CLOSED_ACCOUNTS = [("gone",), ("Gone",)]
ARCHIVED_ROWS = [
    (*make_submission("L1", user, None), upload_date)
    for user, upload_date in [
        ("gone", FIRST),
        ("gone", FIRST),
        ("gone", SECOND),
        (None, SECOND),
    ]
    + [("Gone", SECOND), ("stays", THIRD), ("stays", THIRD)]
]


def test_erasure_rewrites_only_affected_partitions(spark, store):
    store.replace(
        erasure.ARCHIVE, create_df(spark, ARCHIVED_ROWS, FOODLOG_UPLOADS_SCHEMA)
    )
    files_before = list_partition_files(store, erasure.ARCHIVE, THIRD)
    audit_df = erasure.erase_users(
        store, create_df(spark, [("gone",), ("other",)], "user_id string")
    )
    expected = [(FIRST, 2, 2, 0, 1), (SECOND, 3, 1, 2, 1), (THIRD, 2, 0, 2, 0)]
    assert_same_rows(audit_df.collect(), expected)
    assert (
        files_before
        and list_partition_files(store, erasure.ARCHIVE, THIRD) == files_before
    )


@pytest.mark.parametrize("nth_write", [1, 2])
def test_erasure_retry_preserves_unrelated_rows(spark, store, nth_write):
    store.replace(
        erasure.ARCHIVE, create_df(spark, ARCHIVED_ROWS, FOODLOG_UPLOADS_SCHEMA)
    )
    closed_df = create_df(spark, [("gone",)], "user_id string")
    with pytest.raises(PlannedFailure):
        erasure.erase_users(FailingStore(store, erasure.ARCHIVE, nth_write), closed_df)
    erasure.erase_users(store, closed_df)
    assert_same_rows(store.read(erasure.ARCHIVE).collect(), ARCHIVED_ROWS[3:])


@pytest.mark.parametrize("nth_write", [1, 2])
def test_erasure_after_failure_removes_accounts_from_all_files(spark, store, nth_write):
    store.replace(
        erasure.ARCHIVE, create_df(spark, ARCHIVED_ROWS, FOODLOG_UPLOADS_SCHEMA)
    )
    first_closed_df, all_closed_df = (
        create_df(spark, accounts, "user_id string")
        for accounts in (CLOSED_ACCOUNTS[:1], CLOSED_ACCOUNTS)
    )
    with pytest.raises(PlannedFailure):
        erasure.erase_users(
            FailingStore(store, erasure.ARCHIVE, nth_write), first_closed_df
        )
    erasure.erase_users(store, all_closed_df)
    files = [str(file) for file in Path(store.root).rglob("*.parquet")]
    users = spark.read.schema("user_id string").parquet(*files).collect()
    assert {user for (user,) in users} == {None, "stays"}


def test_ingests_late_arriving_file_without_restoring_erased_users(
    spark, store, tmp_path
):
    def append_rows(table, rows, schema):
        create_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/{table}.parquet", mode="append"
        )

    jobs = foodlog.foodlog_history_merge, foodlog.foodlog_edit_upsert
    for users, change_type, expected_count in (
        ("ab", "close", 2),
        ("c", "register", 3),
    ):
        log_rows = [
            (*make_submission(f"L-{user}", user, None), FIRST) for user in users
        ]
        append_rows("foodlog_uploads", log_rows, FOODLOG_UPLOADS_SCHEMA)
        change = (expected_count, "a", datetime(2024, 1, 9), change_type, *[None] * 7)
        append_rows("member_updates", [change], MEMBER_UPDATES_SCHEMA)
        assert [job(spark, str(tmp_path), store).count() for job in jobs] == [
            expected_count
        ] * 2
        erasure.closed_account_erasure(spark, str(tmp_path), store)
    assert {row.user_id for row in store.read(erasure.ARCHIVE).collect()} == {"b", "c"}


def test_single_week_read_prunes_stored_history_partitions(spark, store, awkward_dir):
    entries_df = foodlog.archived_entries(spark, awkward_dir, store)
    week_df = entries_df.filter(col("week_start") == FIRST_MONDAY)
    plan = get_physical_plan(
        weekly_status.compute_weekly_status(
            get_staged_members(spark, awkward_dir), week_df
        )
    )
    assert (
        "PartitionFilters: [isnotnull(week_start" in plan
        and "foodlog_uploads" not in plan
    )
    backfilled_df = weekly_status.weekly_status_backfill(
        spark, awkward_dir, store, FIRST_MONDAY
    )
    week_query = (
        f"SELECT * FROM ({sql.WEEKLY_STATUS}) WHERE week_start = '{FIRST_MONDAY}'"
    )
    assert_matches_sql(backfilled_df, awkward_dir, week_query)


def test_rebuilding_one_week_replaces_only_that_week(
    spark, store, uploads, awkward_dir
):
    members_df = get_staged_members(spark, awkward_dir)
    entries_df = foodlog.merge_entries(uploads)
    weekly_status.rebuild_weekly_status(store, members_df, entries_df)

    weekly_status.rebuild_weekly_status(
        store, members_df, entries_df.limit(0), FIRST_MONDAY
    )
    other_weeks_query = (
        f"SELECT * FROM ({sql.WEEKLY_STATUS}) WHERE week_start <> '{FIRST_MONDAY}'"
    )
    assert_matches_sql(
        store.read(weekly_status.WEEKLY_STATUS), awkward_dir, other_weeks_query
    )

    weekly_status.rebuild_weekly_status(store, members_df, entries_df, FIRST_MONDAY)
    assert_matches_sql(
        store.read(weekly_status.WEEKLY_STATUS), awkward_dir, sql.WEEKLY_STATUS
    )
    with pytest.raises(ValueError, match="Monday"):
        weekly_status.rebuild_weekly_status(
            store, members_df, entries_df, FIRST_MONDAY + timedelta(days=1)
        )
