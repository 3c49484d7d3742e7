"""Test that incremental streaming results match the batch SQL across restarts and failures."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, pmod, xxhash64

from intake_analytics.plans.history.foodlog import (
    HISTORY_KEY,
    merge_entries,
    upload_dates,
)
from intake_analytics.plans.weekly import tables
from intake_analytics.plans.weekly.cleaning import clean_members
from intake_analytics.plans.weekly.report import get_staged_members
from intake_analytics.plans.weekly.sql import COMPANY_INSIGHTS, WEEKLY_REPORT
from intake_analytics.schemas import (
    FOODLOG_SCHEMA,
    FOODLOG_UPLOADS_SCHEMA,
    MEMBERS_SCHEMA,
)
from intake_analytics.sources.tables import read_table, stream_parquet
from intake_analytics.streaming import entries, landing, monitor, sessions, sql, targets
from intake_analytics.streaming import weekly_arrivals as arrivals
from tests.compare import assert_matches_sql, assert_same_rows
from tests.helpers import (
    FailingStore,
    create_df,
    member,
    collect_rows,
    make_submission,
    write_lines,
)


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that writes each input batch and runs the stream.

    If ``fail_after_table`` is set, the last batch fails once after writing it and is retried.
    """

    def process_batches(run_stream, batches, fail_after_table=None):
        input_dir = str(tmp_path / "inbox")
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
            stream_df = stream_parquet(spark, input_dir, batch_df.schema)
            if fail_after_table and batch_df is batches[-1]:
                with pytest.raises(StreamingQueryException, match="PlannedFailure"):
                    run_stream(FailingStore(store, fail_after_table), stream_df)
            run_stream(store, stream_df)

    return process_batches


@pytest.fixture
def uploads(spark, awkward_dir):
    return read_table(spark, awkward_dir, "foodlog_uploads")


def split_by_hash(df):
    return [
        df.filter(pmod(xxhash64(*df.columns), lit(3)) == bucket) for bucket in range(3)
    ]


def split_chronologically(uploads):
    is_early_upload = col("upload_date") <= upload_dates(uploads)[1]
    return [uploads.filter(is_early_upload), uploads.filter(~is_early_upload)]


def test_clean_entries_are_written_exactly_once_and_never_updated(store, feed, uploads):
    first_batch, *later_batches = split_by_hash(uploads)
    feed(entries.keep_entries_clean, [first_batch])
    initial_rows = set(collect_rows(store.read(entries.CLEAN_ENTRIES)))
    feed(
        entries.keep_entries_clean,
        later_batches,
        fail_after_table=entries.CLEAN_ENTRIES,
    )
    stored_df = store.read(entries.CLEAN_ENTRIES)
    assert initial_rows < set(collect_rows(stored_df))
    expected_df = merge_entries(uploads).select(*HISTORY_KEY)
    assert_same_rows(stored_df.select(*HISTORY_KEY).collect(), expected_df.collect())


def test_daily_totals(store, feed, uploads, awkward_dir):
    feed(
        entries.keep_daily_totals,
        split_chronologically(uploads),
        fail_after_table=entries.LIVE_DAILY_TOTALS,
    )
    stored_df = store.read(entries.LIVE_DAILY_TOTALS).drop("week_start")
    assert_matches_sql(stored_df, awkward_dir, sql.LIVE_DAILY_TOTALS)


def test_daily_totals_handle_late_and_duplicate_uploads(spark, store, feed):
    def make_upload(day, food):
        row = make_submission("L", "a", "2024-01-01 12:00:00", food, 100.1)
        return create_df(spark, [(*row, date(2024, 1, day))], FOODLOG_UPLOADS_SCHEMA)

    feed(
        entries.keep_daily_totals,
        [make_upload(15, "tea"), make_upload(8, "cake"), make_upload(15, "tea")],
    )
    stored_df = store.read(entries.LIVE_DAILY_TOTALS)
    totals_df = stored_df.select("entries", "daily_calories", "last_upload_date")
    assert collect_rows(totals_df) == [(2, 200.2, date(2024, 1, 15))]


@pytest.mark.parametrize(
    ("follow", "table"),
    [
        (entries.keep_daily_totals, entries.LIVE_DAILY_TOTALS),
        (sessions.keep_sessions_current, sessions.SESSIONS),
    ],
)
def test_late_entry_writes_only_affected_day_or_session(
    spark, store, feed, follow, table
):
    timestamps = [
        f"2024-01-0{day} {time_of_day}:00"
        for day in "123"
        for time_of_day in ("12:00", "12:50")
    ]
    on_time_rows = [
        (*make_submission("L", user, ts), date(2024, 1, 8))
        for user in "ab"
        for ts in timestamps
    ]
    late_rows = [(*make_submission("L", "a", "2024-01-02 12:10:00"), date(2024, 1, 15))]
    feed(
        follow,
        [
            create_df(spark, rows, FOODLOG_UPLOADS_SCHEMA)
            for rows in (on_time_rows, late_rows)
        ],
    )
    (written_row,) = store.read_batch(table, 1).collect()
    assert (written_row.user_id, written_row[1].day) == (
        "a",
        2,
    ) and written_row in store.read(table).collect()


def make_alert_runner(members_df):
    return lambda store, stream_df: entries.generate_alerts(
        store, members_df, stream_df
    )


def test_alerts(spark, store, feed, uploads, awkward_dir):
    feed(
        make_alert_runner(get_staged_members(spark, awkward_dir)),
        split_chronologically(uploads),
        entries.ALERTS,
    )
    assert_matches_sql(store.read(entries.ALERTS), awkward_dir, sql.OVER_TARGET_ALERTS)


def test_late_entry_triggers_alert_that_is_never_updated_or_retracted(
    spark, store, feed
):
    mondays = [date(2024, 1, day) for day in (8, 15, 22, 29)]
    rows = [
        (*make_submission("L", "a", "2024-01-01 12:00:00", str(kcal), kcal), monday)
        for kcal, monday in zip([3160.3, 0.1, -2000.0, 3000.0], mondays)
    ]
    members_df = clean_members(create_df(spark, [member("a")], MEMBERS_SCHEMA))
    feed(
        make_alert_runner(members_df), [create_df(spark, rows, FOODLOG_UPLOADS_SCHEMA)]
    )
    expected = [("a", date(2024, 1, 1), mondays[1], 3160.4, 2873)]
    assert collect_rows(store.read(entries.ALERTS)) == expected


def test_hourly_quality(spark, store, feed, awkward_dir):
    batches = split_by_hash(read_table(spark, awkward_dir, "foodlog_week"))
    feed(monitor.keep_hourly_quality, batches, fail_after_table=monitor.HOURLY_QUALITY)
    assert_matches_sql(
        store.read(monitor.HOURLY_QUALITY), awkward_dir, sql.HOURLY_QUALITY
    )


def test_backlog_is_processed_in_size_limited_micro_batches(
    spark, store, tmp_path, awkward_dir
):
    input_dir = str(tmp_path / "inbox")
    read_table(spark, awkward_dir, "foodlog_week").repartition(3).write.parquet(
        input_dir
    )
    monitor.keep_hourly_quality(
        store, stream_parquet(spark, input_dir, FOODLOG_SCHEMA, batch_bytes=1)
    )
    commits_dir = Path(store.checkpoint_path(monitor.HOURLY_QUALITY.name), "commits")
    assert len(list(commits_dir.glob("[0-9]"))) == 3
    assert_matches_sql(
        store.read(monitor.HOURLY_QUALITY), awkward_dir, sql.HOURLY_QUALITY
    )


def test_current_targets(spark, store, feed, awkward_dir):
    def run_stream(store, stream_df):
        targets.upsert_current_targets(
            store, read_table(spark, awkward_dir, "members"), stream_df
        )

    batches = split_by_hash(read_table(spark, awkward_dir, "member_updates"))
    feed(run_stream, batches, fail_after_table=targets.CURRENT_TARGETS)
    stored_df = store.read(targets.CURRENT_TARGETS)
    assert_matches_sql(stored_df, awkward_dir, sql.CURRENT_TARGETS)


def test_eating_sessions(spark, store, feed, awkward_dir):
    batches = split_by_hash(read_table(spark, awkward_dir, "foodlog_week"))
    feed(sessions.keep_sessions_current, batches, fail_after_table=sessions.SESSIONS)
    stored_df = store.read(sessions.SESSIONS).drop("week_start")
    assert_matches_sql(stored_df, awkward_dir, sql.EATING_SESSIONS)


def test_late_rows_merge_and_extend_sessions_across_week_boundary(spark, store, feed):
    def make_batch(*meals):
        return create_df(
            spark,
            [make_submission("L", "a", ts, food) for ts, food in meals],
            FOODLOG_SCHEMA,
        )

    batches = [
        make_batch(("2024-01-07 23:20:00", "tea"), ("2024-01-08 00:20:00", "tea")),
        make_batch(("2024-01-07 23:50:00", "cake"), ("2024-01-08 00:50:00", None)),
        make_batch(("2024-01-08 01:20:00", "cake"), ("2024-01-08 01:50:01", "tea")),
    ]
    feed(sessions.keep_sessions_current, batches)
    new_session_ts = datetime(2024, 1, 8, 1, 50, 1)
    assert_same_rows(
        store.read(sessions.SESSIONS).drop("week_start", "user_id").collect(),
        [
            (datetime(2024, 1, 7, 23, 20), datetime(2024, 1, 8, 1, 20), 5, 2),
            (new_session_ts, new_session_ts, 1, 1),
        ],
    )


def test_files_are_ingested_once_and_rejected_file_does_not_stop_stream(
    store, tmp_path
):
    # Synthetic CSV lines; one is intentionally malformed.
    input_dir = tmp_path / "inbox"
    header = ",".join(FOODLOG_SCHEMA.names)
    write_lines(input_dir / "file_id=7/a.csv", header, "L1,a", "L1,a", 'L2,"a')
    write_lines(input_dir / "file_id=8/b.csv", "log_id", "L3")
    landing.ingest_files(store, str(input_dir))
    write_lines(
        input_dir / "c.csv", ",".join(FOODLOG_SCHEMA.names[::-1]), "1,2,3,12g,,,,a,L4"
    )
    with pytest.raises(StreamingQueryException, match="PlannedFailure"):
        landing.ingest_files(FailingStore(store, landing.LANDING), str(input_dir))
    for _ in range(2):
        landing.ingest_files(store, str(input_dir))
    ingested_df = store.read(landing.LANDING).select(
        "file_id", "log_id", "calories", "fat_g"
    )
    assert_same_rows(
        ingested_df.collect(), [(7, "L1", None, None)] * 2 + [(None, "L4", None, 1.0)]
    )
    quarantined_df = store.read(landing.LANDING_QUARANTINE).select("line")
    assert_same_rows(quarantined_df.collect(), [('L2,"a',), ("log_id",), ("L3",)])


def scope_query_to_upload(query, upload_date):
    upload_query = f"""
        SELECT * EXCLUDE (upload_date) FROM foodlog_uploads WHERE upload_date = '{upload_date}'"""
    return f"WITH foodlog_week AS ({upload_query}) SELECT * FROM ({query})"


def test_each_upload_is_processed_once_and_latest_report_is_retained(
    spark, store, tmp_path, uploads, awkward_dir
):
    members_df = read_table(spark, awkward_dir, "members")
    input_dir = str(tmp_path / "inbox")
    first_date, late_arriving_date, *remaining_dates = dates = upload_dates(uploads)

    def write_uploads(*batch_dates):
        batch_df = uploads.filter(col("upload_date").isin(*batch_dates))
        batch_df.write.mode("append").partitionBy("upload_date").parquet(input_dir)

    write_uploads(first_date, *remaining_dates)
    with pytest.raises(StreamingQueryException, match="PlannedFailure"):
        arrivals.process_uploads(
            FailingStore(store, arrivals.INSIGHTS_BY_UPLOAD, 2), members_df, input_dir
        )
    assert arrivals.get_completed_uploads(store) == {first_date}
    is_first_upload = col("upload_date") == first_date
    initial_rows = (
        store.read(arrivals.INSIGHTS_BY_UPLOAD).filter(is_first_upload).collect()
    )
    arrivals.process_uploads(store, members_df, input_dir)
    write_uploads(late_arriving_date)
    arrivals.process_uploads(store, members_df, input_dir)

    insights_df = store.read(arrivals.INSIGHTS_BY_UPLOAD)
    assert set(initial_rows) < set(insights_df.collect())
    for day in dates:
        upload_insights_df = insights_df.filter(col("upload_date") == day).drop(
            "upload_date"
        )
        assert_matches_sql(
            upload_insights_df,
            awkward_dir,
            scope_query_to_upload(COMPANY_INSIGHTS, day),
        )
    assert_matches_sql(
        store.read(tables.REPORT),
        awkward_dir,
        scope_query_to_upload(WEEKLY_REPORT, dates[-1]),
    )


@pytest.mark.parametrize("bad_file", ["a", "z"])
def test_upload_is_rejected_when_any_file_has_missing_columns(
    spark, store, tmp_path, bad_file
):
    input_dir = str(tmp_path / "inbox")
    partition_dir = tmp_path / "inbox/upload_date=2024-01-08"
    partition_dir.mkdir(parents=True)
    null_table = create_df(
        spark, [(None,) * len(FOODLOG_SCHEMA)], FOODLOG_SCHEMA
    ).toArrow()
    pq.write_table(null_table, partition_dir / "m.parquet")
    pq.write_table(
        null_table.drop_columns(["user_id", "fat_g"]),
        partition_dir / f"{bad_file}.parquet",
    )
    error_pattern = f"Refused 1 of .*/{bad_file}.parquet lacks user_id, fat_g"
    with pytest.raises(StreamingQueryException, match=error_pattern):
        arrivals.process_uploads(
            store, create_df(spark, [member("a")], MEMBERS_SCHEMA), input_dir
        )
    assert not arrivals.get_completed_uploads(store)
