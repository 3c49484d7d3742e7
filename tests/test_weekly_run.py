"""Test the weekly pipeline from CSV to insights with synthetic members and hand-computed values."""

import logging
import re
from datetime import date
from pathlib import Path

import pytest

from intake_analytics.plans.quality.profiles import raw_daily_total_profile
from intake_analytics.plans.weekly import tables
from intake_analytics.plans.weekly.ingestion import IngestSummary, ingest
from intake_analytics.plans.weekly.report import build_current_report
from intake_analytics.schemas import FOODLOG_SCHEMA, MEMBERS_SCHEMA
from intake_analytics.sources.deliveries import DeliveryError
from tests.compare import assert_same_rows
from tests.helpers import (
    member,
    write_lines,
)

MEMBER_LINES = (
    ",".join(MEMBERS_SCHEMA.names),
    "U1,30,male,80.0,180.0,weight_loss,moderate,2023-06-01",
    "U2,25,female,60.0,165.0,maintenance,sedentary,2023-07-15",
    "U3,40,male,90.0,,muscle_gain,,2022-11-30",
    "U4,50,male,70.0,175.0,weight_loss,light,2023-01-10",
)
# Portions are oversized so that six rows cover all three goal statuses.
LOG_LINES = (
    ",".join(FOODLOG_SCHEMA.names),
    "L1,U1,2024-01-01 08:00:00,breakfast,porridge,8200.0,400.0,1200.0,200.0",
    "L2,U1,2024-01-01 08:00:00,breakfast,porridge,9999.0,1.0,1.0,1.0",
    "L3,U1,2024-01-02 13:00:00,lunch,noodles,9000.0,400.0,1200.0,200.0",
    "L4,U2,2024-01-07 19:00:00,dinner,stew,13520.0,750.0,1500.0,500.0",
    "L5,U3,2024-01-03 16:00:00,snack,tea,10.9,0.0,0.0,0.0",
    "L6,U9,2024-01-04 13:00:00,lunch,soup,170.0,10.0,10.0,10.0",
)
LAYER_TABLES = [table for layer in tables.LAYERS.values() for table in layer]


def write_delivery(folder, member_lines=MEMBER_LINES, log_lines=LOG_LINES):
    return write_lines(folder / "members.csv", *member_lines), write_lines(
        folder / "log.csv", *log_lines
    )


def read_stored_rows(store, table):
    return store.read(table).drop("week_processed").collect()


def test_report_handles_high_precision_and_large_values(spark, tables):
    log_rows = [
        ("L", user, "2024-01-01 08:00:00", "lunch", "soup", calories, None, None, None)
        for user, calories in (("fine", 100.0499996), ("huge", 1e19))
    ]
    input_dir = tables(members=[member("fine"), member("huge")], foodlog_week=log_rows)
    high_precision_row, large_value_row = sorted(
        build_current_report(spark, input_dir).collect()
    )
    assert (
        high_precision_row.weekly_calories,
        high_precision_row.avg_daily_calories,
    ) == (100.0, 100.0)
    assert (large_value_row.weekly_calories, large_value_row.goal_status) == (
        1e19,
        "surplus",
    )
    assert f"({10**19} kcal/day" in large_value_row.feedback_message
    assert raw_daily_total_profile(spark, input_dir).first()[2:] == (100.0499996, 1e19)


def test_every_rejected_file_is_reported(store, tmp_path, caplog):
    for number in range(105):
        write_lines(tmp_path / f"in/{number}.csv", "user_id")
    with pytest.raises(
        DeliveryError, match="Refused 105 of .* and 95 more"
    ) as exc_info:
        ingest(store, tables.MEMBER_FEED, str(tmp_path / "in"), strict=True)
    assert exc_info.value.refused.count() == caplog.text.count("lacks age") == 105


def test_ingestion_reports_rejected_files_and_cast_failures(store, tmp_path, caplog):
    header = MEMBER_LINES[0] + ",app_build"
    write_lines(
        tmp_path / "in/a.csv",
        header,
        "007,34.5,NA,70,170,a,b,c,7.1",
        "8,34.0,m,1,2,a,b,c",
    )
    write_lines(
        tmp_path / "in/b.csv", "user_id,age,gender,height_cm,goal,join_date", "9,1"
    )
    with caplog.at_level(logging.INFO, "intake_analytics"):
        summary = ingest(store, tables.MEMBER_FEED, str(tmp_path / "in"))
    assert summary == IngestSummary(2, 2, {"age": 1, "gender": 1}, {"age": 1})
    assert "b.csv lacks weight_kg, activity_level" in caplog.text
    assert "raw.members.gender: 1 null (50.0%)" in caplog.text
    stored_df = store.read(tables.RAW_MEMBERS).select(
        "user_id", "age", "extra_columns.app_build"
    )
    assert_same_rows(stored_df.collect(), [("007", None, "7.1"), ("8", 34, None)])
