"""Test that sketches, samples and approximate neighbours stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from intake_analytics.plans.analysis.compliance import (
    sample_reports,
    stratified_report_sample,
)
from intake_analytics.plans.analysis.engagement import approx_active_members
from intake_analytics.plans.analysis.intake import approx_intake_quantiles
from intake_analytics.plans.foods.popularity import (
    approx_frequent_foods,
    estimate_frequent_names,
)
from intake_analytics.plans.history.sql import ENTRY_HISTORY, USER_DAYS
from intake_analytics.plans.weekly.report import build_current_report
from intake_analytics.plans.weekly.sql import EATEN_ON, WEEKLY_REPORT
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.helpers import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_user_estimates_are_within_five_percent(spark, folder):
    query = f"""
        SELECT {EATEN_ON} AS date, list(user_id) FROM foodlog_uploads
        WHERE user_id NOTNULL AND date NOTNULL GROUP BY 1"""
    users_by_day = dict(fetch_sql_rows(folder, query))
    rows = approx_active_members(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(day, len(ids)) for day, ids in users_by_day.items()],
    )
    for end_date, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            active_users = set().union(
                *(
                    users_by_day[day]
                    for day in users_by_day
                    if 0 <= (end_date - day).days < window_days
                )
            )
            assert estimate == pytest.approx(len(active_users), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    query = f"""
        SELECT goal, list(daily_calories ORDER BY daily_calories)
        FROM ({USER_DAYS}) JOIN (SELECT DISTINCT user_id, goal FROM members) USING (user_id)
        WHERE daily_calories NOTNULL GROUP BY 1"""
    calories_by_goal = dict(fetch_sql_rows(folder, query))
    rows = approx_intake_quantiles(spark, folder).collect()
    expected = [
        (goal, p, len(calories_by_goal[goal]))
        for goal in calories_by_goal
        for p in (5, 25, 50, 75, 95, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for goal, percentile, size, estimate in rows:
        assert (
            bisect_left(calories_by_goal[goal], estimate)
            <= (percentile + 0.5) / 100 * size + 1
        )
        assert (
            bisect_right(calories_by_goal[goal], estimate)
            >= (percentile - 0.5) / 100 * size - 1
        )


def test_finds_all_frequent_foods_with_bounded_count_error(spark, folder):
    query = """
        SELECT upload_date, food_item, count(*), sum(count(*)) OVER (PARTITION BY upload_date)
        FROM foodlog_uploads WHERE food_item NOTNULL GROUP BY 1, 2"""
    estimates = {
        row[:2]: row[2:] for row in approx_frequent_foods(spark, folder).collect()
    }
    for upload_date, name, count, total in fetch_sql_rows(folder, query):
        if estimate := estimates.pop((upload_date, name), None):
            assert count >= 0.004 * total
            assert estimate == (pytest.approx(count, abs=total / 1000), total)
        else:
            assert count < 0.005 * total
    assert not estimates


def test_sketch_retains_early_heavy_hitter_after_long_tail(spark):
    row_id = col("id")
    name = (
        when(row_id < 2500, "frequent")
        .when(row_id < 4499, "rare")
        .otherwise(F.hex(row_id))
    )
    uploads_df = spark.range(500_000).select(
        name.alias("food_item"), lit(1).alias("upload_date")
    )
    (row,) = estimate_frequent_names(uploads_df).collect()
    assert (row.food_item, row.estimated_rows) == (
        "frequent",
        pytest.approx(2500, abs=500),
    )


def test_samples_one_percent_of_each_stratum_with_weights(spark, folder):
    columns = "goal, goal_status, user_id, weekly_calorie_delta, feedback_message"
    report_rows = fetch_sql_rows(folder, f"SELECT {columns} FROM ({WEEKLY_REPORT})")
    rows = stratified_report_sample(spark, folder).collect()
    expected = [
        (*stratum, index + 1, size, size / math.ceil(size / 100))
        for stratum, size in Counter(row[:2] for row in report_rows).items()
        for index in range(math.ceil(size / 100))
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert Counter(row[:2] + row[5:] for row in rows) <= Counter(report_rows)


def test_seeded_sample_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    report_df = build_current_report(spark, awkward_dir)
    expected = sample_reports(report_df, 0.4).collect()
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_same_rows(
            sample_reports(report_df.repartition(7), 0.4).collect(), expected
        )
