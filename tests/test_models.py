"""Model job tests: holdout accuracy against a baseline, data leakage and edge cases."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from intake_analytics.plans.analysis.intake import daily_weigh_ins
from intake_analytics.plans.foods.popularity import frequent_food_sets
from intake_analytics.plans.history.foodlog import merge_entries
from intake_analytics.plans.history.members import latest_changes
from intake_analytics.plans.history.sql import ENTRY_HISTORY
from intake_analytics.plans.models import imputation, outlook, reliability
from intake_analytics.plans.weekly.report import build_insights, build_current_report
from intake_analytics.plans.weekly.sql import STAGED_FOODLOG
from intake_analytics.schemas import MEAL_TYPES
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.helpers import member, make_submission

LATEST_UPLOAD_SQL = "(SELECT max(upload_date) FROM foodlog_uploads)"
PREVIOUS_UPLOAD_SQL = f"(SELECT max(upload_date) FROM foodlog_uploads WHERE upload_date < {LATEST_UPLOAD_SQL})"


def is_held_out(user_id):
    return (user_id or "").endswith(("0", "5"))


def test_height_model_outperforms_gender_mean_baseline(spark, large_dir):
    predictions = imputation.height_imputation_model(spark, large_dir).toPandas()
    valid = predictions[predictions.height_cm.between(120, 230)]
    train = valid[~valid.held_out]
    test = valid[valid.held_out]
    baseline = test.gender.map(train.groupby("gender").height_cm.mean()).fillna(
        train.height_cm.mean()
    )
    error = np.linalg.norm(test.predicted_height_cm - test.height_cm)
    assert len(test) >= 500 and error <= 0.95 * np.linalg.norm(
        baseline - test.height_cm
    )


def test_height_model_predicts_all_rows_without_holdout_leakage(spark, tables):
    members = generate_edge_case_tables()["members"]
    altered_members = [
        (*row[:4], 229.0, *row[5:]) if is_held_out(row[0]) else row for row in members
    ]
    rows, altered_rows = (
        imputation.height_imputation_model(spark, tables(members=input_rows)).collect()
        for input_rows in (members, altered_members)
    )
    assert len(rows) == len(members)
    for row in rows:
        assert 120 <= row.predicted_height_cm <= 230 and row.held_out == is_held_out(
            row.user_id
        )
        assert row.filled_height_cm == (row.height_cm or row.predicted_height_cm)
    assert_same_rows(
        [(row[0], row[6]) for row in altered_rows], [(row[0], row[6]) for row in rows]
    )


def test_meal_classifier_meets_holdout_accuracy_threshold(spark, large_dir):
    predictions = imputation.meal_type_classifier(spark, large_dir).toPandas()
    test = predictions[predictions.held_out & predictions.meal_type.isin(MEAL_TYPES)]
    assert (
        len(test) >= 1000
        and (test.predicted_meal_type == test.meal_type).mean() >= 0.92
    )


def test_meal_classifier_labels_all_rows_without_holdout_leakage(
    spark, awkward_dir, tables
):
    log = generate_edge_case_tables()["foodlog_week"]
    altered_log = [
        (*row[:3], "snack", *row[4:]) if is_held_out(row[1]) else row for row in log
    ]
    rows, altered_rows = (
        imputation.meal_type_classifier(spark, data_dir).collect()
        for data_dir in (awkward_dir, tables(foodlog_week=altered_log))
    )
    entries_sql = f"SELECT log_id, user_id, timestamp, food_item, meal_type FROM ({STAGED_FOODLOG})"
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(awkward_dir, entries_sql)
    )
    for *_, label, _, predicted, filled in rows:
        assert predicted in MEAL_TYPES and filled == (
            label if label in MEAL_TYPES else predicted
        )
    assert_same_rows(
        *(
            [row for row in result if not row.held_out]
            for result in (altered_rows, rows)
        )
    )


def test_lapse_prediction_meets_auc_and_calibration_thresholds(spark, large_dir):
    predictions = outlook.lapse_prediction(spark, large_dir).toPandas()
    lapsed, retained = (
        predictions.lapse_probability[predictions.lapsed == label].to_numpy()
        for label in (1, 0)
    )
    assert (np.sign(lapsed[:, None] - retained).mean() + 1) / 2 >= 0.75
    assert predictions.lapse_probability.mean() == pytest.approx(
        predictions.lapsed.mean(), abs=0.03
    )


def test_intake_forecast_outperforms_previous_week_baseline(spark, large_dir):
    forecasts = outlook.next_week_intake_forecast(spark, large_dir).toPandas()
    errors = forecasts[["forecast_calories", "previous_calories"]].sub(
        forecasts.actual_calories, axis=0
    )
    forecast_error, baseline_error = errors.abs().median()
    assert forecast_error <= 0.95 * baseline_error


def test_outlook_jobs_cover_all_active_users(spark, source_dir):
    active_users_sql = f"""
        SELECT user_id, max(upload_date) < {LATEST_UPLOAD_SQL} FROM foodlog_uploads WHERE user_id NOTNULL
        GROUP BY 1 HAVING bool_or(upload_date = {PREVIOUS_UPLOAD_SQL})"""
    lapses = outlook.lapse_prediction(spark, source_dir).collect()
    assert_same_rows(
        [row[:2] for row in lapses], fetch_sql_rows(source_dir, active_users_sql)
    )
    assert all(0 <= row.lapse_probability <= 1 for row in lapses)

    calorie_totals_sql = f"""
        SELECT user_id, coalesce(sum(calories) FILTER (upload_date = {PREVIOUS_UPLOAD_SQL}), 0),
            coalesce(sum(calories) FILTER (upload_date = {LATEST_UPLOAD_SQL}), 0)
        FROM ({ENTRY_HISTORY}) WHERE user_id NOTNULL
        GROUP BY 1 HAVING bool_or(upload_date = {PREVIOUS_UPLOAD_SQL})"""
    forecasts = outlook.next_week_intake_forecast(spark, source_dir).collect()
    assert_same_rows(
        [row[:3] for row in forecasts], fetch_sql_rows(source_dir, calorie_totals_sql)
    )
    assert all(0 <= row.forecast_calories < math.inf for row in forecasts)


@pytest.mark.parametrize(("uploads", "rows"), [(1, 0), (2, 1), (3, 1)])
@pytest.mark.parametrize(
    "job", [outlook.lapse_prediction, outlook.next_week_intake_forecast]
)
def test_outlook_jobs_handle_minimal_history(spark, tables, job, uploads, rows):
    log = [
        (*make_submission("L", "a", str(n)), date(2024, 1, 1 + 7 * n))
        for n in range(uploads)
    ]
    result = job(spark, tables(foodlog_uploads=log)).collect()
    assert len(result) == rows and all(row[-1] >= 0 for row in result)


def get_foods_by_user(data_dir, condition):
    query = f"""
        SELECT user_id, list(DISTINCT food_item) FROM foodlog_uploads
        SEMI JOIN food_catalog USING (food_item) WHERE user_id NOTNULL AND {condition} GROUP BY 1"""
    return defaultdict(
        set, {user: set(foods) for user, foods in fetch_sql_rows(data_dir, query)}
    )


def test_distinguishes_unreliable_from_reliable_accounts(spark, tables):
    # Synthetic users who burn 2873 kcal/day: (meals/day, kcal/day, kg lost/week, expected label).
    accounts = {
        "steady": (3, 2850, 0.0, None),
        "dieting": (3, 1800, 1.0, None),
        "forgetful": (3, 1800, 0.0, "under_reporting"),
        "family": (14, 9000, 0.0, "shared"),
        "script": (3, 2850, 0.0, "automated"),
    }
    start = datetime(2024, 1, 1, 6)
    log = []
    updates = []
    for user, (meals, kcal, weekly_loss_kg, _) in accounts.items():
        for day in range(28):
            jitter = 0 if user == "script" else day * 7 % 31
            for meal in range(meals):
                timestamp = str(start + timedelta(days=day, hours=meal, minutes=jitter))
                row = make_submission(
                    "L", user, timestamp, "soup", kcal / meals + jitter
                )
                log.append((*row, start.date()))
        for week in range(5):
            _, *profile = member(
                user, weight_kg=176.0 if week == 2 else 80.0 - weekly_loss_kg * week
            )
            updates.append(
                (len(updates), user, start + timedelta(weeks=week), "update", *profile)
            )
    data_dir = tables(
        members=[*map(member, accounts)], member_updates=updates, foodlog_uploads=log
    )
    rows = reliability.unreliable_logger_detection(spark, data_dir).collect()
    assert {row.user_id: row.suspected for row in rows} == {
        k: v[-1] for k, v in accounts.items()
    }


def test_anomaly_precision_and_recall_against_coach_reviews(spark, large_dir):
    log_df, updates_df = (
        spark.read.parquet(f"{large_dir}/audit_{name}.parquet")
        for name in ("foodlog", "updates")
    )
    profiles_df = latest_changes(updates_df)
    weigh_ins_df = daily_weigh_ins(updates_df)
    scores_df = reliability.score_logging_anomalies(
        profiles_df, weigh_ins_df, merge_entries(log_df)
    )
    predictions = dict(scores_df.select("user_id", "suspected").collect())
    reviews_sql = f"""
        SELECT user_id, arg_max_null(verdict, review_id) AS final
        FROM '{large_dir}/audit_reviews.parquet' GROUP BY 1 HAVING final <> 'unclear'"""
    label_pairs = [
        (verdict, predictions.get(user))
        for user, verdict in fetch_sql_rows(large_dir, reviews_sql)
    ]
    for label in ("shared", "automated", "under_reporting"):
        recall = np.mean(
            [predicted == label for actual, predicted in label_pairs if actual == label]
        )
        precision = np.mean(
            [actual == label for actual, predicted in label_pairs if predicted == label]
        )
        assert recall >= 0.75 and precision >= 0.85, (label, recall, precision)


def test_guest_account_is_flagged_and_overall_flag_rate_is_low(spark, source_dir):
    rows = reliability.unreliable_logger_detection(spark, source_dir).collect()
    flags_by_user = {row.user_id: row.suspected for row in rows if row.suspected}
    assert all(0 <= row.unreliability_score <= 1 for row in rows)
    assert flags_by_user["U00000001"] == "shared" and len(flags_by_user) < len(rows) / 4


def test_trusted_metrics_match_insights_excluding_flagged_users(spark, source_dir):
    scores = reliability.unreliable_logger_detection(spark, source_dir).collect()
    flagged_ids = [row.user_id for row in scores if row.suspected]
    report_df = build_current_report(spark, source_dir)
    trusted_df = report_df.where(
        report_df.user_id.isNull() | ~report_df.user_id.isin(flagged_ids)
    )
    result = reliability.trusted_compliance(spark, source_dir).collect()
    for prefix, df in (("", report_df), ("trusted_", trusted_df)):
        insights_df = build_insights(df, "").select(
            "goal", "compliance_rate_pct", "avg_daily_kcal"
        )
        actual = [
            (row.goal, *(row[prefix + name] for name in insights_df.columns[1:]))
            for row in result
        ]
        assert_same_rows(
            [row for row in actual if row[1] is not None], insights_df.collect()
        )
