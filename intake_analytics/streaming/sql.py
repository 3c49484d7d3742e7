"""DuckDB reference queries for the final state of each stream, used to test the Spark jobs."""

from intake_analytics.plans.history.sql import (
    ENTRY_HISTORY,
    LATEST_UPDATES,
    USER_TARGETS,
    with_targets,
)
from intake_analytics.plans.quality.sql import RAW_CALORIE_DIFF
from intake_analytics.plans.weekly.sql import (
    DAILY_AGGREGATES,
    EATEN_AT,
    exact,
    finite_or_null,
)

# Assumes that all duplicates of an entry arrive in one batch, or in upload order.
CLEAN_ENTRIES = f"""
SELECT user_id, timestamp_text, food_item, date, log_id, meal_type, calories, protein_g, carbs_g,
    fat_g, macro_mismatch, upload_date
FROM ({ENTRY_HISTORY})"""

LIVE_DAILY_TOTALS = f"""
SELECT user_id, date, {DAILY_AGGREGATES}, max(upload_date) AS last_upload_date
FROM ({ENTRY_HISTORY}) GROUP BY user_id, date"""

OVER_TARGET_ALERTS = f"""
SELECT user_id, date, min(upload_date) AS upload_date,
    arg_min(so_far, upload_date)::DOUBLE AS calories_at_alert, daily_calorie_target
FROM (
    SELECT user_id, date, upload_date,
        sum({exact("calories")}) OVER (PARTITION BY user_id, date ORDER BY upload_date) AS so_far
    FROM ({ENTRY_HISTORY}) WHERE date IS NOT NULL)
JOIN ({USER_TARGETS}) USING (user_id)
WHERE so_far > 1.1 * daily_calorie_target GROUP BY user_id, date, daily_calorie_target"""

HOURLY_QUALITY = f"""
SELECT date_trunc('hour', {EATEN_AT}) AS hour_start, count(*) AS submissions,
    count(*) - count({finite_or_null(RAW_CALORIE_DIFF)}) AS incomplete,
    count(*) FILTER ({finite_or_null(RAW_CALORIE_DIFF)} > 20) AS mismatches,
    100 * mismatches / submissions AS mismatch_pct
FROM foodlog_week GROUP BY hour_start"""

EATING_SESSIONS = f"""
WITH pauses AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
    FROM (SELECT user_id, food_item, {EATEN_AT} AS time FROM foodlog_week)
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY time) AS session_no
    FROM pauses)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS submissions,
    count(DISTINCT food_item) AS foods
FROM numbered GROUP BY user_id, session_no"""

CURRENT_TARGETS = f"""
SELECT user_id, update_id, changed_at, change_type <> 'close' AS is_open, goal,
    CASE WHEN is_open THEN daily_calorie_target END AS daily_calorie_target
FROM ({with_targets(LATEST_UPDATES)})"""
