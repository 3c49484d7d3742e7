"""DuckDB reference queries for the coaching analyses, used to validate the Spark jobs."""

from intake_analytics.plans.history.sql import LATEST_UPDATES, USER_DAYS, with_targets
from intake_analytics.plans.weekly.sql import (
    COMPLIANCE_RAG,
    COMPLIANCE_RATE,
    EATEN_ON,
    STAGED_FOODLOG,
    STATUS_COUNTS,
    WEEKLY_REPORT,
    exact,
    finite_or_null,
    deduplicate_submissions,
    goal_status,
    parse_date,
)

COMPLIANCE_CUBE = f"""
SELECT rolled_up, goal, gender, activity_level, total_users, users_on_track,
    {COMPLIANCE_RATE} AS compliance_rate_pct, {COMPLIANCE_RAG} AS compliance_rag,
    median_weekly_delta
FROM (
    SELECT grouping(goal, gender, activity_level)::INTEGER AS rolled_up, goal, gender,
        activity_level, {STATUS_COUNTS}, median(weekly_calorie_delta) AS median_weekly_delta
    FROM ({WEEKLY_REPORT}) GROUP BY CUBE (goal, gender, activity_level))
WHERE total_users > 0"""

BAND_SENSITIVITY = f"""
SELECT goal, basis, band_pct, {STATUS_COUNTS}, {COMPLIANCE_RATE} AS compliance_rate_pct
FROM (
    SELECT goal, basis, band_pct,
        daily_calorie_target * if(basis = 'full_week', 7, days_logged) AS target,
        {goal_status("weekly_calories", "target", "band_pct")} AS goal_status
    FROM (
        SELECT *, unnest(['full_week', 'logged_days']) AS basis
        FROM (SELECT *, unnest([5, 10, 15, 20, 25]) AS band_pct FROM ({WEEKLY_REPORT}))))
GROUP BY goal, basis, band_pct"""

CLEANING_IMPACT = f"""
SELECT user_id, weekly_calorie_target, raw_calories, deduplicated_calories,
    weekly_calories AS clean_calories,
    {goal_status("raw_calories", "weekly_calorie_target")} AS raw_status,
    goal_status AS clean_status, raw_status <> clean_status AS status_changed
FROM ({WEEKLY_REPORT})
LEFT JOIN (
    SELECT user_id, round(sum({exact(finite_or_null("calories"))}), 1)::DOUBLE AS raw_calories
    FROM foodlog_week GROUP BY user_id) USING (user_id)
LEFT JOIN (
    SELECT user_id, round(sum({exact("calories")}), 1)::DOUBLE AS deduplicated_calories
    FROM ({deduplicate_submissions("foodlog_week")}) GROUP BY user_id) USING (user_id)"""

PEER_RANKS = f"""
SELECT user_id, goal, abs(weekly_calorie_delta) AS miss_kcal,
    count(*) OVER (PARTITION BY goal) AS peers,
    rank() OVER (PARTITION BY goal ORDER BY miss_kcal) AS peer_rank,
    100 * (rank() OVER (PARTITION BY goal ORDER BY miss_kcal DESC) - 1) / peers AS closer_than_pct
FROM ({WEEKLY_REPORT}) WHERE weekly_calorie_delta IS NOT NULL"""

LOGGING_STREAKS = f"""
WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY user_id ORDER BY date) - 1 AS pause
    FROM (SELECT DISTINCT user_id, {EATEN_ON} AS date FROM foodlog_uploads)
    WHERE user_id IS NOT NULL AND date IS NOT NULL
), runs AS (
    SELECT *, max(date) FILTER (pause IS DISTINCT FROM 0)
            OVER (PARTITION BY user_id ORDER BY date) AS first_day,
        date - first_day + 1 AS length
    FROM days)
SELECT user_id, count(*) AS days_logged, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_streak_start,
    max(date) AS last_logged, arg_max(length, date) AS last_streak,
    coalesce(max(pause), 0) AS longest_break
FROM runs GROUP BY user_id"""

COHORT_RETENTION = f"""
WITH chances AS (
    SELECT *, unnest((SELECT list(DISTINCT upload_date) FROM foodlog_uploads)) AS upload_date
    FROM (
        SELECT user_id, date_trunc('month', min({parse_date("join_date")}))::DATE AS cohort_month
        FROM members WHERE user_id IS NOT NULL GROUP BY user_id)
), seen AS (
    SELECT user_id, list(DISTINCT upload_date) AS uploads FROM foodlog_uploads GROUP BY user_id)
SELECT cohort_month, upload_date, count(*) AS cohort_users,
    count(*) FILTER (list_contains(uploads, upload_date)) AS active_users,
    count(*) FILTER (list_max(uploads) < upload_date) AS gone_users,
    100 * active_users / cohort_users AS retention_pct
FROM chances LEFT JOIN seen USING (user_id) GROUP BY cohort_month, upload_date"""

ROLLING_INTAKE = f"""
SELECT *, count(daily_calories) OVER week AS days_7,
    avg(daily_calories) OVER week AS avg_calories_7,
    count(daily_calories) OVER four_weeks AS days_28,
    avg(daily_calories) OVER four_weeks AS avg_calories_28
FROM ({USER_DAYS})
WINDOW week AS (PARTITION BY user_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY user_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)"""

UNUSUAL_DAYS = f"""
WITH centred AS (
    SELECT *, round(daily_calories * 1e6) AS millionths,
        median(millionths) OVER (PARTITION BY user_id) AS middle
    FROM ({USER_DAYS}) WHERE daily_calories IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 7
), spread AS (
    SELECT *, median(abs(millionths - middle)) OVER (PARTITION BY user_id) AS usual FROM centred)
SELECT user_id, date, daily_calories, middle / 1e6 AS median_calories,
    usual / 1e6 AS median_deviation, if(millionths > middle, 'high', 'low') AS direction
FROM spread WHERE usual > 0 AND abs(millionths - middle) > 5 * usual"""

_DAILY_WEIGH_INS = f"""
    SELECT user_id, changed_at::DATE AS from_date, {exact("weight_kg")} AS weight
    FROM member_updates WHERE isfinite(weight_kg) AND change_type <> 'close'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, from_date ORDER BY changed_at DESC, update_id DESC) = 1"""

WEIGHT_CHANGES = f"""
WITH weigh_ins AS ({_DAILY_WEIGH_INS}), periods AS (
    SELECT user_id, from_date, lead(from_date) OVER later AS to_date,
        round(lead(weight) OVER later - weight, 1)::DOUBLE AS weight_change_kg
    FROM weigh_ins WINDOW later AS (PARTITION BY user_id ORDER BY from_date))
SELECT periods.*, count(daily_calories) AS days_logged, avg(daily_calories) AS avg_daily_calories
FROM periods LEFT JOIN ({USER_DAYS}) days
  ON periods.user_id = days.user_id AND date >= from_date AND date < to_date
WHERE to_date IS NOT NULL GROUP BY ALL"""

CALIBRATED_TARGETS = f"""
WITH points AS ({_DAILY_WEIGH_INS}), trends AS (
    SELECT a.user_id, count(DISTINCT a.from_date) + 1 AS weigh_ins,
        median((b.weight - a.weight) / (b.from_date - a.from_date)) AS kg_per_day,
        min(a.from_date) AS first_date, max(b.from_date) AS last_date
    FROM points a JOIN points b ON a.user_id = b.user_id AND a.from_date < b.from_date
    GROUP BY a.user_id HAVING weigh_ins >= 3 AND last_date - first_date >= 14
), intake AS (
    SELECT trends.user_id, weigh_ins, kg_per_day, count(daily_calories) AS days_logged,
        avg(daily_calories) AS avg_daily_calories
    FROM trends LEFT JOIN ({USER_DAYS}) days
      ON trends.user_id = days.user_id AND date >= first_date AND date < last_date
    GROUP BY ALL)
SELECT user_id, goal, daily_calorie_target, weigh_ins, kg_per_day, days_logged, avg_daily_calories,
    avg_daily_calories - 7700 * kg_per_day AS observed_expenditure,
    observed_expenditure + CASE goal WHEN 'weight_loss' THEN -500 WHEN 'muscle_gain' THEN 300
        ELSE 0 END AS calibrated_target
FROM ({with_targets(LATEST_UPDATES)}) JOIN intake USING (user_id) WHERE change_type <> 'close'
"""

MEAL_TIMES = f"""
SELECT weekday, hour, meal_type, count(*) AS entries, count(DISTINCT user_id) AS users,
    avg(calories) AS avg_calories,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY weekday, meal_type) AS share_pct
FROM ({STAGED_FOODLOG}) WHERE timestamp IS NOT NULL GROUP BY weekday, hour, meal_type"""

MEAL_PATTERNS = f"""
WITH entries AS (
    SELECT *, coalesce(lower(trim(meal_type, ' ')), '') AS meal, {exact("calories")} AS kcal
    FROM ({STAGED_FOODLOG}) WHERE user_id IS NOT NULL
), spans AS (
    SELECT user_id, date_diff('second', min(timestamp), max(timestamp)) / 60 AS span
    FROM entries GROUP BY user_id, date)
SELECT user_id,
    coalesce(sum(kcal) FILTER (meal = 'breakfast'), 0)::DOUBLE AS breakfast_calories,
    coalesce(sum(kcal) FILTER (meal = 'lunch'), 0)::DOUBLE AS lunch_calories,
    coalesce(sum(kcal) FILTER (meal = 'dinner'), 0)::DOUBLE AS dinner_calories,
    coalesce(sum(kcal) FILTER (meal = 'snack'), 0)::DOUBLE AS snack_calories,
    coalesce(sum(kcal) FILTER (meal NOT IN ('breakfast', 'lunch', 'dinner', 'snack')), 0)::DOUBLE
        AS other_calories,
    count(DISTINCT date) AS days_logged,
    days_logged - count(DISTINCT date) FILTER (meal = 'breakfast') AS days_without_breakfast,
    (SELECT avg(span) FROM spans WHERE spans.user_id = entries.user_id) AS avg_span_minutes
FROM entries GROUP BY user_id"""
