"""DuckDB reference queries for the history tables, used to test the Spark jobs."""

from intake_analytics.plans.weekly.sql import (
    CALORIE_TARGET,
    COMPLIANCE_RAG,
    COMPLIANCE_RATE,
    DAILY_AGGREGATES,
    EATEN_ON,
    MEAN_HEIGHTS,
    STAGED_MEMBERS,
    STATUS_COUNTS,
    exact,
    finite_or_null,
    deduplicate_submissions,
    goal_status,
    repaired,
)

ENTRY_HISTORY = f"""
SELECT log_id, user_id, timestamp AS timestamp_text, meal_type, food_item, calories, protein_g,
    carbs_g, fat_g, calories_from_macros, macro_mismatch, {EATEN_ON} AS date, upload_date
FROM ({repaired(deduplicate_submissions("foodlog_uploads", "upload_date,"))})"""

LATEST_SUBMISSIONS = """
SELECT *, min(upload_date) OVER id AS first_upload_date,
    count(DISTINCT upload_date) OVER id AS uploads_seen
FROM foodlog_uploads WHERE log_id IS NOT NULL
WINDOW id AS (PARTITION BY log_id)
QUALIFY row_number() OVER (id ORDER BY upload_date DESC, user_id, timestamp, meal_type, food_item,
    calories, protein_g, carbs_g, fat_g) = 1"""

DAILY_TOTALS = f"SELECT user_id, date, {DAILY_AGGREGATES} FROM ({ENTRY_HISTORY}) GROUP BY user_id, date"
USER_DAYS = f"""
SELECT user_id, date, daily_calories FROM ({DAILY_TOTALS})
WHERE user_id IS NOT NULL AND date IS NOT NULL"""

LATEST_UPDATES = """
SELECT * FROM member_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1"""

_LISTED_PROFILES = """
SELECT * FROM members WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id
    ORDER BY join_date DESC, age, gender, weight_kg, height_cm, goal, activity_level) = 1"""

CURRENT_PROFILES = f"""
SELECT user_id, age, gender, weight_kg, height_cm, goal, activity_level, join_date,
    update_id AS last_update_id, changed_at AS last_changed_at
FROM ({LATEST_UPDATES}) WHERE change_type <> 'close'
UNION ALL
SELECT *, NULL, NULL FROM ({_LISTED_PROFILES})
WHERE user_id NOT IN (SELECT user_id FROM member_updates)"""


def with_targets(profiles: str) -> str:
    return f"""
    SELECT *, {CALORIE_TARGET} AS daily_calorie_target FROM (
        SELECT profiles.* REPLACE (
            round_even(coalesce({finite_or_null("height_cm")}, mean_height) * 10, 0) / 10 AS height_cm)
        FROM ({profiles}) profiles
        LEFT JOIN ({MEAN_HEIGHTS}) means ON profiles.gender = means.gender)"""


_PROFILE_VERSIONS = f"""
SELECT * FROM ({_LISTED_PROFILES})
UNION ALL BY NAME
SELECT * FROM member_updates
QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1"""

TARGET_HISTORY = f"""
SELECT user_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to,
    goal, activity_level, weight_kg, daily_calorie_target
FROM ({with_targets(_PROFILE_VERSIONS)}) QUALIFY change_type IS DISTINCT FROM 'close'"""

DAYS_AGAINST_TARGET = f"""
SELECT days.*, versions.user_id IS NOT NULL AS has_profile, goal, daily_calorie_target,
    round({exact("daily_calories")} - daily_calorie_target, 1)::DOUBLE AS calorie_delta
FROM ({USER_DAYS}) days LEFT JOIN ({TARGET_HISTORY}) versions
  ON days.user_id = versions.user_id
 AND coalesce(valid_from <= date, true) AND coalesce(valid_to > date, true)"""

ERASURE_RECEIPT = f"""
SELECT upload_date, count(*) AS rows_before, count(closed.user_id) AS rows_erased,
    rows_before - rows_erased AS rows_after, count(DISTINCT closed.user_id) AS users_erased
FROM foodlog_uploads LEFT JOIN ({LATEST_UPDATES}) closed
  ON foodlog_uploads.user_id = closed.user_id AND change_type = 'close'
GROUP BY upload_date"""

USER_TARGETS = f"""
SELECT user_id, goal, daily_calorie_target FROM ({STAGED_MEMBERS})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY daily_calorie_target DESC, goal) = 1"""

_DATED_ENTRIES = f"""
SELECT *, date - (isodow(date) - 1)::INTEGER AS week_start, upload_date > week_start + 7 AS late
FROM ({ENTRY_HISTORY}) WHERE date IS NOT NULL"""

WEEKLY_STATUS = f"""
SELECT user_id, week_start, goal, daily_calorie_target, count(DISTINCT date) AS days_logged,
    round(sum({exact("calories")}), 1)::DOUBLE AS weekly_calories,
    ({exact("weekly_calories")} - 7 * daily_calorie_target)::DOUBLE AS weekly_calorie_delta,
    {goal_status("weekly_calories", "7 * daily_calorie_target")} AS goal_status
FROM ({_DATED_ENTRIES}) JOIN ({USER_TARGETS}) USING (user_id)
GROUP BY user_id, week_start, goal, daily_calorie_target"""

RESTATED_WEEKS = f"""
SELECT user_id, week_start, late_entries, last_upload_date, first_calories,
    weekly_calories AS restated_calories,
    {goal_status("first_calories", "7 * daily_calorie_target")} AS first_status,
    goal_status AS restated_status, first_status <> goal_status AS status_changed
FROM ({WEEKLY_STATUS}) JOIN (
    SELECT user_id, week_start, count(*) FILTER (late) AS late_entries,
        max(upload_date) FILTER (late) AS last_upload_date,
        round(sum({exact("calories")}) FILTER (NOT late), 1)::DOUBLE AS first_calories
    FROM ({_DATED_ENTRIES}) GROUP BY user_id, week_start) USING (user_id, week_start)
WHERE late_entries > 0"""

COMPLIANCE_TREND = f"""
WITH rates AS (
    SELECT goal, week_start, total_users, users_on_track, {COMPLIANCE_RATE} AS compliance_rate_pct,
        {COMPLIANCE_RAG} AS compliance_rag
    FROM (SELECT goal, week_start, {STATUS_COUNTS} FROM ({WEEKLY_STATUS}) GROUP BY ALL))
SELECT rates.*, round(rates.compliance_rate_pct - earlier.compliance_rate_pct, 1) AS rate_change
FROM rates LEFT JOIN rates earlier
  ON rates.goal IS NOT DISTINCT FROM earlier.goal AND rates.week_start = earlier.week_start + 7"""

STATUS_TRANSITIONS = f"""
WITH weeks AS ({WEEKLY_STATUS})
SELECT *, 100 * transitions / sum(transitions) OVER (PARTITION BY goal, from_status) AS share_pct
FROM (
    SELECT weeks.goal, weeks.goal_status AS from_status,
        coalesce(later.goal_status, 'not_logged') AS to_status, count(*) AS transitions,
        count(DISTINCT weeks.user_id) AS users
    FROM weeks LEFT JOIN weeks later
      ON weeks.user_id = later.user_id AND later.week_start = weeks.week_start + 7
    WHERE weeks.week_start + 14 <= (SELECT max(upload_date) FROM foodlog_uploads)
    GROUP BY ALL)"""

ARRIVALS_BY_DELAY = f"""
SELECT *, 100 * sum(entries) OVER (PARTITION BY week_start ORDER BY weeks_late)
    / sum(entries) OVER (PARTITION BY week_start) AS received_pct
FROM (
    SELECT date_trunc('week', date)::DATE AS week_start,
        greatest(upload_date - date_trunc('week', date)::DATE - 1, 0) // 7 AS weeks_late,
        count(*) AS entries, sum({exact("calories")})::DOUBLE AS calories
    FROM ({ENTRY_HISTORY}) WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)"""
