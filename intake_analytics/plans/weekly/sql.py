"""DuckDB reference queries that build the weekly tables from the sources to test the Spark jobs.

Run timestamps are nondeterministic and are omitted.
"""


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def exact(value: str) -> str:
    return f"CAST({value} AS DECIMAL(26, 6))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for a quotient rounded half away from zero.

    Uses integer arithmetic because DuckDB performs decimal division in floating point.
    """
    dividend, divisor = (
        f"({exact(value)} * 1000000)::HUGEINT" for value in (numerator, denominator)
    )
    scaled_quotient = f"(2 * abs({dividend}) * {10**places} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"(sign({dividend}) * sign({divisor}) * ({scaled_quotient}) / 1e{places})"


def parse_date(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)"""


def parse_timestamp(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
        AND {text} >= '0001'
        THEN try_strptime(replace({text}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"""


def goal_status(calories: str, target: str, tolerance_pct: str = "10") -> str:
    return f"""(CASE WHEN abs({exact(calories)} - ({target})) * 100 <= ({target}) * {tolerance_pct}
        THEN 'on_track' WHEN {calories} > {target} THEN 'surplus' ELSE 'deficit' END)"""


def deduplicate_submissions(table: str, order_by_prefix: str = "") -> str:
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({finite_or_null("calories")} AS calories, {finite_or_null("protein_g")} AS protein_g,
                          {finite_or_null("carbs_g")} AS carbs_g, {finite_or_null("fat_g")} AS fat_g)
        FROM {table})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, timestamp, food_item
        ORDER BY {order_by_prefix} log_id, meal_type, calories, protein_g, carbs_g, fat_g) = 1"""


def repaired(query: str) -> str:
    return f"""
    SELECT * REPLACE (if(macro_mismatch, calories_from_macros, calories) AS calories) FROM (
        SELECT *,
            round_even((4 * protein_g + 4 * carbs_g + 9 * fat_g) * 10, 0) / 10
                AS calories_from_macros,
            coalesce(abs(calories - calories_from_macros) > 20, false) AS macro_mismatch
        FROM ({query}))"""


EATEN_AT = parse_timestamp("timestamp")
EATEN_ON = f"CAST({EATEN_AT} AS DATE)"

STATUS_COUNTS = """
    count(*) AS total_users,
    count(*) FILTER (goal_status = 'on_track') AS users_on_track,
    count(*) FILTER (goal_status = 'surplus') AS users_in_surplus,
    count(*) FILTER (goal_status = 'deficit') AS users_in_deficit"""
COMPLIANCE_RATE = rounded_ratio("100 * users_on_track", "total_users", 1)
COMPLIANCE_RAG = """CASE WHEN compliance_rate_pct >= 40 THEN 'GREEN'
    WHEN compliance_rate_pct >= 20 THEN 'AMBER' ELSE 'RED' END"""

BASAL_METABOLIC_RATE = """(CASE WHEN gender = 'male'
    THEN 88.362e0 + 13.397e0 * weight_kg + 4.799e0 * height_cm - 5.677e0 * age
    ELSE 447.593e0 + 9.247e0 * weight_kg + 3.098e0 * height_cm - 4.330e0 * age END)"""
ENERGY_EXPENDITURE = f"""({BASAL_METABOLIC_RATE} * CASE activity_level
    WHEN 'sedentary' THEN 1.2e0 WHEN 'light' THEN 1.375e0 WHEN 'active' THEN 1.725e0
    ELSE 1.55e0 END)"""
CALORIE_TARGET = f"""TRY_CAST(round_even({ENERGY_EXPENDITURE} + CASE goal
    WHEN 'weight_loss' THEN -500 WHEN 'muscle_gain' THEN 300 ELSE 0 END, 0) AS BIGINT)"""

MEAN_HEIGHTS = f"""
SELECT gender, {rounded_ratio(f"sum({exact('height_cm')})", "count(*)", 9)} AS mean_height
FROM members WHERE isfinite(height_cm) GROUP BY gender"""

IMPUTED_HEIGHTS = f"""
SELECT members.* REPLACE (
    CASE WHEN EXISTS (FROM members WHERE {finite_or_null("height_cm")} IS NULL)
         THEN round_even(coalesce({finite_or_null("height_cm")}, mean_height) * 10, 0) / 10
         ELSE height_cm END AS height_cm),
    {finite_or_null("members.height_cm")} AS entered_height_cm
FROM members LEFT JOIN ({MEAN_HEIGHTS}) means ON members.gender = means.gender"""

STAGED_MEMBERS = f"""
SELECT user_id, age, gender, {finite_or_null("weight_kg")} AS weight_kg, height_cm, goal,
    coalesce(activity_level, 'moderate') AS activity_level,
    CAST({parse_date("join_date")} AS TIMESTAMP) AS join_date,
    {CALORIE_TARGET} AS daily_calorie_target
FROM ({IMPUTED_HEIGHTS})"""


def with_date_parts(query: str) -> str:
    return f"""
    SELECT *, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour,
        dayname(timestamp) AS weekday
    FROM (SELECT * REPLACE ({EATEN_AT} AS timestamp) FROM ({query}))"""


STAGED_FOODLOG = with_date_parts(repaired(deduplicate_submissions("foodlog_week")))

DAILY_AGGREGATES = f"""
    count(*) AS entries, sum({exact("calories")})::DOUBLE AS daily_calories,
    sum({exact("protein_g")})::DOUBLE AS daily_protein,
    sum({exact("carbs_g")})::DOUBLE AS daily_carbs, sum({exact("fat_g")})::DOUBLE AS daily_fat"""

_DAYS_WITH_CALORIES = (
    "count(DISTINCT coalesce(date::TEXT, '')) FILTER (calories IS NOT NULL)"
)
WEEKLY_TOTALS = f"""
SELECT user_id,
    round(sum({exact("calories")}), 1)::DOUBLE AS weekly_calories,
    round(sum({exact("protein_g")}), 1)::DOUBLE AS weekly_protein_g,
    round(sum({exact("carbs_g")}), 1)::DOUBLE AS weekly_carbs_g,
    round(sum({exact("fat_g")}), 1)::DOUBLE AS weekly_fat_g,
    {rounded_ratio(f"sum({exact('calories')})", _DAYS_WITH_CALORIES, 1)} AS avg_daily_calories,
    count(DISTINCT date) AS days_logged,
    {rounded_ratio("100 * count(*) FILTER (macro_mismatch)", "count(*)", 1)}
        AS data_quality_mismatch_pct
FROM ({STAGED_FOODLOG}) GROUP BY user_id"""

_MACRO_CALORIES = {
    "protein": f"4 * {exact('weekly_protein_g')}",
    "carbs": f"4 * {exact('weekly_carbs_g')}",
    "fat": f"9 * {exact('weekly_fat_g')}",
}
MACRO_SHARES = ", ".join(
    f"{rounded_ratio(f'100 * {energy}', ' + '.join(_MACRO_CALORIES.values()), 1)} AS macro_{macro}_pct"
    for macro, energy in _MACRO_CALORIES.items()
)

WEEKLY_REPORT = f"""
WITH judged AS (
    SELECT *, 7 * daily_calorie_target AS weekly_calorie_target,
        ({exact("weekly_calories")} - weekly_calorie_target)::DOUBLE AS weekly_calorie_delta,
        {goal_status("weekly_calories", "weekly_calorie_target")} AS goal_status,
        trunc(avg_daily_calories)::BIGINT AS whole_average,
        trunc(abs(weekly_calorie_delta))::BIGINT AS whole_delta
    FROM ({STAGED_MEMBERS}) LEFT JOIN ({WEEKLY_TOTALS}) USING (user_id))
SELECT user_id, gender, age, goal, activity_level, daily_calorie_target, weekly_calories,
    avg_daily_calories, weekly_protein_g, weekly_carbs_g, weekly_fat_g, days_logged,
    weekly_calorie_target, weekly_calorie_delta, goal_status, {MACRO_SHARES},
    data_quality_mismatch_pct,
    CASE goal_status
        WHEN 'on_track' THEN 'Great week! You averaged ' || whole_average
            || ' kcal/day against your ' || daily_calorie_target
            || ' kcal target. You are on track with'
        ELSE 'You consumed ' || whole_delta || ' kcal '
            || if(goal_status = 'surplus', 'more', 'less') || ' than your weekly target ('
            || whole_average || ' kcal/day vs ' || daily_calorie_target || ' kcal target). '
            || if(goal_status = 'surplus', 'Consider reducing portion sizes to support',
                  'Try to increase your intake to fuel')
    END || ' your ' || replace(goal, '_', ' ') || ' goal.' AS feedback_message
FROM judged"""

FEEDBACK_MESSAGES = (
    f"SELECT user_id, goal, goal_status, feedback_message FROM ({WEEKLY_REPORT})"
)


def _mean(column: str, places: int) -> str:
    return rounded_ratio(f"sum({exact(column)})", f"count({column})", places)


COMPANY_INSIGHTS = f"""
SELECT goal, total_users, avg_daily_kcal, avg_daily_target, avg_weekly_delta, users_on_track,
    users_in_surplus, users_in_deficit, {COMPLIANCE_RATE} AS compliance_rate_pct, avg_days_logged,
    {COMPLIANCE_RAG} AS compliance_rag
FROM (
    SELECT goal, {STATUS_COUNTS},
        {_mean("avg_daily_calories", 0)} AS avg_daily_kcal,
        {_mean("daily_calorie_target", 0)} AS avg_daily_target,
        {_mean("weekly_calorie_delta", 0)} AS avg_weekly_delta,
        {_mean("days_logged", 1)} AS avg_days_logged
    FROM ({WEEKLY_REPORT}) GROUP BY goal)"""

MEMBER_REPORT = f"SELECT * FROM ({WEEKLY_REPORT}) WHERE user_id = 'U00000007'"

REPORT_PAGE = f"""
SELECT row_number() OVER (ORDER BY report) AS position, * FROM ({WEEKLY_REPORT}) report
QUALIFY position BETWEEN 26 AND 125"""

SORTED_FOODLOG = f"""
SELECT row_number() OVER (
        ORDER BY log.user_id, log.timestamp, log.log_id, log.meal_type, log.food_item,
            calories, protein_g, carbs_g, fat_g) AS position,
    nullif(log_id, '') AS log_id, nullif(user_id, '') AS user_id,
    nullif(timestamp, '') AS timestamp, nullif(meal_type, '') AS meal_type,
    nullif(food_item, '') AS food_item, calories, protein_g, carbs_g, fat_g
FROM (
    SELECT * REPLACE ({finite_or_null("calories")} AS calories, {finite_or_null("protein_g")} AS protein_g,
                      {finite_or_null("carbs_g")} AS carbs_g, {finite_or_null("fat_g")} AS fat_g)
    FROM foodlog_week) log"""

HEIGHT_IMPUTATIONS = (
    f"SELECT user_id, gender, entered_height_cm, height_cm FROM ({IMPUTED_HEIGHTS})"
)

ACTIVITY_IMPUTATIONS = """
SELECT user_id, activity_level AS entered_activity_level,
    coalesce(activity_level, 'moderate') AS activity_level
FROM members"""

TARGET_BREAKDOWN = f"""
SELECT user_id, {BASAL_METABOLIC_RATE} AS basal_rate, activity_level, {ENERGY_EXPENDITURE} AS energy_expenditure,
    goal, daily_calorie_target
FROM ({STAGED_MEMBERS})"""

DEDUPLICATED_SUBMISSIONS = deduplicate_submissions("foodlog_week")

CALORIE_REPAIRS = repaired(f"""
SELECT log_id, user_id, protein_g, carbs_g, fat_g, calories AS logged_calories, calories
FROM ({DEDUPLICATED_SUBMISSIONS})""")

PARSED_TIMES = with_date_parts(
    "SELECT log_id, timestamp AS timestamp_text, timestamp FROM foodlog_week"
)

CURRENT_WEEK_DAILY_TOTALS = f"""
SELECT user_id, date, {DAILY_AGGREGATES} FROM ({STAGED_FOODLOG}) GROUP BY user_id, date"""

WEEKLY_TOTALS_WITH_SHARES = f"SELECT *, {MACRO_SHARES} FROM ({WEEKLY_TOTALS})"

WEEKLY_GOAL_STATUS = f"""
SELECT user_id, weekly_calories, weekly_calorie_target, weekly_calorie_delta, goal_status
FROM ({WEEKLY_REPORT})"""

EXPORTED_REPORT = f"""
SELECT * REPLACE (nullif(user_id, '') AS user_id, nullif(gender, '') AS gender,
    nullif(goal, '') AS goal, nullif(activity_level, '') AS activity_level)
FROM ({WEEKLY_REPORT})"""
