"""DuckDB SQL reference implementations of the data quality checks, used to test the Spark jobs."""

from pyspark.sql.types import StructType

from intake_analytics.plans.weekly.sql import (
    CALORIE_REPAIRS,
    COMPANY_INSIGHTS,
    EATEN_AT,
    EATEN_ON,
    STAGED_FOODLOG,
    STAGED_MEMBERS,
    WEEKLY_REPORT,
    exact,
    finite_or_null,
    goal_status,
    parse_date,
)
from intake_analytics.schemas import (
    FOODLOG_SCHEMA,
    LONG,
    MEMBERS_SCHEMA,
    PROFILE_COLUMNS,
    STRING,
)

_FEEDS = (
    ("members", "member_csv", MEMBERS_SCHEMA),
    ("foodlog", "foodlog_csv", FOODLOG_SCHEMA),
)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"


def _split_lines(table: str, schema: StructType) -> str:
    return f"""
    WITH split AS (
        SELECT *, CASE WHEN line <> '' AND regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
        FROM {table})
    SELECT *, [name FOR name IN {schema.names} IF NOT list_contains(names, name)] AS missing,
        is_data AND coalesce(len(fields) <= len(names), false) AS usable
    FROM (
        SELECT *, coalesce(first_value(fields) OVER file, []) AS names,
            row_number() OVER file > 1 AND line <> '' AS is_data
        FROM split WINDOW file AS (PARTITION BY file_id ORDER BY line_no))"""


def _field_text(name: str) -> str:
    text = f"fields[list_position(names, '{name}')]"
    return f"(CASE WHEN {text} NOT IN {_NULL_MARKERS} THEN {text} END)"


def _typed_value(schema: StructType, name: str) -> str:
    text = _field_text(name)
    data_type = schema[name].dataType
    if data_type == STRING:
        return text
    number = rf"""(CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN {finite_or_null(f"TRY_CAST({text} AS DOUBLE)")} END)"""
    integer = f"TRY_CAST({number} AS BIGINT)"
    source_digits, cast_digits = (
        f"trim(regexp_replace({expr}, '[eE].*|[^0-9]', '', 'g'), '0')"
        for expr in (text, f"{integer}::VARCHAR")
    )
    lossless_integer = f"(CASE WHEN {number} % 1 = 0 AND {source_digits} = {cast_digits} THEN {integer} END)"
    return lossless_integer if data_type == LONG else number


def delivered_rows(table: str, schema: StructType) -> str:
    """Return SQL that parses a table of CSV lines into typed rows with their ``file_id``."""
    select_list = ", ".join(
        f"{_typed_value(schema, name)} AS {name}" for name in schema.names
    )
    return f"""
    SELECT file_id, {select_list} FROM ({_split_lines(table, schema)}) WHERE usable AND missing = []"""


def _half_even_percent(numerator: str, denominator: str) -> str:
    return f"(round_even(1000 * {numerator} / nullif({denominator}, 0), 0) / 10)"


HEADER_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, file_id, missing = [] AS accepted,
        array_to_string(missing, ',') AS missing_columns,
        array_to_string([name FOR name IN names IF NOT list_contains({schema.names}, name)], ',')
            AS extra_columns,
        count(*) FILTER (is_data) AS data_lines,
        CASE WHEN missing = [] THEN count(*) FILTER (is_data AND NOT usable) END AS malformed_lines
    FROM ({_split_lines(table, schema)}) GROUP BY file_id, names, missing"""
    for feed, table, schema in _FEEDS
)

CAST_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, file_id, '{field.name}' AS column_name,
        count(*) FILTER (usable AND text IS NULL) AS missing_values,
        count(value) FILTER (usable) AS valid_values,
        count(text) FILTER (usable AND value IS NULL) AS failed_values,
        failed_values = 0 AS castable,
        min(text) FILTER (usable AND value IS NULL) AS smallest_failed
    FROM (
        SELECT file_id, usable, {_field_text(field.name)} AS text, {_typed_value(schema, field.name)} AS value
        FROM ({_split_lines(table, schema)}) WHERE missing = [])
    GROUP BY file_id"""
    for feed, table, schema in _FEEDS
    for field in schema
    if field.dataType != STRING
)


def _value_sets(query: str) -> str:
    agg_exprs = ", ".join(
        f"list(DISTINCT {name} ORDER BY {name}) AS {name}" for name in PROFILE_COLUMNS
    )
    return f"SELECT user_id, {agg_exprs} FROM ({query}) WHERE user_id IS NOT NULL GROUP BY user_id"


_STORED_MEMBERS = f"""
SELECT * REPLACE ({finite_or_null("weight_kg")} AS weight_kg, {finite_or_null("height_cm")} AS height_cm)
FROM members"""
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in PROFILE_COLUMNS
)
SNAPSHOT_DIFF = f"""
SELECT coalesce(old.user_id, new.user_id) AS user_id,
    CASE WHEN old.user_id IS NULL THEN 'added' WHEN new.user_id IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM ({_value_sets(_STORED_MEMBERS)}) old
FULL JOIN ({_value_sets(delivered_rows("member_csv", MEMBERS_SCHEMA))}) new ON old.user_id = new.user_id
WHERE changed_columns IS DISTINCT FROM ''"""

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
        count(*) FILTER ({name} IS NULL
            OR typeof({name}) = 'DOUBLE' AND isnan(TRY_CAST({name} AS DOUBLE))) AS null_count,
        {_half_even_percent("null_count", "count(*)")} AS null_pct
    FROM {table} HAVING null_count > 0"""
    for table, schema in (("members", MEMBERS_SCHEMA), ("foodlog_week", FOODLOG_SCHEMA))
    for name in schema.names
)

RANGE_PROFILE = f"""
SELECT min(daily_calorie_target) AS min_target, max(daily_calorie_target) AS max_target,
    min(join_date)::DATE AS min_join_date, max(join_date)::DATE AS max_join_date,
    (SELECT min(date) FROM ({STAGED_FOODLOG})) AS min_log_date,
    (SELECT max(date) FROM ({STAGED_FOODLOG})) AS max_log_date
FROM ({STAGED_MEMBERS})"""

RUN_AUDIT = f"""
SELECT * EXCLUDE (mismatches_repaired), raw_log_rows - staged_log_rows AS duplicates_removed,
    {_half_even_percent("duplicates_removed", "raw_log_rows")} AS duplicates_pct,
    mismatches_repaired,
    {_half_even_percent("mismatches_repaired", "staged_log_rows")} AS mismatches_pct
FROM (SELECT
    (SELECT count(*) FROM members) AS raw_member_rows,
    (SELECT count(*) FROM foodlog_week) AS raw_log_rows,
    (SELECT count(*) FROM ({STAGED_MEMBERS})) AS staged_member_rows,
    (SELECT count(*) FROM ({STAGED_FOODLOG})) AS staged_log_rows,
    (SELECT count(*) FROM ({WEEKLY_REPORT})) AS report_rows,
    (SELECT count(*) FROM ({COMPANY_INSIGHTS})) AS insight_rows,
    (SELECT count(*) - count({finite_or_null("height_cm")}) FROM members) AS heights_missing,
    (SELECT count(height_cm) FROM ({STAGED_MEMBERS}))
        - (SELECT count({finite_or_null("height_cm")}) FROM members) AS heights_filled,
    (SELECT count(*) - count(activity_level) FROM members) AS activity_filled,
    (SELECT count(*) FROM ({STAGED_FOODLOG}) WHERE macro_mismatch) AS mismatches_repaired)"""

RAW_DAILY_TOTAL_PROFILE = f"""
SELECT count(*) AS user_days, avg(total) AS mean_daily_calories,
    min(total)::DOUBLE AS min_daily_calories, max(total)::DOUBLE AS max_daily_calories
FROM (
    SELECT coalesce(sum({exact(finite_or_null("calories"))}), 0) AS total
    FROM foodlog_week WHERE user_id IS NOT NULL AND {EATEN_AT} IS NOT NULL
    GROUP BY user_id, {EATEN_ON})"""

RAW_CALORIE_DIFF = "abs(calories - (protein_g * 4 + carbs_g * 4 + fat_g * 9))"
RAW_MISMATCH_RATE = f"""
SELECT count(*) AS raw_rows, count(*) FILTER ({finite_or_null(RAW_CALORIE_DIFF)} > 20) AS mismatched_rows,
    100 * mismatched_rows / nullif(raw_rows, 0) AS mismatch_pct
FROM foodlog_week"""

RAW_LAYER_STATS = f"""
SELECT member_rows, raw_rows AS log_rows, member_rows - heights AS heights_missing,
    member_rows - levels AS activity_missing,
    raw_rows - (SELECT count(*) FROM (
        SELECT DISTINCT user_id, timestamp, food_item FROM foodlog_week)) AS duplicate_rows,
    mismatch_pct, days.*, dates.*
FROM ({RAW_MISMATCH_RATE}), ({RAW_DAILY_TOTAL_PROFILE}) days, (
    SELECT count(*) AS member_rows, count({finite_or_null("height_cm")}) AS heights,
        count(activity_level) AS levels
    FROM members), (
    SELECT min({EATEN_ON}) AS first_date, max({EATEN_ON}) AS last_date
    FROM foodlog_week WHERE user_id IS NOT NULL) dates"""

UNREADABLE_DATES = f"""
SELECT 'join_date' AS column_name, join_date AS bad_text, count(*) AS row_count,
    min(user_id) AS first_user_id
FROM members WHERE join_date IS NOT NULL AND {parse_date("join_date")} IS NULL GROUP BY join_date
UNION ALL
SELECT 'timestamp', timestamp, count(*), min(user_id)
FROM foodlog_week WHERE timestamp IS NOT NULL AND {EATEN_AT} IS NULL GROUP BY timestamp"""

DUPLICATE_SUBMISSIONS = f"""
SELECT user_id, timestamp, food_item, count(*) AS copies, count(DISTINCT log_id) AS log_ids,
    min(log_id) AS kept_log_id,
    count(DISTINCT (meal_type, {finite_or_null("calories")}, {finite_or_null("protein_g")}, {finite_or_null("carbs_g")},
                    {finite_or_null("fat_g")})) > 1 AS conflicting
FROM foodlog_week GROUP BY user_id, timestamp, food_item HAVING copies > 1"""

NEAR_DUPLICATES = f"""
SELECT user_id, food_item, timestamp, log_id, lag(log_id) OVER meals AS previous_log_id,
    date_diff('second', lag(timestamp) OVER meals, timestamp) AS gap_seconds
FROM ({STAGED_FOODLOG})
WHERE user_id IS NOT NULL AND food_item IS NOT NULL AND timestamp IS NOT NULL
WINDOW meals AS (PARTITION BY user_id, food_item ORDER BY timestamp, log_id)
QUALIFY gap_seconds <= 120"""

_ROWS_PER_USER = """
SELECT user_id,
    (SELECT count(*) FROM members WHERE user_id IS NOT DISTINCT FROM ids.user_id) AS member_rows,
    (SELECT count(*) FROM foodlog_week WHERE user_id IS NOT DISTINCT FROM ids.user_id) AS log_rows
FROM (SELECT user_id FROM members UNION SELECT user_id FROM foodlog_week) ids"""
LOG_COVERAGE = f"""
SELECT *, CASE WHEN user_id IS NULL THEN 'no_id' WHEN member_rows = 0 THEN 'no_member'
               WHEN log_rows = 0 THEN 'no_logs' ELSE 'matched' END AS coverage,
    user_id IS NOT NULL AND member_rows > 1 AS listed_twice
FROM ({_ROWS_PER_USER})"""

UPLOAD_QUALITY = f"""
SELECT upload_date, count(*) AS raw_rows, count(*) FILTER (copy > 1) AS duplicate_rows,
    count(*) FILTER (copy = 1 AND upload_date > first_upload) AS resent_entries,
    count(*) FILTER (copy = 1 AND upload_date = first_upload) AS new_entries,
    count(*) FILTER (date IS NULL) AS undated_rows,
    count(*) FILTER (date < upload_date - 7) AS late_rows,
    count(*) FILTER (date >= upload_date) AS future_rows,
    count(*) FILTER (known IS NOT TRUE) AS unknown_user_rows
FROM (
    SELECT upload_date, {EATEN_ON} AS date, user_id IN (SELECT user_id FROM members) AS known,
        row_number() OVER (PARTITION BY user_id, timestamp, food_item, upload_date) AS copy,
        min(upload_date) OVER (PARTITION BY user_id, timestamp, food_item) AS first_upload
    FROM foodlog_uploads)
GROUP BY upload_date"""

LINEAGE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT one.log_id, other.log_id AS linked
    FROM foodlog_uploads one JOIN foodlog_uploads other
      ON one.user_id IS NOT DISTINCT FROM other.user_id
     AND one.timestamp IS NOT DISTINCT FROM other.timestamp
     AND one.food_item IS NOT DISTINCT FROM other.food_item
    WHERE one.log_id <> other.log_id
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.log_id, links.linked FROM reach JOIN links ON reach.linked = links.log_id)
SELECT log_id, min(linked) AS root_log_id, count(*) AS group_size FROM reach GROUP BY log_id"""

ORPHAN_ENTRIES = f"""
SELECT user_id,
    CASE WHEN likely_member IS NOT NULL THEN 'mistyped_id'
         WHEN user_id IN (SELECT user_id FROM member_updates) THEN 'not_yet_listed'
         ELSE 'unknown' END AS cause,
    likely_member, entries, calories
FROM (
    SELECT user_id, count(*) AS entries, sum({exact("calories")})::DOUBLE AS calories,
        (SELECT min(members.user_id) FROM members
         WHERE upper(trim(members.user_id, ' ')) = upper(trim(log.user_id, ' '))) AS likely_member
    FROM ({STAGED_FOODLOG}) log ANTI JOIN members USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id)"""

TOLERANCE_SENSITIVITY = f"""
SELECT tolerance_kcal, count(*) AS entries,
    count(*) FILTER (abs(change) > tolerance_kcal) AS repaired,
    sum(if(change > tolerance_kcal, {exact("change")}, 0))::DOUBLE AS calories_added,
    sum(if(-change > tolerance_kcal, {exact("-change")}, 0))::DOUBLE AS calories_removed,
    100 * repaired / entries AS repaired_pct
FROM (
    SELECT calories_from_macros - logged_calories AS change,
        unnest([5, 10, 20, 50, 100]) AS tolerance_kcal
    FROM ({CALORIE_REPAIRS}))
GROUP BY tolerance_kcal"""

MISSING_CALORIES = f"""
WITH completed AS (
    SELECT user_id, log.calories,
        coalesce(log.calories, calories_from_macros, {finite_or_null("food_catalog.calories")}) AS estimate
    FROM ({STAGED_FOODLOG}) log LEFT JOIN food_catalog USING (food_item)
), weeks AS (
    SELECT user_id, count(*) - count(calories) AS entries_without_calories,
        count(estimate) - count(calories) AS entries_estimated,
        round(sum({exact("calories")}), 1)::DOUBLE AS reported_calories,
        round(sum({exact("estimate")}), 1)::DOUBLE AS completed_calories
    FROM completed GROUP BY user_id HAVING entries_without_calories > 0)
SELECT weeks.*,
    {goal_status("reported_calories", "7 * daily_calorie_target")} AS reported_status,
    {goal_status("completed_calories", "7 * daily_calorie_target")} AS completed_status,
    reported_status <> completed_status AS status_changed
FROM weeks JOIN ({STAGED_MEMBERS}) USING (user_id)"""
