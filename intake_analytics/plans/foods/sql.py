"""DuckDB reference queries used to validate the Spark food jobs that can be expressed in SQL."""

from intake_analytics.plans.weekly.sql import (
    EATEN_ON,
    STAGED_FOODLOG,
    WEEKLY_REPORT,
    exact,
    finite_or_null,
)

TOP_FOODS = f"""
SELECT goal, goal_status,
    row_number() OVER (PARTITION BY goal, goal_status ORDER BY count(*) DESC, food_item)::INTEGER
        AS food_rank,
    food_item, count(*) AS entries, count(DISTINCT user_id) AS users,
    sum({exact("calories")})::DOUBLE AS total_calories
FROM ({STAGED_FOODLOG})
JOIN (SELECT DISTINCT user_id, goal, goal_status FROM ({WEEKLY_REPORT})) USING (user_id)
WHERE food_item IS NOT NULL GROUP BY goal, goal_status, food_item QUALIFY food_rank <= 10"""

CATALOG_COMPARISON = f"""
SELECT food_item, count(macro_mismatch) AS entries, count(DISTINCT user_id) AS users,
    count(*) FILTER (macro_mismatch) AS mismatches,
    100 * mismatches / nullif(entries, 0) AS mismatch_pct,
    median(calories_from_macros) / nullif(standard, 0) AS median_portion
FROM (
    SELECT food_item, {finite_or_null("4 * protein_g + 4 * carbs_g + 9 * fat_g")} AS standard
    FROM food_catalog)
LEFT JOIN ({STAGED_FOODLOG}) USING (food_item) GROUP BY food_item, standard"""

FREQUENT_SETS = f"""
WITH items AS (
    SELECT DISTINCT user_id, {EATEN_ON} AS date, food_item
    FROM foodlog_uploads SEMI JOIN food_catalog USING (food_item)
    WHERE user_id IS NOT NULL AND date IS NOT NULL
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY food_item) / total AS share
    FROM (SELECT *, (SELECT count(DISTINCT (user_id, date)) FROM items) AS total FROM items)
), pairs AS (
    SELECT user_id, date, a.total, a.food_item AS food_1, b.food_item AS food_2,
        a.share * b.share AS by_chance
    FROM shares a JOIN shares b USING (user_id, date) WHERE a.food_item < b.food_item
), sets AS (
    SELECT total, food_1, food_2, NULL AS food_3, by_chance FROM pairs
    UNION ALL
    SELECT pairs.total, food_1, food_2, food_item, by_chance * share
    FROM pairs JOIN shares USING (user_id, date) WHERE food_2 < food_item)
SELECT food_1, food_2, food_3, count(*) AS baskets, baskets / total AS support,
    support / by_chance AS lift
FROM sets GROUP BY food_1, food_2, food_3, total, by_chance HAVING 1000 * baskets >= total"""
