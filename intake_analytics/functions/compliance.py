"""Calorie target compliance rules and member feedback messages."""

import operator
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    replace,
    try_multiply,
    when,
)

from intake_analytics.functions.columns import ColumnOrName, as_column
from intake_analytics.functions.numeric import (
    apply_as_decimal,
    round_half_away,
    rounded_percent,
)

ON_TRACK = "on_track"
SURPLUS = "surplus"
DEFICIT = "deficit"
ON_TRACK_BAND_PCT = 10

# Minimum compliance rates, in percent, for green and amber ratings.
GREEN_FROM_PCT, AMBER_FROM_PCT = 40, 20

# Member-facing message template for each status.
FEEDBACK_TEMPLATES = {
    ON_TRACK: (
        "Great week! You averaged {avg} kcal/day against your {target} kcal target. "
        "You are on track with your {goal} goal."
    ),
    SURPLUS: (
        "You consumed {delta} kcal more than your weekly target ({avg} kcal/day vs {target} kcal "
        "target). Consider reducing portion sizes to support your {goal} goal."
    ),
    DEFICIT: (
        "You consumed {delta} kcal less than your weekly target ({avg} kcal/day vs {target} kcal "
        "target). Try to increase your intake to fuel your {goal} goal."
    ),
}


def weekly_target(daily_target: ColumnOrName) -> Column:
    """Multiply the daily target by seven, regardless of how many days were logged."""
    return try_multiply(daily_target, lit(7))


def calorie_delta(calories: ColumnOrName, target: ColumnOrName) -> Column:
    """Return intake minus target, using decimal arithmetic and rounding to one decimal place."""
    return round_half_away(apply_as_decimal(operator.sub, calories, target))


def goal_status(
    calories: ColumnOrName,
    target: ColumnOrName,
    band_pct: Column | int = ON_TRACK_BAND_PCT,
) -> Column:
    """Classify intake as on track (within ``band_pct`` percent of target), surplus or deficit.

    A null intake or target is classified as a deficit.
    """
    margin = apply_as_decimal(
        lambda actual, expected: expected * band_pct - F.abs(actual - expected) * 100,
        calories,
        target,
    )
    is_above = as_column(calories) > as_column(target)
    return when(margin >= 0, ON_TRACK).when(is_above, SURPLUS).otherwise(DEFICIT)


def status_counts(status: ColumnOrName) -> list[Column]:
    """Return aggregate expressions for a group's total and per-status member counts."""
    status = as_column(status)
    return [
        count("*").alias("total_users"),
        count_if(status == ON_TRACK).alias("users_on_track"),
        count_if(status == SURPLUS).alias("users_in_surplus"),
        count_if(status == DEFICIT).alias("users_in_deficit"),
    ]


def compliance_rating(on_track: ColumnOrName, total: ColumnOrName) -> dict[str, Column]:
    """Return ``compliance_rate_pct`` and a red/amber/green rating based on the rounded rate."""
    rate = rounded_percent(on_track, total)
    rating = when(rate >= GREEN_FROM_PCT, "GREEN").when(rate >= AMBER_FROM_PCT, "AMBER")
    return {"compliance_rate_pct": rate, "compliance_rag": rating.otherwise("RED")}


def feedback_message(
    status: ColumnOrName,
    weekly_delta: ColumnOrName,
    daily_average: ColumnOrName,
    daily_target: ColumnOrName,
    goal: ColumnOrName,
) -> Column:
    """Render the status message, truncating kcal to integers; null if a required value is null."""
    values = {
        "delta": _format_kcal(F.abs(weekly_delta)),
        "avg": _format_kcal(as_column(daily_average)),
        "target": as_column(daily_target).cast("string"),
        "goal": replace(goal, lit("_"), lit(" ")),
    }
    return coalesce(
        *(
            when(as_column(status) == name, _render_template(template, values))
            for name, template in FEEDBACK_TEMPLATES.items()
        )
    )


def _format_kcal(value: Column) -> Column:
    overflow_fallback = when(
        isnotnull(value), format_string("%.0f", value.cast("double"))
    )
    return coalesce(value.try_cast("long").cast("string"), overflow_fallback)


def _render_template(template: str, values: dict[str, Column]) -> Column:
    # concat propagates nulls, whereas format_string would render them as "null".
    parts = []
    for text, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if placeholder:
            parts.append(values[placeholder])
    return concat(*parts)
