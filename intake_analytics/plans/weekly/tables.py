"""Table definitions for the weekly pipeline."""

from dataclasses import dataclass

from pyspark.sql.types import MapType, StructType

from intake_analytics.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    FOODLOG_SCHEMA,
    INT,
    LONG,
    MEMBERS_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from intake_analytics.sources.store import Table

# Extra source columns are stored in a map keyed by name, which keeps the table schema stable.
EXTRA_COLUMNS_SCHEMA = schema(extra_columns=MapType(STRING, STRING))
REJECTED_LINES_SCHEMA = schema(file=STRING, problem=STRING, line=STRING)

RAW_MEMBERS = Table("raw", "members", schema(MEMBERS_SCHEMA, EXTRA_COLUMNS_SCHEMA))
RAW_FOODLOG = Table("raw", "foodlog", schema(FOODLOG_SCHEMA, EXTRA_COLUMNS_SCHEMA))

STAGED_MEMBERS = Table(
    "staging",
    "members",
    schema(MEMBERS_SCHEMA, join_date=TIMESTAMP, daily_calorie_target=LONG),
)
STAGED_FOODLOG = Table(
    "staging",
    "foodlog",
    schema(
        FOODLOG_SCHEMA,
        timestamp=TIMESTAMP,
        calories_from_macros=DOUBLE,
        macro_mismatch=BOOLEAN,
        date=DATE,
        hour=INT,
        weekday=STRING,
    ),
)

REPORT = Table(
    "analytics",
    "weekly_report",
    schema(
        user_id=STRING,
        gender=STRING,
        age=LONG,
        goal=STRING,
        activity_level=STRING,
        daily_calorie_target=LONG,
        weekly_calories=DOUBLE,
        avg_daily_calories=DOUBLE,
        weekly_protein_g=DOUBLE,
        weekly_carbs_g=DOUBLE,
        weekly_fat_g=DOUBLE,
        days_logged=LONG,
        weekly_calorie_target=LONG,
        weekly_calorie_delta=DOUBLE,
        goal_status=STRING,
        macro_protein_pct=DOUBLE,
        macro_carbs_pct=DOUBLE,
        macro_fat_pct=DOUBLE,
        data_quality_mismatch_pct=DOUBLE,
        feedback_message=STRING,
        week_processed=STRING,
    ),
)
INSIGHTS = Table(
    "analytics",
    "company_insights",
    schema(
        goal=STRING,
        total_users=LONG,
        avg_daily_kcal=DOUBLE,
        avg_daily_target=DOUBLE,
        avg_weekly_delta=DOUBLE,
        users_on_track=LONG,
        users_in_surplus=LONG,
        users_in_deficit=LONG,
        compliance_rate_pct=DOUBLE,
        avg_days_logged=DOUBLE,
        compliance_rag=STRING,
        week_processed=STRING,
    ),
)

LAYERS = {
    "raw": (RAW_MEMBERS, RAW_FOODLOG),
    "staging": (STAGED_MEMBERS, STAGED_FOODLOG),
    "analytics": (REPORT, INSIGHTS),
}


@dataclass(frozen=True)
class Feed:
    """A CSV feed, defined by its required schema and target table."""

    name: str
    schema: StructType
    table: Table

    @property
    def quarantine(self) -> Table:
        return Table("quarantine", self.name, REJECTED_LINES_SCHEMA)

    @property
    def numeric_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType != STRING]


MEMBER_FEED = Feed("members", MEMBERS_SCHEMA, RAW_MEMBERS)
FOODLOG_FEED = Feed("foodlog", FOODLOG_SCHEMA, RAW_FOODLOG)
