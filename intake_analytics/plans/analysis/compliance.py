"""Weekly compliance analyses: segment cube, band sensitivity, peer ranking and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    grouping_id,
    isnotnull,
    lit,
    try_multiply,
    when,
)

from intake_analytics.functions import compliance
from intake_analytics.functions.draws import DEFAULT_SEED, KeyedRandom
from intake_analytics.functions.numeric import (
    exact_sum,
    finite,
    percent,
    round_half_away,
    rounded_percent,
)
from intake_analytics.operators.joins import join_null_safe, lookup, splittable
from intake_analytics.operators.numbering import number_duplicates
from intake_analytics.operators.ranking import exact_medians, value_ranks
from intake_analytics.operators.sampling import sample_stratified
from intake_analytics.plans.weekly.cleaning import (
    deduplicate_submissions,
    repair_calories,
)
from intake_analytics.plans.weekly.report import (
    get_staged_members,
    build_current_report,
)
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.tables import read_table

SEGMENTS = ("goal", "gender", "activity_level")
SENSITIVITY_BANDS_PCT = (5, 10, 15, 20, 25)
SAMPLE_FRACTION = 0.01


def compliance_cube(report: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Compute compliance and the exact median delta per segment combination, with subtotals.

    ``rolled_up`` is the grouping ID: a bitmask of the segments that a row aggregates over, with the
    first segment as the most significant bit.
    """
    cube_keys = ["rolled_up", *segments]
    base_cols = ["goal_status", "weekly_calorie_delta"]
    subsets = [
        [name for bit, name in enumerate(segments) if mask >> bit & 1]
        for mask in range(2 ** len(segments))
    ]
    histogram = materialize(
        report.groupingSets(
            [base_cols + subset for subset in subsets], *base_cols, *segments
        ).agg(grouping_id().cast("int").alias("rolled_up"), count("*").alias("users"))
    )
    on_track = when(col("goal_status") == compliance.ON_TRACK, col("users")).otherwise(
        0
    )
    rates = (
        histogram.groupBy(*cube_keys)
        .agg(
            F.sum("users").alias("total_users"), F.sum(on_track).alias("users_on_track")
        )
        .withColumns(compliance.compliance_rating("users_on_track", "total_users"))
    )
    medians = exact_medians(
        histogram,
        cube_keys,
        "weekly_calorie_delta",
        "median_weekly_delta",
        weight="users",
    )
    return join_null_safe(rates, medians, cube_keys, "left")


def compute_band_sensitivity(
    report: DataFrame, bands_pct: Sequence[int] = SENSITIVITY_BANDS_PCT
) -> DataFrame:
    """Count statuses per goal, tolerance band and target basis (full week or logged days)."""
    days_by_basis = create_map(
        lit("full_week"), lit(7), lit("logged_days"), "days_logged"
    )
    target = try_multiply("daily_calorie_target", "days")
    status = compliance.goal_status("weekly_calories", target, col("band_pct"))
    return (
        report.select("*", explode(days_by_basis).alias("basis", "days"))
        .withColumn("band_pct", explode(lit(list(bands_pct))))
        .withColumn("goal_status", status)
        .groupBy("goal", "basis", "band_pct")
        .agg(*compliance.status_counts("goal_status"))
        .withColumn(
            "compliance_rate_pct", rounded_percent("users_on_track", "total_users")
        )
    )


def measure_cleaning_impact(members: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compare each staged member's raw, deduplicated and repaired weekly calories."""
    deduplicated = deduplicate_submissions(submissions).withColumn(
        "logged", col("calories")
    )
    cleaned = repair_calories(deduplicated).select(
        "user_id",
        col("logged").alias("deduplicated_calories"),
        col("calories").alias("clean_calories"),
    )
    raw = submissions.select("user_id", finite("calories").alias("raw_calories"))
    calorie_cols = ("raw_calories", "deduplicated_calories", "clean_calories")
    totals = (
        raw.unionByName(cleaned, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*(round_half_away(exact_sum(name)).alias(name) for name in calorie_cols))
    )
    target = compliance.weekly_target("daily_calorie_target")
    return (
        members.join(splittable(totals), "user_id", "left")
        .select(
            "user_id",
            target.alias("weekly_calorie_target"),
            *calorie_cols,
            compliance.goal_status("raw_calories", target).alias("raw_status"),
            compliance.goal_status("clean_calories", target).alias("clean_status"),
        )
        .withColumn("status_changed", col("raw_status") != col("clean_status"))
    )


def rank_among_peers(report: DataFrame) -> DataFrame:
    """Rank members within each goal by absolute weekly calorie delta, ascending."""
    deviations = report.select(
        "user_id", "goal", F.abs("weekly_calorie_delta").alias("miss_kcal")
    )
    deviations = materialize(deviations).filter(isnotnull("miss_kcal"))
    ranks = lookup(value_ranks(deviations, ["goal"], "miss_kcal"))
    rows_above = col("group_rows") - col("rows_below") - col("rows_at")
    return join_null_safe(deviations, ranks, ["goal", "miss_kcal"]).select(
        *deviations.columns,
        col("group_rows").alias("peers"),
        (col("rows_below") + 1).alias("peer_rank"),
        percent(rows_above, "group_rows").alias("closer_than_pct"),
    )


def sample_reports(
    report: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample stratified by goal and status, with sampling weights."""
    strata = ["goal", "goal_status"]
    output_cols = ["user_id", "weekly_calorie_delta", "feedback_message"]
    df = number_duplicates(report.select(*strata, *output_cols), "copy_no")
    df = materialize(
        df.withColumn("ticket", KeyedRandom(seed, df.columns).ticket("sample"))
    )
    weight = col("stratum_rows") / col("stratum_draws")
    return sample_stratified(df, strata, "ticket", fraction).select(
        *strata, "draw_no", "stratum_rows", weight.alias("weight"), *output_cols
    )


def segment_compliance_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down compliance by goal, gender and activity level.

    Returns one row per segment or subtotal, with its compliance rate, rating and median delta from
    the weekly target.
    """
    return compliance_cube(build_current_report(spark, sf_dir))


def compliance_band_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how sensitive the compliance rate is to the definition of "on track".

    Returns one row per goal, tolerance band (5% to 25%) and target basis: seven days as in the
    report, or only the days that the member logged.
    """
    return compute_band_sensitivity(build_current_report(spark, sf_dir))


def cleaning_impact_on_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each member's goal status with and without data cleaning.

    Returns one row per report row, with the raw, deduplicated and repaired weekly calories and the
    status before and after cleaning.
    """
    submissions = read_table(spark, sf_dir, "foodlog_week")
    return measure_cleaning_impact(get_staged_members(spark, sf_dir), submissions)


def peer_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a leaderboard per goal, ranking members closest to their weekly target first.

    Returns one row per report row with a non-null delta, with its exact rank and the percentage of
    peers with a larger absolute delta. Ties share a rank.
    """
    return rank_among_peers(build_current_report(spark, sf_dir))


def stratified_report_sample(
    spark: SparkSession,
    sf_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample reports for coaches to spot-check, stratified so that rare groups are included.

    Samples ``fraction`` of each goal and status, rounded up. Weights scale the sample back to the
    full report, and the same seed always selects the same rows.
    """
    return sample_reports(build_current_report(spark, sf_dir), fraction, seed)
