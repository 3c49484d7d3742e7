"""Test the distributions, exact counts and determinism of synthetic data and injected defects."""

import math
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from intake_analytics.plans.synthetic import defects, stand_ins
from intake_analytics.plans.synthetic.deliveries import synthetic_delivery
from intake_analytics.plans.weekly.ingestion import ingest
from intake_analytics.plans.weekly.tables import FOODLOG_FEED
from intake_analytics.schemas import (
    ENTRY_KEY,
    FOODLOG_SCHEMA,
    MEAL_TYPES,
    MEMBERS_SCHEMA,
)
from intake_analytics.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    create_df,
    member,
    settings,
    make_submission,
)


def assert_proportion(count, total, expected):
    assert abs(count / total - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / total
    )


def assert_uniform(values, low, high):
    assert (min(values), max(values)) == (low, high)
    standard_error = statistics.stdev(values) / math.sqrt(len(values))
    assert abs(statistics.mean(values) - (low + high) / 2) <= 5 * standard_error


def test_generated_members_match_expected_distributions(spark):
    rows = stand_ins.generate_members(
        spark, 20_000, week_start=date(2025, 1, 6)
    ).collect()
    assert [row.user_id for row in rows] == [
        f"U{number:06}" for number in range(1, 20_001)
    ]
    assert_uniform([row.age for row in rows], 18, 64)
    assert_uniform([row.weight_kg for row in rows], 55, 110)
    assert_uniform([row.height_cm for row in rows], 155, 194)
    tenure_days = [
        (date(2025, 1, 6) - date.fromisoformat(row.join_date)).days for row in rows
    ]
    assert_uniform(tenure_days, 30, 540)
    assert abs(statistics.correlation(tenure_days, [row.age for row in rows])) < 0.04

    category_counts = Counter(
        (row.gender, row.goal, row.activity_level) for row in rows
    )
    assert len(category_counts) == 2 * 3 * 4
    for (_, goal, activity), count in category_counts.items():
        joint_probability = (
            0.5 * stand_ins.GOAL_SHARES[goal] * stand_ins.ACTIVITY_SHARES[activity]
        )
        assert_proportion(count, len(rows), joint_probability)


def test_synthetic_members_match_source_row_count(spark, sample_dir):
    member_count = read_table(spark, sample_dir, "members").count()
    rows = stand_ins.synthetic_members(spark, sample_dir).collect()
    assert_same_rows(rows, stand_ins.generate_members(spark, member_count).collect())
    assert set(rows).isdisjoint(
        stand_ins.generate_members(spark, member_count, seed=1).collect()
    )


def test_synthetic_foodlog_is_complete_ordered_and_consistent(spark, source_dir):
    rows = sorted(stand_ins.synthetic_foodlog(spark, source_dir).collect())
    users = {
        row.user_id for row in read_table(spark, source_dir, "members").collect()
    } - {None}
    foods = read_table(spark, source_dir, "food_catalog").collect()
    catalog = {row.food_item: row for row in foods}

    assert [row.log_id for row in rows] == [
        f"L{number + 1:010}" for number in range(len(rows))
    ]
    meal_keys = [
        (row.timestamp[:10], row.user_id, MEAL_TYPES.index(row.meal_type))
        for row in rows
    ]
    assert meal_keys == sorted(set(meal_keys))
    user_days = [(f"2024-01-0{day}", user) for day in range(1, 8) for user in users]
    assert {key for key in meal_keys if key[2] < 3} == {
        (*user_day, n) for user_day in user_days for n in range(3)
    }
    assert_proportion(len(rows) - 3 * len(user_days), len(user_days), 0.4)
    for row in rows:
        food = catalog[row.food_item]
        hour, minute, second = map(int, row.timestamp[11:].split(":"))
        assert (food.meal_type, hour, second) == (
            row.meal_type,
            stand_ins.MEAL_HOURS[food[1]],
            0,
        )
        assert minute <= 45
        assert row.calories == pytest.approx(
            4 * row.protein_g + 4 * row.carbs_g + 9 * row.fat_g
        )
        macro_pairs = [
            (actual, base) for actual, base in zip(row[-3:], food[-3:]) if base
        ]
        min_scale = max(
            [0.88, *((actual - 0.0501) / base for actual, base in macro_pairs)]
        )
        assert min_scale <= min(
            [1.12, *((actual + 0.0501) / base for actual, base in macro_pairs)]
        )


def test_foods_are_sampled_uniformly_and_meal_types_without_foods_are_skipped(
    spark, awkward_dir
):
    breakfasts_df = read_table(spark, awkward_dir, "food_catalog").where(
        "meal_type = 'breakfast'"
    )
    log_rows = stand_ins.generate_foodlog(
        stand_ins.generate_members(spark, 1000), breakfasts_df
    ).collect()
    assert (
        max(row.log_id for row in log_rows) == "L0000007000" and len(log_rows) == 7000
    )
    for count in Counter(row.food_item for row in log_rows).values():
        assert_proportion(count, len(log_rows), 1 / 3)


def test_null_injection_affects_exact_fraction_and_preserves_other_values(
    spark, source_dir
):
    members = read_table(spark, source_dir, "members").collect()
    rows = defects.inject_nulls(spark, source_dir).collect()
    assert_same_rows([row[:8] for row in rows], members)
    assert sum(row.height_blanked for row in rows) == len(members) // 50
    assert sum(row.activity_blanked for row in rows) == len(members) // 50
    expected = [
        (
            None if row.height_blanked else row[4],
            None if row.activity_blanked else row[6],
        )
        for row in rows
    ]
    assert repr([row[-2:] for row in rows]) == repr(expected)


def test_null_injection_samples_duplicate_rows_individually_and_columns_independently(
    spark,
):
    rows = defects.blank_profiles(
        create_df(spark, [member("a")] * 2000, MEMBERS_SCHEMA), 0.5
    ).collect()
    assert sum(row.height_blanked for row in rows) == 1000
    assert_proportion(
        sum(row.height_blanked and row.activity_blanked for row in rows), 2000, 0.25
    )


def test_calorie_noise_affects_ten_percent_of_rows(spark, source_dir):
    rows = defects.inject_calorie_noise(spark, source_dir).collect()
    log_df = read_table(spark, source_dir, "foodlog_week")
    assert_same_rows([row[:9] for row in rows], log_df.collect())
    assert_proportion(sum(row.perturbed for row in rows), len(rows), 0.1)
    unchanged_rows = [row for row in rows if not row.perturbed or row.calories is None]
    assert all(repr(row.noisy_calories) == repr(row.calories) for row in unchanged_rows)
    measurable_rows = [
        row for row in rows if row.perturbed and 100 < (row.calories or 0) < math.inf
    ]
    factors = [row.noisy_calories / row.calories for row in measurable_rows]
    assert 0.749 < min(factors) < max(factors) < 1.301
    assert abs(statistics.mean(factors) - 1.025) < 5 * 0.159 / math.sqrt(len(factors))


def test_injected_duplicates_get_next_sequential_ids(spark, source_dir):
    log_rows = read_table(spark, source_dir, "foodlog_week").collect()
    rows = defects.inject_duplicates(spark, source_dir).collect()
    assert_same_rows([row[:9] for row in rows if not row.is_copy], log_rows)
    duplicates = [row for row in rows if row.is_copy]
    max_id = max(int(row.log_id[1:]) for row in log_rows if len(row.log_id or "") == 11)
    expected = [f"L{max_id + number + 1:010}" for number in range(len(log_rows) // 100)]
    assert sorted(row.log_id for row in duplicates) == expected
    assert Counter(repr(row[1:9]) for row in duplicates) <= Counter(
        repr(row[1:]) for row in log_rows
    )


def test_new_ids_start_at_one_when_no_existing_id_is_well_formed(spark):
    result_df = defects.resubmit(
        create_df(spark, [make_submission(None, "a", None)], FOODLOG_SCHEMA), fraction=1
    )
    assert [row.log_id for row in result_df.where("is_copy").collect()] == [
        "L0000000001"
    ]


@pytest.mark.parametrize(
    ("table", "plant"),
    [
        ("members", defects.blank_profiles),
        ("foodlog_week", defects.distort_calories),
        ("foodlog_week", defects.resubmit),
    ],
)
def test_seeded_defects_are_deterministic_across_row_order_and_cluster_settings(
    spark, awkward_dir, table, plant
):
    df = read_table(spark, awkward_dir, table)
    expected = plant(df, 0.3).collect()
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_same_rows(
            plant(df.orderBy(F.hash(*df.columns)), 0.3).collect(), expected
        )
    assert not plant(df, 0.3, seed=1).exceptAll(plant(df, 0.3)).isEmpty()


def test_synthetic_delivery_contains_defects_and_overwrites_previous_output(
    spark, store, sample_dir, tmp_path
):
    synthetic_delivery(spark, sample_dir, size=5, folder=str(tmp_path))
    log_pdf = synthetic_delivery(
        spark, sample_dir, size=150, folder=str(tmp_path)
    ).toPandas()
    null_counts = log_pdf.drop_duplicates("user_id").isna().sum()
    assert null_counts[null_counts > 0].to_dict() == {
        "height_cm": 3,
        "activity_level": 3,
    }
    duplicate_count = log_pdf.duplicated(list(ENTRY_KEY)).sum()
    assert (
        log_pdf.log_id.is_unique
        and duplicate_count == (len(log_pdf) - duplicate_count) // 100
    )
    summary = ingest(store, FOODLOG_FEED, str(tmp_path / "foodlog"), strict=True)
    assert (summary.rows, summary.quarantined_lines) == (len(log_pdf), 0)
