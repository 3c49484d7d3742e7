"""Test column expressions against hand-computed values and Python Decimal arithmetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct, transform

from intake_analytics.functions import (
    compliance,
    csv_fields,
    dates,
    numeric,
    nutrition,
    text,
)
from intake_analytics.functions.draws import KeyedRandom
from intake_analytics.schemas import DOUBLE, LONG, STRING
from tests.helpers import create_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against (*inputs, expected) tuples."""

    def assert_expression(expression, schema, cases):
        results = (
            create_df(spark, [case[:-1] for case in cases], schema)
            .select(expression)
            .collect()
        )
        assert [value for (value,) in results] == [case[-1] for case in cases]

    return assert_expression


def test_finite_replaces_nan_and_infinity_with_null(check):
    cases = [
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
        (-1.5, -1.5),
    ]
    check(numeric.finite("x"), "x double", cases)


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_arithmetic(spark, partitions):
    rng = random.Random(3)
    values = [
        Decimal(rng.randint(-(10**12), 10**12)).scaleb(-rng.randint(3, 6))
        for _ in range(5000)
    ]
    df = create_df(spark, [(float(value),) for value in values] + [(None,)], "x double")
    total = df.repartition(partitions).agg(numeric.exact_sum("x")).first()[0]
    assert total == float(sum(values))


def test_exact_sum_avoids_floating_point_error(spark):
    df = create_df(spark, [(1e15,), *[(0.1,)] * 3, (-1e15,), (None,)], "x double")
    assert df.agg(numeric.exact_sum("x")).first()[0] == 0.3
    assert df.filter("x IS NULL").agg(numeric.exact_sum("x")).first()[0] is None


def test_exact_sum_handles_high_precision_and_large_values(spark):
    groups = [
        ["100.0499996"],
        ["0.0499996", "0.0000001", "0.0000003", "7"],
        ["1e-20"],
        ["0"],
    ]
    groups += [
        ["1e19", "500"],
        ["1e300", "1"],
        ["1e19", "-1e19", "0.1"],
        ["1234567890.1", "0.2"],
    ]
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    totals_df = (
        create_df(spark, rows, "g int, x double")
        .groupBy("g")
        .agg(numeric.exact_sum("x"))
    )
    expected = [float(sum(map(Decimal, group))) for group in groups]
    assert [total for _, total in sorted(totals_df.collect())] == expected


def test_round_half_even(check):
    cases = [(0.25, 0.2), (0.35, 0.4), (170.45, 170.4), (170.26, 170.3), (-0.75, -0.8)]
    check(numeric.round_half_even("x"), "x double", cases)


def test_percentages_round_exactly(check):
    half_up_cases = [
        (1, 16, 6.3),
        (-1, 16, -6.3),
        (23, 80, 28.8),
        (1, 3, 33.3),
        (1, 0, None),
    ]
    check(numeric.rounded_percent("a", "b"), "a long, b long", half_up_cases)
    half_even_cases = [(1, 16, 6.2), (3, 16, 18.8)]
    check(
        numeric.rounded_percent("a", "b", half_even=True),
        "a long, b long",
        half_even_cases,
    )


def test_parse_timestamp_rejects_invalid_values_and_formats(check):
    valid_cases = [
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
        ("2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
    ]
    invalid_values = [
        *(
            "2023-02-29 08:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 08:00",
            "2024-01-01",
        ),
        *(
            " 2024-01-01 08:00:00",
            "2024-01-01 08:00:00\n",
            "2024-01-01 08:00:00Z",
            "",
            None,
        ),
        *("0000-01-01 00:00:00", "٢٠٢٤-01-01 08:00:00"),
    ]
    check(
        dates.parse_timestamp("t"),
        "t string",
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_parse_date_requires_exact_format(check):
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        ("2024-2-9", None),
        ("2024-02-29 00:00:00", None),
    ]
    check(dates.parse_date("t"), "t string", cases)


def test_date_functions_ignore_session_time_zone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(
        dates.hour_start("t"),
        "t timestamp_ntz",
        [(dst_gap_time, datetime(2024, 3, 10, 2))],
    )
    check(dates.epoch_seconds("t"), "t timestamp_ntz", [(dst_gap_time, 1710037800)])
    parts = struct(*dates.calendar_parts("t").values())
    check(parts, "t timestamp_ntz", [(dst_gap_time, (date(2024, 3, 10), 2, "Sunday"))])


def test_weeks_start_on_monday(check):
    monday = date(2024, 3, 4)
    check(
        dates.week_start("d"), "d date", [(monday, monday), (date(2024, 3, 10), monday)]
    )


def test_mismatch_requires_floating_point_difference_above_twenty(check):
    cases = [
        (520.0, 500.0, False),
        (520.1, 500.0, True),
        (512.2, 492.2, True),
        (None, 5.0, False),
    ]
    check(nutrition.is_mismatch("a", "b"), "a double, b double", cases)


def test_calorie_targets(check):
    basal_rate = nutrition.basal_rate("gender", "kg", "cm", "age")
    target = nutrition.calorie_target(
        nutrition.energy_expenditure(basal_rate, "activity"), "goal"
    )
    cases = [
        ("male", 80.0, 180.0, 30, "moderate", "weight_loss", 2373),
        ("female", 60.0, 165.0, 25, "sedentary", "maintenance", 1686),
        ("male", 90.0, 177.5, 40, None, "muscle_gain", 3274),
        ("other", 70.0, 170.0, 35, "extreme", "other", 2278),
        ("Male", 70.0, 170.0, 35, "moderate", None, 2278),
        ("male", 80.0, 180.0, None, "moderate", "maintenance", None),
        ("male", math.nan, 180.0, 30, "moderate", "maintenance", None),
    ]
    schema = (
        "gender string, kg double, cm double, age long, activity string, goal string"
    )
    check(target, schema, cases)


def test_on_track_bounds_are_inclusive(check):
    cases = [
        (12599.9, 14000, "deficit"),
        (12600.0, 14000, "on_track"),
        (15400.0, 14000, "on_track"),
        (15400.1, 14000, "surplus"),
        (15407.7, 14007, "on_track"),
        (None, 14000, "deficit"),
        (100.0, None, "deficit"),
        (-700.0, -700, "deficit"),
    ]
    check(compliance.goal_status("kcal", "target"), "kcal double, target long", cases)


def test_compliance_rating_uses_rounded_rate(check):
    cases = [(1994, "RED"), (1996, "AMBER"), (3994, "AMBER"), (3995, "GREEN")]
    rating = compliance.compliance_rating("on_track", lit(10_000))["compliance_rag"]
    check(rating, "on_track long", cases)


def test_feedback_truncates_numbers_and_propagates_nulls(check):
    deficit_message = (
        "You consumed 22907 kcal less than your weekly target (10 kcal/day vs 3274 kcal target). "
        "Try to increase your intake to fuel your muscle gain goal."
    )
    cases = [
        ("deficit", -22907.9, 10.9, 3274, "muscle_gain", deficit_message),
        ("deficit", None, None, 3274, "muscle_gain", None),
        ("on_track", 1.0, 10.9, 3274, None, None),
    ]
    message = compliance.feedback_message(
        "status", "delta", "average", "target", "goal"
    )
    check(
        message,
        "status string, delta double, average double, target long, goal string",
        cases,
    )


def test_csv_split_enforces_strict_quoting(check):
    # The malformed lines are synthetic test data.
    long_text = 'x"' * 50_000
    cases = [
        ("a,,b,", ["a", "", "b", ""]),
        ('"a,b","say ""hi""","",c', ["a,b", 'say "hi"', "", "c"]),
        ('"""","",x,""",""",', ['"', "", "x", '","', ""]),
        ('"' + long_text.replace('"', '""') + '",z', [long_text, "z"]),
        *((malformed_line, None) for malformed_line in ('a,"b', 'a"b', '"a"b', ' "a"')),
    ]
    fields = transform(csv_fields.split_fields(col("line")), csv_fields.unescape)
    check(fields, "line string", cases)


def test_parses_csv_values_by_data_type(check):
    def parse_as(data_type):
        return csv_fields.parse_value(col("t"), data_type)

    invalid_cases = [
        (value, None)
        for value in ("12g", "72,5", "1d", "NaN", "Infinity", "1e999", "\t5")
    ]
    check(
        parse_as(DOUBLE),
        "t string",
        [(" -.5 ", -0.5), ("+7.", 7.0), ("1E2", 100.0), *invalid_cases],
    )
    integer_cases = [
        ("34.0", 34),
        ("3.4e1", 34),
        ("34.5", None),
        (str(2**53 + 1), 2**53 + 1),
    ]
    integer_cases += [
        ("3400e-2", 34),
        (" -0.0e999 ", 0),
        ("+.5E1", 5),
        (f"{2**53 + 1}.0", 2**53 + 1),
    ]
    fractional_cases = [
        (value, None) for value in ("1e-999", "34.00000000000000001", "3401e-2")
    ]
    check(
        parse_as(LONG),
        "t string",
        [*integer_cases, *fractional_cases, ("1e30", None), *invalid_cases],
    )
    check(
        parse_as(STRING),
        "t string",
        [("007", "007"), (" NA", " NA"), ("NA", None), ("", None)],
    )


def test_normalizes_name_case_and_whitespace(check):
    cases = [(" CRÊPE \t\r\n au  lait ", "crêpe au lait"), ("\n", ""), (None, None)]
    check(text.plain_name("name"), "name string", cases)


def test_ids_are_zero_padded_without_truncation(check):
    check(text.padded_id("U", "n", 3), "n long", [(7, "U007"), (12345, "U12345")])
    cases = [("L0000000042", 42), ("L42", None), ("L0000000042\n", None), (None, None)]
    check(text.parse_log_number("id"), "id string", cases)


def test_keyed_random_distinguishes_null_positions(spark):
    df = create_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.select(KeyedRandom(1, ["a", "b"]).ticket("any")).distinct().count() == 2
