"""Test profile validation on synthetic members with injected data quality issues."""

import math
from datetime import datetime

from intake_analytics.plans.quality.member_list import implausible_profiles
from tests.compare import assert_same_rows
from tests.helpers import member


def make_weight_update(user_id, weight_kg):
    return (
        0,
        user_id,
        datetime(2024, 1, 1),
        "update",
        *member(user_id, weight_kg=weight_kg)[1:],
    )


def test_flags_invalid_values_and_suggests_corrections(spark, tables):
    members = [
        member("sound"),
        member("gaps", age=None, gender=None, weight_kg=math.inf, height_cm=math.nan),
        member("metres", height_cm=1.8),
        member("pounds", weight_kg=176.4),
        member("flat", height_cm=0.0),
        member("ancient", age=130),
        member("capital", gender="Male"),
        member(None, activity_level="moderate "),
        *[member("twice", goal="")] * 2,
    ]
    folder = tables(
        members=members, member_updates=[make_weight_update("pounds", 81.0)]
    )
    assert_same_rows(
        implausible_profiles(spark, folder).collect(),
        [
            ("metres", "height_cm", "in_metres", "1.8", "180.0", 1548, 2873),
            ("pounds", "weight_kg", "in_pounds", "176.4", "80.0", 4875, 2873),
            ("flat", "height_cm", "out_of_range", "0.0", None, 1534, None),
            ("ancient", "age", "out_of_range", "130", None, 1993, None),
            ("capital", "gender", "misspelt", "Male", "male", 2503, 2873),
            (None, "activity_level", "misspelt", "moderate ", "moderate", 2873, 2873),
            *[("twice", "goal", "unknown_label", "", None, 2873, None)] * 2,
        ],
    )


def test_detects_weight_in_pounds_when_height_is_in_metres(spark, tables):
    members = [member("both", weight_kg=176.4, height_cm=1.75)]
    folder = tables(members=members, member_updates=[make_weight_update("both", 79.0)])
    issues_df = implausible_profiles(spark, folder).select("problem", "suggested")
    assert_same_rows(
        issues_df.collect(), [("in_pounds", "80.0"), ("in_metres", "175.0")]
    )


def test_flags_pounds_only_when_confirmed_by_weight_updates(spark, tables):
    members = [
        member(user, weight_kg=140.0, height_cm=175.0)
        for user in ("heavy", "unweighed")
    ]
    members.append(member("light", weight_kg=125.0, height_cm=170.0))
    weight_updates = [
        make_weight_update("heavy", 138.0),
        make_weight_update("light", 57.0),
    ]
    issues_df = implausible_profiles(
        spark, tables(members=members, member_updates=weight_updates)
    )
    assert_same_rows(
        issues_df.select("user_id", "problem", "suggested").collect(),
        [("unweighed", "unusual_for_height", None), ("light", "in_pounds", "56.7")],
    )
