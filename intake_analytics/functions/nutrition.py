"""Calorie content and energy requirement calculations."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, rint, try_element_at, when

from intake_analytics.functions.columns import ColumnOrName, as_column
from intake_analytics.functions.numeric import finite, round_half_even

# Atwater factors: kcal per gram of protein, carbohydrate and fat.
KCAL_PER_GRAM = (4, 4, 9)
MISMATCH_TOLERANCE_KCAL = 20
# Energy equivalent of one kilogram of body weight.
KCAL_PER_KG = 7700

# Revised Harris-Benedict equation (Roza and Shizgal, 1984): base, per kg, per cm, per year.
MALE_BMR_COEFFICIENTS = (88.362, 13.397, 4.799, 5.677)
OTHER_BMR_COEFFICIENTS = (447.593, 9.247, 3.098, 4.330)

# Basal metabolic rate multipliers by activity level, and daily kcal adjustments by goal.
ACTIVITY_FACTORS = {"sedentary": 1.2, "light": 1.375, "moderate": 1.55, "active": 1.725}
DEFAULT_ACTIVITY = "moderate"
GOAL_ADJUSTMENTS = {"weight_loss": -500, "muscle_gain": 300}


def macro_calories(*grams: ColumnOrName) -> list[Column]:
    """Convert grams of protein, carbohydrate and fat to kcal, returning one column per macro."""
    return [
        as_column(amount) * kcal
        for amount, kcal in zip(grams, KCAL_PER_GRAM, strict=True)
    ]


def macro_energy(*grams: ColumnOrName) -> Column:
    """Return the unrounded total kcal of the three macros; null if any is null."""
    return reduce(add, macro_calories(*grams))


def calories_from_macros(*grams: ColumnOrName) -> Column:
    """Derive an entry's expected kcal from its three macros, rounded to one decimal place."""
    return finite(round_half_even(macro_energy(*grams)))


def is_mismatch(
    logged: ColumnOrName,
    derived: ColumnOrName,
    tolerance: Column | float = MISMATCH_TOLERANCE_KCAL,
) -> Column:
    """Check whether two calorie values differ by more than ``tolerance``; false on null input."""
    return coalesce(
        F.abs(as_column(logged) - as_column(derived)) > tolerance, lit(False)
    )


def basal_rate(
    gender: ColumnOrName,
    weight_kg: ColumnOrName,
    height_cm: ColumnOrName,
    age: ColumnOrName,
) -> Column:
    """Compute BMR in kcal/day. Only the exact label ``male`` selects the male equation."""
    weight, height, years = map(as_column, (weight_kg, height_cm, age))
    male_bmr, other_bmr = (
        base + per_kg * weight + per_cm * height - per_year * years
        for base, per_kg, per_cm, per_year in (
            MALE_BMR_COEFFICIENTS,
            OTHER_BMR_COEFFICIENTS,
        )
    )
    return when(as_column(gender) == "male", male_bmr).otherwise(other_bmr)


def energy_expenditure(bmr: ColumnOrName, activity_level: ColumnOrName) -> Column:
    """Compute total daily expenditure in kcal; null or unknown levels default to moderate."""
    default = ACTIVITY_FACTORS[DEFAULT_ACTIVITY]
    return as_column(bmr) * _lookup_by_label(activity_level, ACTIVITY_FACTORS, default)


def goal_adjustment(goal: ColumnOrName) -> Column:
    """Return the goal's daily kcal adjustment; unknown goals default to maintenance."""
    return _lookup_by_label(goal, GOAL_ADJUSTMENTS, 0)


def calorie_target(expenditure: ColumnOrName, goal: ColumnOrName) -> Column:
    """Return the goal's daily calorie target, rounded to whole kcal."""
    return rint(as_column(expenditure) + goal_adjustment(goal)).try_cast("long")


def _lookup_by_label(
    label: ColumnOrName, mapping: dict[str, float], default: float
) -> Column:
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup, as_column(label)), lit(default))
