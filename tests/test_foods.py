"""Test food name, portion and calorie factor jobs against brute-force implementations."""

import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from intake_analytics.plans.foods import names, portions
from intake_analytics.plans.history.foodlog import HISTORY
from intake_analytics.plans.history.sql import ENTRY_HISTORY
from intake_analytics.plans.quality.calorie_factors import calorie_factor_fit
from intake_analytics.schemas import MEAL_TYPES
from tests import brute_force
from tests.compare import assert_same_rows, fetch_sql_rows

NAME_COUNTS = (
    "SELECT food_item, count(*) FROM foodlog_uploads WHERE food_item NOTNULL GROUP BY 1"
)


def bounded_edit_distance(left, right, max_distance):
    """Return the edit distance, or None above max_distance; character counts prune most pairs."""
    if (
        abs(len(left) - len(right)) > max_distance
        or (Counter(left) - Counter(right)).total() > max_distance
    ):
        return None
    distance = brute_force.edit_distance(left, right)
    return distance if distance <= max_distance else None


def test_names_match_nearest_catalog_item(spark, source_dir):
    catalog_rows = fetch_sql_rows(source_dir, "SELECT food_item FROM food_catalog")
    catalog = {item: brute_force.plain(item) for (item,) in catalog_rows}
    expected = []
    for name, count in fetch_sql_rows(source_dir, NAME_COUNTS):
        normalized_name = brute_force.plain(name)
        distances = (
            (bounded_edit_distance(normalized_name, normalized_item, 2), item)
            for item, normalized_item in catalog.items()
        )
        best_match = min(
            (pair for pair in distances if pair[0] is not None), default=(None, None)
        )
        expected.append((name, count, *best_match[::-1]))
    assert_same_rows(names.food_name_matching(spark, source_dir).collect(), expected)


def test_names_cluster_transitively_at_edit_distance_one(spark, source_dir):
    counts = Counter()
    for name, count in fetch_sql_rows(source_dir, NAME_COUNTS):
        counts[brute_force.plain(name)] += count
    del counts[""]
    edges = [
        pair for pair in combinations(counts, 2) if bounded_edit_distance(*pair, 1)
    ]
    roots = brute_force.find_connected_components(edges)
    clusters = defaultdict(list)
    for name in sorted(counts, key=lambda name: (-counts[name], name)):
        clusters[roots.get(name, name)].append(name)
    expected = [
        (name, counts[name], cluster[0], len(cluster))
        for cluster in clusters.values()
        for name in cluster
    ]
    assert_same_rows(names.food_name_clusters(spark, source_dir).collect(), expected)


def test_popular_unmatched_foods_become_catalog_candidates(spark, source_dir):
    catalog_rows = fetch_sql_rows(source_dir, "SELECT food_item FROM food_catalog")
    catalog = [brute_force.plain(item) for (item,) in catalog_rows]
    query = f"""
        SELECT food_item, user_id, meal_type, calories, protein_g, carbs_g, fat_g
        FROM ({ENTRY_HISTORY}) WHERE food_item NOTNULL"""
    entries_by_name = defaultdict(list)
    for name, *entry in fetch_sql_rows(source_dir, query):
        entries_by_name[brute_force.plain(name)].append(entry)
    expected = []
    for name, rows in entries_by_name.items():
        users, meals, *nutrients = (
            [v for v in column if v is not None] for column in zip(*rows)
        )
        if (
            name
            and len(set(users)) >= 10
            and all(bounded_edit_distance(name, item, 2) is None for item in catalog)
        ):
            medians = map(statistics.median_low, nutrients)
            most_common_meal = max(MEAL_TYPES, key=meals.count)
            expected.append(
                (name, len(set(users)), len(rows), most_common_meal, *medians)
            )
    assert expected
    assert_same_rows(names.catalog_candidates(spark, source_dir).collect(), expected)


def test_stored_history_produces_same_catalog_candidates(spark, sample_dir, store):
    expected = names.catalog_candidates(spark, sample_dir).collect()
    assert_same_rows(
        names.catalog_candidates(spark, sample_dir, store=store).collect(), expected
    )
    assert expected and store.exists(HISTORY)


def test_typical_calories(spark, source_dir):
    query = f"""
        SELECT food_item, list(calories) FROM ({ENTRY_HISTORY})
        WHERE food_item NOTNULL AND calories NOTNULL GROUP BY 1"""
    expected = [
        (food, *brute_force.compute_sigma_clipped_stats(kcal))
        for food, kcal in fetch_sql_rows(source_dir, query)
    ]
    assert_same_rows(
        portions.typical_food_calories(spark, source_dir).collect(), expected
    )


def test_portion_factors(spark, source_dir):
    query = f"""
        SELECT user_id, food_item, calories FROM ({ENTRY_HISTORY})
        WHERE user_id NOTNULL AND food_item NOTNULL AND calories > 0"""
    user_ids, food_items, calories = zip(*fetch_sql_rows(source_dir, query))
    users, user_idx = np.unique(np.array(user_ids, object), return_inverse=True)
    _, food_idx = np.unique(np.array(food_items, object), return_inverse=True)
    factors = np.ones(len(users))
    for _ in range(10):
        base_calories = np.bincount(food_idx, calories) / np.bincount(
            food_idx, factors[user_idx]
        )
        factors = np.bincount(user_idx, calories) / np.bincount(
            user_idx, base_calories[food_idx]
        )
    expected = zip(users, np.bincount(user_idx).tolist(), factors.tolist())
    assert_same_rows(
        portions.member_portion_factors(spark, source_dir).collect(), expected
    )


def test_calorie_factors_match_least_squares_solution(spark, source_dir):
    query = """
        SELECT upload_date, list([calories, protein_g, carbs_g, fat_g]) FROM foodlog_uploads
        WHERE isfinite(calories + protein_g + carbs_g + fat_g) GROUP BY 1"""
    expected = []
    for upload_date, rows in fetch_sql_rows(source_dir, query):
        nutrients = np.array(rows)
        factors, (residual_sum_squares,), *_ = np.linalg.lstsq(
            nutrients[:, 1:], nutrients[:, 0]
        )
        expected.append(
            (
                upload_date,
                len(rows),
                *factors.tolist(),
                float(residual_sum_squares / len(rows)) ** 0.5,
            )
        )
    assert_same_rows(calorie_factor_fit(spark, source_dir).collect(), expected)


@pytest.mark.parametrize(
    ("grams", "fit"),
    [
        (
            [(10.1, 2.0, 3.3), (1.0, 50.7, 0.0), (4.0, 4.0, 9.9), (7.7, 1.0, 1.0)],
            (4.0, 4.0, 9.0, 0.0),
        ),
        ([(10.1, 2.0, 3.3), (1.0, 50.7, 0.0)], (None,) * 4),
        (
            [(0.1 * n, 0.7 * n * n, 0.1 * n + 0.7 * n * n) for n in range(50)],
            (None,) * 4,
        ),
        ([(1.0, 2.0, 0.0), (3.0, 1.0, 0.0), (5.0, 5.0, 0.0)], (None,) * 4),
        ([], (None,) * 4),
    ],
    ids=["exact", "too few rows", "dependent grams", "no fat", "no complete row"],
)
def test_calorie_factors_are_null_without_unique_solution(spark, tables, grams, fit):
    upload_date = date(2024, 1, 8)
    nutrients = [(4 * p + 4 * c + 9 * f, p, c, f) for p, c, f in grams] + [
        (None, 1.0, 1.0, 1.0)
    ]
    folder = tables(
        foodlog_uploads=[(*[None] * 5, *row, upload_date) for row in nutrients]
    )
    assert_same_rows(
        calorie_factor_fit(spark, folder).collect(), [(upload_date, len(grams), *fit)]
    )
