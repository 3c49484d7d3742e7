"""Test DataFrame operators against brute-force results, using multi-partition input."""

import math
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, sha1, spark_partition_id, when

from intake_analytics.functions.draws import KeyedRandom
from intake_analytics.operators import clustering, dedup, joins, neighbours, numbering
from intake_analytics.operators.clipping import clip_outliers
from intake_analytics.operators.clustering import k_means
from intake_analytics.operators.components import connected_components
from intake_analytics.operators.edit_distance import (
    single_edit_links,
    edit_distance_join,
)
from intake_analytics.operators.imputation import fill_with_group_mean
from intake_analytics.operators.ranking import exact_medians, value_ranks
from intake_analytics.operators.sampling import sample_rows, sample_stratified
from intake_analytics.operators.sequences import (
    find_events_within_gap,
    with_next_timestamp,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)

CELLS_SCHEMA = "k string, item int, weight long"
# Adaptive query execution (AQE) skew thresholds, scaled down for test data.
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def draw():
    return random.Random(7)


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_deduplicate_orders_nulls_last_and_matches_null_keys(spark):
    rows = [
        ("a", None, 1.0),
        ("a", "z", math.nan),
        ("a", "z", 9.0),
        (None, "y", None),
        (None, "y", 2.0),
    ]
    df = create_df(spark, rows, "key string, name string, value double")
    assert_same_rows(dedup.deduplicate(df, ["key"]).collect(), [rows[2], rows[4]])
    assert_same_rows(
        dedup.deduplicate(df, ["key"], ["value"]).collect(), [rows[0], rows[4]]
    )


def test_keep_latest_treats_null_version_as_oldest(spark):
    rows = [("a", "x", None), ("a", "b", 1), ("c", "x", None)]
    df = create_df(spark, rows, "k string, v string, n int")
    latest_df = dedup.keep_latest(df, ["k"], ["n"])
    assert_same_rows(latest_df.collect(), [("a", "b", 1), ("c", "x", None)])


def test_deduplicate_new_keys_drops_existing_keys_including_null(spark):
    df = create_df(
        spark, [("a", 2), ("a", 1), ("b", 1), (None, 1)], "key string, value int"
    )
    existing_keys_df = create_df(spark, [("b",), (None,), ("c",)], "key string")
    assert collect_rows(dedup.deduplicate_new_keys(df, existing_keys_df, ["key"])) == [
        ("a", 1)
    ]


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_lookup_is_broadcast_only_within_size_limits(spark, monkeypatch, limit):
    facts_df = spark.range(100)
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        facts_df.join(joins.lookup(lookup_df), "id")
    )
    monkeypatch.setattr(joins, limit, 9)
    joined_df = facts_df.join(joins.lookup(lookup_df), "id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.count() == 10


@pytest.mark.parametrize("prepare", [joins.lookup, joins.splittable])
def test_shuffle_join_splits_skewed_key(spark, monkeypatch, prepare):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(60_000, numPartitions=12).select(
        join_key, sha1(F.hex("id")).alias("payload")
    )
    with settings(spark, SMALL_SKEW_LIMITS):
        joined_df = facts_df.join(
            prepare(facts_df.groupBy("key").count()), "key", "left"
        )
        partition_sizes = Counter(
            row[-1] for row in joined_df.select("*", spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 10_000


def test_join_as_of_matches_latest_state_on_or_before_date(spark):
    jan_1, jan_2, jan_3 = (date(2024, 1, day) for day in (1, 2, 3))
    events = [("a", jan_1), ("a", jan_2), ("a", jan_3), ("b", jan_1)]
    changes = [("a", None, 0), ("a", jan_2, 1), ("b", jan_3, 2)]
    events_df = create_df(spark, events, "k string, d date")
    states_df = create_df(spark, changes, "k string, s date, v int")
    joined_df = joins.join_as_of(events_df, states_df, "k", day="d", since="s").select(
        "k", "d", "v"
    )
    expected = [("a", jan_1, 0), ("a", jan_2, 1), ("a", jan_3, 1), ("b", jan_1, None)]
    assert_same_rows(joined_df.collect(), expected)


def test_mean_imputation_rounds_column_only_if_values_are_missing(spark):
    def impute(*rows):
        return fill_with_group_mean(
            create_df(spark, rows, "g string, x double"), "x", "g"
        ).collect()

    assert_same_rows(impute(("a", 170.26)), [("a", 170.26)])
    unchanged_rows = [("b", None), (None, None), (None, 1.0)]
    assert_same_rows(
        impute(("a", 170.26), ("a", 180.0), ("a", math.nan), *unchanged_rows),
        [("a", 170.3), ("a", 180.0), ("a", 175.1), *unchanged_rows],
    )


def test_row_numbers_are_consecutive_in_sort_order(spark, draw):
    values = [draw.choice([None, 5, 5, draw.randrange(1000)]) for _ in range(3000)]
    df = create_df(spark, [(value,) for value in values], "x int")
    expected = sorted(values, key=lambda value: (value is None, value))
    assert sorted(collect_rows(numbering.add_row_numbers(df, ["x"], "n"))) == list(
        enumerate(expected, 1)
    )


def test_salted_sort_distributes_ties_across_partitions(spark):
    constant_df = spark.range(20_000, numPartitions=20).select(
        (col("id") * 0).alias("x")
    )
    assert get_max_partition_size(numbering.sort_with_salt(constant_df, ["x"])) <= 6000


@pytest.mark.parametrize("top_rows", [1000, 0])
def test_pages_are_disjoint_and_complete(spark, monkeypatch, top_rows):
    monkeypatch.setattr(numbering, "TOP_ROWS", top_rows)
    df = spark.range(25).select((col("id") % 10).alias("x"))
    pages = [
        collect_rows(numbering.page(df, ["x"], offset, 10))
        for offset in (0, 10, 20, 30)
    ]
    assert [len(page) for page in pages] == [10, 10, 5, 0]
    assert sum(pages, []) == list(enumerate(sorted(n % 10 for n in range(25)), 1))


def test_page_rejects_negative_offset(spark):
    with pytest.raises(ValueError, match="negative"):
        numbering.page(spark.range(1), ["id"], -1, 10)


def test_number_duplicates_distributes_skewed_rows_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "COPIES_PER_CHUNK", 100)
    row_counts = {"hot": 5050, "even": 200, "chunk": 100, None: 1}
    df = create_df(
        spark, [(name,) for name in Counter(row_counts).elements()], "x string"
    )
    numbered_df = numbering.number_duplicates(df, "n")
    expected = [
        (name, n + 1) for name, count in row_counts.items() for n in range(count)
    ]
    assert_same_rows(numbered_df.collect(), expected)
    assert get_max_partition_size(numbered_df) < 5050


def test_ranks_and_medians_are_exact(spark, draw):
    groups = {
        "wide": [round(draw.gauss(0, 3000), 1) for _ in range(2000)],
        "ties": [draw.choice([-1.5, 0.0, 2.5]) for _ in range(301)],
        "apart": [-1e9, 0.1],
        None: [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, [*rows, ("nulls", None)], "g string, x double")
    expected_ranks = [
        (
            name,
            value,
            sum(other < value for other in values),
            values.count(value),
            len(values),
        )
        for name, values in groups.items()
        for value in set(values)
    ]
    assert_same_rows(value_ranks(df, ["g"], "x").collect(), expected_ranks)
    expected_medians = [
        (name, statistics.median(values)) for name, values in groups.items()
    ]
    assert_same_rows(exact_medians(df, ["g"], "x", "m").collect(), expected_medians)


@pytest.mark.parametrize(
    ("fraction", "size"), [(0, 0), (0.29, 2900), (0.00015, 1), (1, 10_000)]
)
def test_sample_rows_selects_lowest_random_keys(spark, fraction, size):
    df = spark.range(10_000).select(
        KeyedRandom(1, ["id"]).ticket("test").alias("ticket")
    )
    lowest_keys = sorted(random_key for (random_key,) in df.collect())[:size]
    assert sorted(collect_rows(sample_rows(df, "ticket", fraction))) == list(
        enumerate(lowest_keys, 1)
    )


def test_stratified_sample_size_is_rounded_up_per_stratum(spark):
    stratum = when(col("id") < 700, "exact").when(col("id") < 9999, "large")
    df = spark.range(10_000).select(
        stratum.alias("s"), KeyedRandom(1, ["id"]).ticket("t").alias("t")
    )
    sample_df = sample_stratified(df, ["s"], "t", 0.01).select("s", "draw_no")
    sizes = {"exact": 7, "large": 93, None: 1}
    expected = [(s, n + 1) for s, size in sizes.items() for n in range(size)]
    assert_same_rows(sample_df.collect(), expected)


def test_finds_events_within_gap_across_buckets(spark, draw):
    rows = [
        (draw.choice("ab"), draw.randrange(-2000, 2000), event_id)
        for event_id in range(1500)
    ]
    result_df = find_events_within_gap(
        create_df(spark, rows, "k string, t long, n int"), ["k"], "t", 3, "n"
    )
    expected = [
        (*current, previous[2], current[1] - previous[1])
        for previous, current in pairwise(sorted(rows))
        if previous[0] == current[0] and current[1] - previous[1] <= 3
    ]
    assert_same_rows(result_df.collect(), expected)


def test_finds_next_timestamp_within_and_across_minutes(spark, draw):
    offsets = {
        *draw.sample(range(-600, 600), 150),
        *draw.sample(range(60 * 86_400), 50),
    }
    timestamps = [
        None,
        *(datetime(1970, 1, 1) + timedelta(seconds=n / 2) for n in sorted(offsets)),
    ]
    rows = [("a", timestamp) for timestamp in timestamps] + [("b", timestamps[5])]
    df = create_df(spark, rows, "k string, t timestamp_ntz")
    expected = [("a", *pair) for pair in pairwise([*timestamps, None])] + [
        ("b", timestamps[5], None)
    ]
    assert_same_rows(with_next_timestamp(df, "k", "t", "next").collect(), expected)


def test_connected_components_of_chain_star_and_random_graphs(spark, draw):
    chain_edges = list(pairwise(draw.sample(range(300), 300)))
    star_edges = [(900, leaf) for leaf in range(600, 1000)]
    random_edges = [
        (draw.randrange(2000, 2400), draw.randrange(2000, 2400)) for _ in range(250)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5] + [(5000, 5000)]
    result_df = connected_components(
        create_df(spark, [*edges, (6000, None)], "a int, b int")
    )
    assert_same_rows(
        result_df.collect(), brute_force.find_connected_components(edges).items()
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, draw, limit):
    def generate_words(count):
        return {
            "".join(draw.choices("aé\U0001f372", k=draw.randrange(9)))
            for _ in range(count)
        }

    texts = generate_words(250)
    targets = generate_words(60)
    result_df = edit_distance_join(
        create_df(spark, [(word,) for word in texts], "a string"),
        "a",
        create_df(spark, [(word,) for word in targets], "b string"),
        "b",
        limit,
    )
    pairs = {(a, b, brute_force.edit_distance(a, b)) for a in texts for b in targets}
    assert set(collect_rows(result_df)) == {pair for pair in pairs if pair[2] <= limit}


@pytest.mark.parametrize("length", [4, 64, 130])
def test_single_edit_links_yield_same_components_as_brute_force(spark, draw, length):
    def apply_random_edit(word):
        position = draw.choice(
            [0, 63, 64, 65, len(word) - 1, len(word), draw.randrange(length)]
        )
        inserted = draw.choice(["", "x", "\U0001f372"])
        return word[:position] + inserted + word[position + draw.randrange(2) :]

    words = ["".join(draw.choices("abcé", k=length)) for _ in range(4)]
    for _ in range(36):
        words.append(
            apply_random_edit(
                draw.choice([draw.choice(words), apply_random_edit(draw.choice(words))])
            )
        )
    words = sorted(set(words))
    df = create_df(spark, list(enumerate(words)), "k int, w string")
    actual = collect_rows(single_edit_links(df, "k", "w"))
    expected = [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if abs(len(words[i]) - len(words[j])) <= 1
        and brute_force.edit_distance(words[i], words[j]) == 1
    ]
    assert {tuple(sorted(edge)) for edge in actual} <= set(expected)
    assert brute_force.find_connected_components(
        actual
    ) == brute_force.find_connected_components(expected)


@pytest.mark.parametrize("values_per_task", [10_000, 20, 0])
def test_in_task_and_multi_pass_sigma_clipping_match_brute_force(
    spark, draw, values_per_task
):
    groups = {
        "tailed": [round(draw.lognormvariate(6, 0.6), 1) for _ in range(400)],
        "ladder": [500.0] * 40 + [500.0 + 10**power for power in range(5)],
        "on the limit": [0.3] * 17 + [0.2, 0.4],
        "equal": [0.1] * 7,
        "single": [-3.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, [*rows, (None, 1.0)], "g string, x double")
    result_df = clip_outliers(df, "g", "x", values_per_task=values_per_task)
    expected = [
        (name, *brute_force.compute_sigma_clipped_stats(values))
        for name, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_k_means_recovers_separate_clusters_of_unequal_size(spark, draw):
    sizes = {(10, 10): 2000, (10, 40): 30, (50, 25): 300}
    rows = [
        (draw.gauss(x, 2), draw.gauss(y, 2))
        for (x, y), size in sizes.items()
        for _ in range(size)
    ]
    result_df = k_means(
        create_df(spark, rows, "x double, y double"), ["x", "y"], 3, 1, 0.01
    )
    clusters = sorted(
        result_df.groupBy("segment", "center").count().collect(), key=lambda row: row[2]
    )
    assert [count for *_, count in clusters] == [30, 300, 2000]
    assert np.allclose(
        [row.center for row in clusters], [(10, 40), (50, 25), (10, 10)], atol=1
    )


def test_k_means_with_fewer_points_than_clusters(spark):
    points_df = create_df(spark, [(1.0,), (1.0,), (9.0,)], "x double")
    expected = [(1.0, 0, [1.0]), (1.0, 0, [1.0]), (9.0, 1, [9.0])]
    assert_same_rows(k_means(points_df, ["x"], 5, 1, 0.01).collect(), expected)


def test_neighbour_search_iterates_until_quality_threshold(spark, draw, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 8)
    vectors = np.array([draw.sample([0] * 90 + [1] * 10, 100) for _ in range(400)])
    rows = [(str(key), int(item), 1) for key, item in np.argwhere(vectors)]
    cosine_similarities = vectors @ vectors.T / 10 - np.eye(len(vectors))
    actual = neighbours.nearest_neighbours(
        create_df(spark, rows, CELLS_SCHEMA), "k", 3
    ).collect()
    assert (
        sum(row.similarity for row in actual)
        >= 0.9 * np.sort(cosine_similarities)[:, -3:].sum()
    )


def test_neighbour_search_matches_identical_vectors_and_omits_orthogonal_vector(spark):
    rows = [(f"twin {number}", 1, 2) for number in range(600)] + [("lone", 2, 5)]
    result_df = neighbours.nearest_neighbours(
        create_df(spark, rows, CELLS_SCHEMA), "k", 3
    )
    key_stats_df = result_df.groupBy("k").agg(
        count_distinct("neighbor_id"), F.min("similarity")
    )
    assert_same_rows(key_stats_df.collect(), [(key, 3, 1.0) for key, *_ in rows[:-1]])
    assert result_df.filter("k = neighbor_id").isEmpty()


def test_neighbour_search_raises_when_quality_stalls_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "STRETCH", 1)
    identical_vectors_df = create_df(spark, [("a", 1, 1), ("b", 1, 1)], CELLS_SCHEMA)
    with pytest.raises(neighbours.NeighbourQualityError, match="0%"):
        neighbours.nearest_neighbours(identical_vectors_df, "k", 1)


def test_k_means_coarsens_grid_when_cell_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_GRID_CELLS", 10)
    points_df = create_df(
        spark, [(float(x),) for x in [*range(20), *range(100, 120)]], "x double"
    )
    centroids_df = k_means(points_df, ["x"], 2, 1, 0.01).select("center").distinct()
    assert_same_rows(centroids_df.collect(), [([9.5],), ([109.5],)])


def test_prepartitioned_join_avoids_reshuffle_and_salts_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    df = spark.range(6000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    with joins.laid_out(df, "key") as join:
        joined_df = join(spark.range(6000).toDF("key")).select(
            "*", spark_partition_id()
        )
        partition_sizes = Counter(row[-1] for row in joined_df.collect())
        downstream_plan, cache_node, _ = get_physical_plan(joined_df).partition(
            "InMemoryRelation"
        )
    assert (
        cache_node and "Join" in downstream_plan and "Exchange" not in downstream_plan
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 2000
