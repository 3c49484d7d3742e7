"""Tests for the Jaccard similarity join against SQL and a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from intake_analytics.llm import queries, sql
from intake_analytics.llm.cliques import find_cliques
from intake_analytics.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from intake_analytics.llm.prefix_join import (
    Tile,
    build_anchor_members,
    group_prefix_tiles,
)
from intake_analytics.llm.shingles import ranked_shingle_sets
from tests.brute_force import find_connected_components
from tests.compare import assert_same_rows
from tests.helpers import CLUSTER_LIKE_SETTINGS, create_df, settings
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_matches_corpus_sql,
    collect_ordered_by_id,
    create_corpus_df,
    make_document,
    apply_random_edits,
    generate_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(shingle_sets, percent):
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def families():
    """Return a large near-threshold cluster, a chain, shared boilerplate, duplicates and short texts."""
    texts = [
        apply_random_edits(generate_text("family", 90), i, i % 4) for i in range(120)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 80])
        for start in range(300, 0, -6)
    ]
    texts += [f"{generate_text('footer', 40)} {generate_text(i, i)}" for i in range(20)]
    return [*texts, None, "", "", " ", "One two", "one\tTWO", "one two three", "É", "é"]


def make_templated_pages(template, count):
    """Return pages that differ from their template only in a serial number."""
    return [f"{template} page{number}" for number in range(count)]


def templates():
    """Return two linked near-duplicate clusters, some exact duplicates and less similar variants."""
    template = generate_text("template", 150)
    pages = make_templated_pages(template, 90) + make_templated_pages(
        f"{generate_text('banner', 14)} {template}", 60
    )
    return (
        pages + pages[::7] + [apply_random_edits(template, i, i % 7) for i in range(60)]
    )


@pytest.mark.parametrize(
    "texts", [families(), templates()], ids=["families", "templates"]
)
def test_groups_and_link_counts_match_brute_force(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    links = [link[:2] for link in brute_force_similar_pairs(shingle_sets, 80)]
    roots = find_connected_components(links)
    degrees = Counter(node for link in links for node in link)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        groups_df = group_near_duplicates(
            create_corpus_df(spark, texts), SimilarityConfig(slice_texts=16)
        )
        actual = collect_ordered_by_id(
            groups_df, "n_shingles", "component_id", "n_links"
        )
    assert actual == [
        (len(shingle_set), roots.get(i, i), degrees[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def test_clique_links_are_counted_without_pairwise_comparison(spark):
    template = generate_text("template", 150)
    texts = [
        *make_templated_pages(template, 2000),
        f"{generate_text('banner', 30)} {template}",
    ]
    sets_df = ranked_shingle_sets(create_corpus_df(spark, texts), 5, 80)
    members_df = build_anchor_members(sets_df, 80)
    cliques_df = find_cliques(sets_df, members_df, 80, slice_texts=16)
    assert [row.links for row in cliques_df.collect()] == [1999] * 2000
    tiles = group_prefix_tiles(
        sets_df, members_df.join(cliques_df, "text_id", "left"), slice_texts=16
    )
    assert (
        sum(tile["count"] for tile in tiles.count().collect()) == 2000 + 2000 // 16 + 1
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 80, 16), SimilarityConfig(2, 50, 40)]
)
def test_each_similar_pair_is_returned_exactly_once(spark, similarity):
    texts = list(dict.fromkeys(families()))
    expected = brute_force_similar_pairs(
        [shingles(text, similarity.width) for text in texts], similarity.percent
    )
    assert_same_rows(
        find_similar_pairs(create_corpus_df(spark, texts), similarity).collect(),
        expected,
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_tile_filters_preserve_all_similar_pairs(percent):
    rng = random.Random(percent)
    token_sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(200)]
    rows = [
        {
            "size": len(tokens),
            "tokens": sorted(tokens),
            "clique": row_index,
            "slice": 0,
            "low": 0,
            "high": 0,
        }
        | {
            "owns": [
                i
                for i in range(len(tokens))
                if 100 * (len(tokens) - i) >= percent * len(tokens)
            ]
        }
        for row_index, tokens in enumerate(token_sets)
    ]
    links = Tile(pa.Table.from_pylist(rows), percent).links()
    actual = [
        (neighbour, row_index)
        for row_index, neighbours, _ in links
        for neighbour in neighbours
    ]
    assert sorted(actual) == [
        link[:2] for link in brute_force_similar_pairs(token_sets, percent)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    expected = [
        make_document(3, text + " more"),
        make_document(None, generate_text(2, 9)),
        make_document(9, other_text, "de"),
    ]
    expected += [make_document(1, ""), make_document(2, ""), make_document(6, None)]
    duplicates = [
        make_document(4, text),
        make_document(None, text),
        expected[0],
        expected[1],
        make_document(9, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, duplicates + expected, DOCUMENTS_SCHEMA)
    )
    assert_same_rows(deduplicated_df.collect(), expected)


def test_sample_groups_match_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_corpus_sql(groups_df, sample_dir, sql.NEAR_DUPLICATE_GROUPS)
