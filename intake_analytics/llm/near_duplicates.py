"""Near-duplicate detection using an exact Jaccard similarity join on word shingle sets.

Texts are lower-cased (A to Z only) and split on ASCII whitespace. A text's shingles are its
distinct n-grams of ``width`` words, or the whole sequence if it is shorter. Two documents are linked
if their Jaccard similarity is at least ``percent`` / 100. Texts without words are never linked.

Identical texts are deduplicated before the join, so exact duplicates generate no pairs, and neither
does a clique of near duplicates. Shingles are compared by hash; there is no sampling and no limit
on matches per document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    to_json,
)

from intake_analytics.llm.cliques import find_cliques
from intake_analytics.llm.prefix_join import (
    SLICE_TEXTS,
    Tile,
    build_anchor_members,
    group_prefix_tiles,
)
from intake_analytics.llm.rows import text_digest, unwrap_rows, text_or_empty, wrap_rows
from intake_analytics.llm.shingles import ranked_shingle_sets
from intake_analytics.llm.tables import frugal_disk
from intake_analytics.llm.words import WORD
from intake_analytics.operators.components import connected_components
from intake_analytics.operators.joins import splittable
from intake_analytics.sources.scratch import materialize

_PAIRS_SCHEMA = pa.schema(
    {"doc_a": pa.int64(), "doc_b": pa.int64(), "jaccard": pa.float64()}
)


class SimilarityConfig(NamedTuple):
    """Similarity join settings. ``slice_texts`` sets the work unit size and does not affect results."""

    width: int = 5
    percent: int = 80
    slice_texts: int = SLICE_TEXTS


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links``, the number of linked rows.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and is null only
    if every id in the component is null. Links depend only on text: duplicate rows are linked to
    each other, but sharing an id does not create a link.
    """
    texts = _cluster_texts(docs, similarity)
    rows = wrap_rows(docs, "doc_id", text_digest()).join(texts, "digest", "left")
    new_columns = {
        "n_shingles": coalesce("size", lit(0)),
        "component_id": coalesce("leader.first_doc", "doc_id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    return unwrap_rows(rows.withColumns(new_columns), *new_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, plus every row without words.

    The row with the smallest ``doc_id`` is kept; nulls sort last and row content breaks ties.
    """
    texts = _cluster_texts(docs, similarity)
    duplicate_digests = texts.filter(col("digest") != col("leader.digest")).select(
        "digest"
    )
    has_words = text_or_empty().rlike(WORD)
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"), tiebreaker)
    )
    rows = wrap_rows(docs.filter(has_words), "doc_id", text_digest())
    deduplicated = rows.withColumn("place", row_number).filter(col("place") == 1)
    return unwrap_rows(deduplicated.join(duplicate_digests, "digest", "anti")).union(
        docs.filter(~has_words)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_a``, ``doc_b`` and ``jaccard``.

    A text is represented by its smallest ``doc_id``. Unlike ``group_near_duplicates``, the output
    grows quadratically with the size of a near-duplicate cluster.
    """
    shingle_sets = _build_ranked_sets(docs, similarity)
    members = build_anchor_members(shingle_sets, similarity.percent).withColumn(
        "clique", lit(None)
    )
    pairs = group_prefix_tiles(
        shingle_sets, members, similarity.slice_texts
    ).applyInArrow(
        lambda tile: _list_pairs(similarity.percent, tile),
        "doc_a long, doc_b long, jaccard double",
    )
    sorted_ids = array_sort(array("doc_a", "doc_b"))
    return pairs.withColumns({"doc_a": sorted_ids[0], "doc_b": sorted_ids[1]})


def _build_ranked_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    if not 0 < similarity.percent <= 100:
        raise ValueError(
            f"percent must be above 0 and at most 100, got {similarity.percent}"
        )
    with frugal_disk(docs.sparkSession):
        return ranked_shingle_sets(docs, similarity.width, similarity.percent)


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster distinct texts with words, returning ``digest``, ``size``, ``n_links`` and ``leader``."""
    shingle_sets = _build_ranked_sets(docs, similarity)
    _, percent, slice_texts = similarity
    with frugal_disk(docs.sparkSession):
        members = build_anchor_members(shingle_sets, percent)
        cliques = materialize(find_cliques(shingle_sets, members, percent, slice_texts))
        tiles = group_prefix_tiles(
            shingle_sets, members.join(cliques, "text_id", "left"), slice_texts
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: _summarize_edges(percent, tile),
            "text_id long, hub long, links long",
        )
        edges = materialize(
            tile_edges.unionByName(cliques.withColumnRenamed("clique", "hub"))
        )
        roots = connected_components(edges.select("text_id", "hub")).toDF(
            "text_id", "root"
        )
        link_counts = edges.groupBy("text_id").agg(F.sum("links").alias("links"))
        texts = materialize(
            shingle_sets.join(roots, "text_id", "left")
            .join(link_counts, "text_id", "left")
            .select(
                "digest",
                "first_doc",
                "size",
                coalesce("root", "text_id").alias("root"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
    leader = F.min(struct(isnull("first_doc").alias("unnamed"), "first_doc", "digest"))
    return texts.join(
        splittable(texts.groupBy("root").agg(leader.alias("leader"))), "root"
    )


def _summarize_edges(percent: int, table: pa.Table) -> pa.Table:
    """Return one row per linked text in a tile, with its linked document count and ``hub``.

    The hub labels a connected component within the tile, so individual edges need not be emitted.
    """
    text_ids = table["text_id"].to_numpy()
    copy_counts = table["copies"].to_numpy()
    hubs = text_ids.copy()
    link_counts = np.zeros_like(copy_counts)
    for row, neighbours, _ in Tile(table, percent).links():
        link_counts[row] += copy_counts[neighbours].sum()
        link_counts[neighbours] += copy_counts[row]
        hubs_to_merge = np.unique(hubs[np.append(neighbours, row)])
        hubs[np.isin(hubs, hubs_to_merge)] = hubs_to_merge.min()
    return pa.table({"text_id": text_ids, "hub": hubs, "links": link_counts}).filter(
        link_counts > 0
    )


def _list_pairs(percent: int, table: pa.Table) -> pa.Table:
    doc_ids = table["first_doc"]
    sizes = table["size"].to_numpy()
    pair_tables = [_PAIRS_SCHEMA.empty_table()]
    for row, neighbours, overlaps in Tile(table, percent).links():
        jaccard = overlaps / (sizes[row] + sizes[neighbours] - overlaps)
        id_columns = [
            pa.repeat(doc_ids[row], len(neighbours)),
            doc_ids.take(neighbours),
        ]
        pair_tables.append(pa.table([*id_columns, jaccard], schema=_PAIRS_SCHEMA))
    return pa.concat_tables(pair_tables)
