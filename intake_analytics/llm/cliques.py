"""Find near-duplicate cliques from a similarity bound, without pairwise comparisons.

Pages generated from one template differ only in a date or a name, and pass every filter of the
similarity join. Their *centroid* is the set of tokens that most of them contain. Two texts that
contain ``a`` and ``b`` of its ``c`` tokens share at least ``a + b - c``. If each uses at most half
of the slack that the threshold allows, they are guaranteed to match, so all such texts form a
*clique* whose edges can be counted directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    struct,
)

from intake_analytics.llm.prefix_join import slice_count
from intake_analytics.operators.joins import lookup, splittable
from intake_analytics.sources.scratch import materialize


def find_cliques(
    token_sets: DataFrame, members: DataFrame, threshold_pct: int, slice_texts: int
) -> DataFrame:
    """Return the ``clique`` id and in-clique degree (``links``) of each ``text_id`` in a clique.

    A clique's id is its smallest ``text_id``. Only anchors that span multiple slices are searched.
    A text belongs to at most one clique.
    """
    text_anchors = lookup(_assign_largest_anchors(members, slice_texts))
    texts = token_sets.join(text_anchors, "text_id")
    overlap = size(array_intersect("tokens", "centre")).cast("long")
    is_near_centroid = (100 + threshold_pct) * (
        2 * overlap - size("centre")
    ) >= 2 * threshold_pct * col("size")
    clique_members = materialize(
        texts.join(splittable(_compute_centroids(texts, text_anchors)), "anchor")
        .filter(is_near_centroid)
        .select("anchor", "text_id", "copies")
    )
    cliques = clique_members.groupBy("anchor").agg(
        F.min("text_id").alias("clique"), F.sum("copies").alias("documents")
    )
    degree = (col("documents") - col("copies")).alias("links")
    return clique_members.join(splittable(cliques), "anchor").select(
        "text_id", "clique", degree
    )


def _assign_largest_anchors(members: DataFrame, slice_texts: int) -> DataFrame:
    """Return the largest ``anchor`` per ``text_id``, among anchors that span multiple slices."""
    hot_anchors = (
        members.groupBy("anchor")
        .agg(count("*").alias("texts"), F.sum("shared").alias("volume"))
        .filter(slice_count(col("texts"), col("volume"), slice_texts) > 1)
    )
    largest_anchor = F.max(struct("texts", "anchor"))["anchor"].alias("anchor")
    return (
        members.join(splittable(hot_anchors), "anchor")
        .groupBy("text_id")
        .agg(largest_anchor)
    )


def _compute_centroids(texts: DataFrame, text_anchors: DataFrame) -> DataFrame:
    """Collect the tokens that occur in more than half of each anchor's texts.

    A centroid therefore has fewer than twice as many tokens as the anchor's average text.
    """
    anchor_sizes = text_anchors.groupBy("anchor").agg(count("*").alias("texts"))
    return (
        texts.select("anchor", explode("tokens").alias("token"))
        .groupBy("anchor", "token")
        .count()
        .join(splittable(anchor_sizes), "anchor")
        .filter(2 * col("count") > col("texts"))
        .groupBy("anchor")
        .agg(collect_list("token").alias("centre"))
    )
