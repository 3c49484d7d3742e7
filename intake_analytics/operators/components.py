"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains converge in a logarithmic number of iterations, and the edge list never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from intake_analytics.operators.joins import splittable
from intake_analytics.sources.scratch import make_iterative_materializer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Edges are undirected. Nodes that have only self-loops are excluded.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    checkpoint = make_iterative_materializer(input_edges.sparkSession)
    edges = checkpoint(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    roots = edges.select("low", "low").distinct()
    return edges.toDF("node", "root").union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return splittable(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
