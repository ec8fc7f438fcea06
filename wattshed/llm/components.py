"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from wattshed.llm.rows import look_up
from wattshed.runtime import materialize


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among the node and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = look_up(
        edges, nodes.withColumnRenamed("node", "low"), "low", "degree", spread_by="high"
    )
    return joined.select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    joined = look_up(
        edges,
        nodes.withColumnRenamed("node", "high"),
        "high",
        "degree",
        spread_by="low",
    )
    return joined.selectExpr("if(low = lowest, high, low) as high", "lowest as low")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for every node in the ``(left, right)`` pairs.

    The component id is the smallest reachable node. Steps never increase the edge count, and any graph
    converges to stars in O(log^2 n) steps. Each step is materialized, so losing an executor recomputes
    at most one. Self-loops and pairs with a null endpoint are ignored.
    """
    valid_pairs = pairs.filter(col("left") != col("right"))
    edges = valid_pairs.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    steps = cycle([_large_star, _small_star])
    while True:
        edges = materialize(edges.distinct())
        nodes = materialize(_aggregate_neighbours(edges))
        if nodes.filter("lowest < node and degree > 1").isEmpty():
            return nodes.select("node", col("lowest").alias("component_id"))
        edges = next(steps)(edges, nodes)
