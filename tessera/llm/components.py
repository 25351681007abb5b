"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored


def _is_starred(edges: DataFrame) -> bool:
    """Whether every node has at most one lower neighbour, which itself has none."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.where("up > 1 or (up = 1 and down = 1)").limit(1).count()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node
    with an edge to another one, except the smallest nodes themselves.

    Each round ties every node's higher neighbours to its smallest neighbour and then its lower
    ones likewise, until all components are stars; that takes a number of rounds that grows with
    the logarithm of the graph. The edges never outnumber those of the input.
    """
    edges = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    while not _is_starred(edges):
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
        least = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
        edges = stored(both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct(), "edges")
        least = stored(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
        lower = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(lower.unionByName(least.withColumnRenamed("least", "low")).distinct(), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
