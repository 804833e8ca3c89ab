"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on a node that itself hangs on none."""
    hanging = edges.select("high")
    twice = edges.groupBy("high").count().where("count > 1").select("high")
    return edges.join(hanging.withColumnRenamed("high", "low"), "low", "left_semi").select("high").unionByName(twice).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that a link touches; a component is named by its smallest node.

    ``links`` has long columns ``a`` and ``b``.  Alternating star contraction: every node hangs its larger neighbours,
    then its smaller ones, on the smallest it knows.  Both steps are aggregations and joins, so a node with very many
    links is never gathered in one place.  Paths shorten geometrically, so a few rounds suffice.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        # Larger neighbours hang on the smallest.
        larger = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        # Smaller neighbours, and the node itself, hang on the smallest.
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        joined = larger.join(smallest, "high")
        edges = joined.select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")
        ).select("e.high", "e.low").where("high <> low").distinct().checkpoint()
    own = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(own)
