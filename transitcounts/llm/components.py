"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitcounts.llm.storage import shared_table


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link to another one.

    links: two long columns `a` and `b`, in any order and number. Returns `node` and `component` for all
    nodes but the smallest of each component. Each round connects every node's larger neighbours to its
    smallest one, then every node's smaller neighbours likewise; paths shorten by halves until each
    component is a star around its smallest node. Nothing but two numbers a round reaches the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = shared_table(edges), None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = shared_table(small.union(smallest).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
