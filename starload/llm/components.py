"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces a node's links by links to its smallest neighbour, so link counts never
grow and every component shrinks to one star around its smallest id.  Links stay in Spark
tables; only their number and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.files import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "near")
    smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(smallest, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(smallest, "high")
    moved = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (high, low; high > low, distinct) to (node, component) for every linked node.

    ``component`` is the smallest id that links reach from the node.
    """
    links = materialize(links, "links")
    state = _state(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)), "links")
        now = _state(links)
        if now == state:
            break
        state = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )
