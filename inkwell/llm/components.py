"""Connected components of a graph whose nodes and links are rows, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``src, dst``; a component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
    knows, which ends in one star for each component after few rounds. Hubs are never gathered: only
    their minimum is aggregated, and joined back to their links.
    """
    # Links run from the larger node to the smaller.
    links = links.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                links.select("dst", "dst").distinct())
        before = state
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("least"))
        large = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(least, "src")
        links = small.select("src", F.col("least").alias("dst")).union(
            small.where("dst != least").select(F.col("dst"), F.col("least"))).distinct().checkpoint()
