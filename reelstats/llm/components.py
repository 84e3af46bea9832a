"""Connected components of an undirected graph kept in DataFrames.

Every round links each node and its neighbours to the smallest of them and
keeps distinct links, until all components are stars around their smallest
node. The number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``) with their component's smallest node.

    Returns ``node`` and ``root``. Links from a node to itself, repeated links
    and links with a null end are ignored; nodes without a link are absent.
    """
    checkpoint_root(links.sparkSession)
    stars = _tidy(links.select("a", "b")).checkpoint()
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("degree"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"), "degree")
        near = both.join(lowest, "a")
        # In a star, every node that is not the smallest has one neighbour.
        if near.where((F.col("low") != F.col("a")) & (F.col("degree") > 1)).isEmpty():
            break
        stars = _tidy(near.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b")).checkpoint()
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(stars.select("b", "b").distinct())


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    ends = links.where(F.col("a") != F.col("b"))
    return ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
