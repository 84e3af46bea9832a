"""Balanced label propagation: linked rows move into the same shard, rows without links make room.

Rows that share a sketch are linked to the first of them. In each round, every
linked row looks at the shards of the rows it is linked to and asks for the one
that holds most of them. As many requests are granted as the wanted shard has
rows without links; these take the places that the others leave, so no shard
changes its size. Links lead from a row to an earlier one, so rounds end: a row
settles once those before it have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.numbering import running_total
from reelstats.llm.staging import staged


def links_of(rows: DataFrame) -> DataFrame:
    """Links ``(row, hub)`` from each row to the first row that shares one of its sketches.

    ``rows`` has ``row`` (a unique number) and ``sketches`` (an array of numbers).
    """
    buckets = rows.select("row", F.explode("sketches").alias("sketch"))
    first = buckets.groupBy("sketch").agg(F.min("row").alias("hub"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return buckets.join(first, "sketch").where("row <> hub").select("row", "hub")


def propagate(placed: DataFrame, links: DataFrame, total: int) -> DataFrame:
    """Move rows between shards until none can come closer to its links: ``row, shard, movable``.

    ``placed`` has ``row``, ``shard`` and ``movable``; other rows stay where they
    are, but attract the rows linked to them. ``total`` is about the number of rows.
    """
    links = staged(links, "shard-links")
    linked = links.select("row").union(links.select("hub")).distinct()
    spare = placed.where("movable").join(linked, "row", "left_anti").withColumn("spare", F.lit(True))
    placed = staged(placed.join(spare.select("row", "spare"), "row", "left"), "shard-placed")
    while True:
        there = links.join(placed.select(F.col("row").alias("hub"), F.col("shard").alias("wanted")), "hub")
        votes = there.groupBy("row", "wanted").agg(F.count(F.lit(1)).alias("votes"))
        # The row's own shard wins ties.
        asking = votes.join(placed.where("movable").select("row", "shard"), "row")
        best = asking.groupBy("row", "shard").agg(
            F.max(F.struct("votes", (F.col("wanted") == F.col("shard")).alias("own"), (-F.col("wanted")).alias("wanted"))).alias("best")
        )
        moves = best.where("not best.own").select("row", "shard", (-F.col("best.wanted")).alias("wanted"))
        movers = running_total(moves, ["wanted"], F.col("row"), "turn", total)
        room = placed.where("spare").select(F.col("row").alias("partner"), F.col("shard").alias("wanted"))
        swaps = movers.join(running_total(room, ["wanted"], F.col("partner"), "turn", total), ["wanted", "turn"])
        swaps = staged(swaps.select("row", "shard", "partner", "wanted"), "shard-swaps")
        if swaps.isEmpty():
            return placed.drop("spare")
        moved = swaps.select("row", F.col("wanted").alias("new")).union(swaps.select("partner", "shard"))
        placed = placed.join(moved, "row", "left").select("row", F.coalesce("new", "shard").alias("shard"), "movable", "spare")
        placed = staged(placed, "shard-placed")
