"""Orderings, places and top-k.

* :func:`top_k` keeps the first ``k`` rows of a total order. Spark plans it
  as a distributed top-k (``TakeOrderedAndProject``), never a full sort.
* :func:`top_k_per_group` ranks within groups; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group ships at most ``k``
  rows per task.
* :func:`global_place` numbers every row of a total order 1..n. A window
  without ``PARTITION BY`` would run in a single task; instead the rows are
  range-partitioned and sorted in parallel, each partition is numbered
  locally, and the partition sizes (one row per partition, a bounded table)
  give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index above bit 33


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, place: str = "place") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based place."""
    order = _cols(order)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(place, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """The first ``k`` rows of ``order`` within each group, with their place."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) <= k)


def global_place(
    df: DataFrame,
    order: Sequence[Column | str],
    place: str = "place",
    partitions: int | None = None,
) -> DataFrame:
    """Every row with its 1-based place in ``order`` (which must be total).

    The ranged, numbered rows are checkpointed to the session's checkpoint
    folder so that the partition sizes and the final numbering see the same
    partitions even if tasks are recomputed.
    """
    order = _cols(order)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    numbered = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a broadcast whose size is bounded by `partitions`.
    placed = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return (
        placed.withColumn(place, (F.col("_offset") + local + 1).cast("int"))
        .drop("_part", "_offset", "_row_id")
        .sortWithinPartitions(place)
    )
