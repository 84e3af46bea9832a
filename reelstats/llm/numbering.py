"""Running totals and gapless numbers within groups of any size.

A window over a whole group would put the group into one task. Here each
group is cut into buckets by a hash of the row's key, totals run within
buckets, and the bucket sums give each bucket its start. The results depend on
the rows alone, so a task that runs again gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 2000


def running_total(
    df: DataFrame, group: list[str], key: Column, into: str, rows: int, weight: Column | None = None
) -> DataFrame:
    """Add the sum of ``weight`` over the rows before each row of its ``group``.

    Without a weight, that numbers the rows from 0. ``key`` orders rows; rows
    equal in it come in any order. ``rows`` is about the size of the table and
    sets the number of buckets.
    """
    weight = F.lit(1) if weight is None else weight
    dealt = df.withColumns({"_weight": weight.cast("long"), "_bucket": F.pmod(F.xxhash64(key), F.lit(max(1, rows // BUCKET_ROWS)))})
    sums = dealt.groupBy(*group, "_bucket").agg(F.sum("_weight").alias("_sum"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.sum("_sum").over(before.partitionBy(*group).orderBy("_bucket"))
    starts = sums.select(*group, "_bucket", F.coalesce(earlier, F.lit(0)).alias("_start"))
    within = F.sum("_weight").over(before.partitionBy(*group, "_bucket").orderBy(key))
    joined = dealt.withColumn("_within", F.coalesce(within, F.lit(0))).join(starts, [*group, "_bucket"])
    return joined.withColumn(into, F.col("_start") + F.col("_within")).drop("_bucket", "_start", "_within", "_weight")
