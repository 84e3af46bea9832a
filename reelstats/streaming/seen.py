"""The sequence numbers that a stream has read, for batches that are de-duplicated without streaming state.

Numbers are kept as bits, 64 to a row, because a log numbers its records in
turn. A batch looks up only the range of numbers that it holds itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sinks.merged import MergedTable

SEEN = "block long, mask long"
_BIT = "CAST(seq_no & 63 AS INT)"


def _merge(rows: DataFrame) -> DataFrame:
    # In order, so that a lookup skips most of a file.
    return rows.groupBy("block").agg(F.bit_or("mask").alias("mask")).sortWithinPartitions("block")


class SeenNumbers:
    """Numbers by the batches of a run that brought them; call :meth:`add` last in a batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, SEEN, _merge)

    def unseen(self, clicks: DataFrame, low: int | None, high: int | None) -> DataFrame:
        """One row per ``seq_no`` of ``clicks``, all from ``low`` to ``high``, that no batch has added."""
        clicks = clicks.withColumn("block", F.shiftright("seq_no", 6))
        # Copies share a block, so the rows move once for both steps.
        once = clicks.repartition("block").dropDuplicates(["block", "seq_no"])
        if low is None:
            return once.drop("block")
        earlier = self.table.read().where(F.col("block").between(low >> 6, high >> 6)).withColumnRenamed("block", "_block")
        seen = (F.col("block") == F.col("_block")) & F.expr(f"bit_get(mask, {_BIT}) = 1")
        return once.join(earlier, seen, "left_anti").drop("block")

    def add(self, run_id: str, batch_id: int, clicks: DataFrame) -> bool:
        """Add a batch's numbers once; False if it was added before."""
        bit = F.expr(f"shiftleft(1L, {_BIT})")
        marked = clicks.select(F.shiftright("seq_no", 6).alias("block"), bit.alias("mask"))
        return self.table.add_batch(run_id, batch_id, _merge(marked))
