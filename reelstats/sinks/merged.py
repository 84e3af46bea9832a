"""A table of summaries that merge: batches only add to it, reading puts them together.

Bursts of clicks and fading scores of two parts of a log merge into those of
the whole, in any order. So a micro-batch writes its own summary as a new part,
whatever the table's size. Every so many parts are merged into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstats.sinks.versioned import VersionedTable

MAX_PARTS = 16


class MergedTable:
    """Parts of summaries; ``merge`` turns the rows of several parts into those of their union."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, merge: Callable[[DataFrame], DataFrame],
                 keep_seconds: float | None = None, max_parts: int = MAX_PARTS):
        self.table = VersionedTable(spark, root, keep_seconds)
        self.schema = spark.createDataFrame([], schema).schema
        self.merge = merge
        self.max_parts = max_parts

    def add_batch(self, run_id: str, batch_id: int, rows: DataFrame) -> bool:
        """Add one micro-batch's summary once; False if the batch was added before."""

        def write(version: int | None) -> bool:
            meta = self.table.meta(version) if version is not None else {}
            runs = meta.get("runs", {})
            if runs.get(run_id, -1) >= batch_id:
                return False
            parts = (self.table.parts(version).get("data") or {}) if version is not None else {}
            new = rows
            if len(parts) >= self.max_parts:
                new, parts = self.merge(self._stored(version).unionByName(rows)), {}
            path = self.table.new_folder("data")
            new.write.mode("errorifexists").parquet(path)
            parts = parts | {f"{run_id}/{batch_id}": path}
            self.table.commit({"data": parts}, after=version, meta={"runs": runs | {run_id: batch_id}})
            return True

        return self.table.update(write)

    def _stored(self, version: int | None = None) -> DataFrame:
        return self.table.read("data", self.schema, version)

    def read(self) -> DataFrame:
        return self.merge(self._stored())
