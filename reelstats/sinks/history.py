"""A table whose every version stays readable, also by the time it was written.

Used for the rank table: each micro-batch writes one version. The batch number
is committed with the version, so a batch that runs again after a stop or a
failure finds itself recorded and adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.sinks.versioned import VersionedTable

_DETAILS = "_meta struct<version: int, label: string, row_count: bigint, create_time: string>"


class SnapshotHistory:
    """Every snapshot that streaming runs wrote, numbered from 1 in order of writing."""

    def __init__(self, spark: SparkSession, root: str, schema=schemas.WINDOW_SNAPSHOT):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.schema = schema

    def append(self, run_id: str, batch_id: int, rows: DataFrame, label: str | None = None) -> bool:
        """Write a batch's rows as the next version; False if the batch has one already.

        The rows get the version's time as ``create_time``; ``label`` is kept with the version.
        """

        def write(latest: int | None) -> bool:
            before = self.table.meta(latest) if latest is not None else {}
            if before.get("runs", {}).get(run_id, -1) >= batch_id:
                return False
            # Clocks of two writers may differ; versions never go back in time.
            now = max(dt.datetime.now(dt.UTC).isoformat(timespec="microseconds"), before.get("create_time", ""))
            path = self.table.new_folder("data")
            rows.withColumn("create_time", F.lit(now).cast("timestamp")).write.parquet(path)
            details = {
                "version": before.get("version", 0) + 1, "label": label, "create_time": now,
                "row_count": self.spark.read.schema(self.schema).parquet(path).count(),
                "runs": before.get("runs", {}) | {run_id: batch_id},
            }
            self.table.commit({"data": path}, after=latest, meta=details)
            return True

        return self.table.update(write)

    def versions(self) -> DataFrame:
        """One row per version: ``version, label, row_count, create_time``."""
        if self.table.version() is None:
            return self.spark.createDataFrame([], "version int, label string, row_count bigint, create_time timestamp")
        commits = self.spark.read.schema(_DETAILS).json(f"{self.table.root}/_commits/*")
        return commits.select("_meta.*").withColumn("create_time", F.col("create_time").cast("timestamp"))

    def read(self, version: int) -> DataFrame:
        return self.table.read("data", self.schema, version - 1)

    def as_of(self, time: dt.datetime) -> DataFrame:
        """The table as it stood at ``time``; empty before the first version."""
        written = self.versions().where(F.col("create_time") <= F.lit(time))
        latest = written.agg(F.max("version").alias("version")).first().version
        return self.spark.createDataFrame([], self.schema) if latest is None else self.read(latest)
