"""Sliding-window counts that span micro-batches, bounded by a watermark.

Clicks carry their own event time, so here the watermark is on
``event_time``: the engine keeps a window's count in state until the
watermark (the largest event time seen, minus the delay) passes the
window's end, drops clicks that arrive behind it, and evicts closed
windows. Copies of a record share its event time, so the de-duplication
keys on ``(seq_no, event_time)`` under the same watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions import window_text
from reelstats.operators.windows import SLIDING_SIZE, SLIDING_SLIDE
from reelstats.sinks.versioned import VersionedTable
from reelstats.streaming.common import start, typed_stream

WATERMARK_DELAY = "10 seconds"
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
WINDOWS = "movie_id int, click_count long, window_start string, window_end string"


def watermarked_counts(records: DataFrame, delay: str = WATERMARK_DELAY, size: str = SLIDING_SIZE,
                       slide: str = SLIDING_SLIDE) -> DataFrame:
    """Windowed counts of a raw click-record stream."""
    return counts_of_clicks(typed_stream(records), delay, size, slide)


def counts_of_clicks(clicks: DataFrame, delay: str = WATERMARK_DELAY, size: str = SLIDING_SIZE,
                     slide: str = SLIDING_SLIDE) -> DataFrame:
    """Windowed counts of typed clicks ``(seq_no, movie_id, event_time)``."""
    clicks = (
        clicks.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .dropDuplicates(["seq_no", "event_time"])
    )
    counted = clicks.groupBy(F.window("event_time", size, slide).alias("w"), "movie_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    return counted.select(
        "movie_id",
        "click_count",
        window_text("w.start").alias("window_start"),
        window_text("w.end").alias("window_end"),
    )


def closed_window_counts(records: DataFrame, sink: str, checkpoint: str, trigger: str | None = "5 seconds",
                         delay: str = WATERMARK_DELAY, size: str = SLIDING_SIZE,
                         slide: str = SLIDING_SLIDE) -> StreamingQuery:
    """Append each window's count once, when the watermark closes it."""
    counts = watermarked_counts(records, delay, size, slide)
    writer = counts.writeStream.format("parquet").option("path", sink).outputMode("append")
    return start(writer, checkpoint, trigger)


class WindowStore:
    """Window counts by day; an upsert rewrites the days it touches and publishes them in one commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def read(self) -> DataFrame:
        return self.table.read("data", WINDOWS)

    def upsert(self, changed: DataFrame) -> int:
        """Replace the stored rows of the changed ``(movie_id, window_start)`` keys."""
        changed = changed.withColumn("window_day", F.substring("window_start", 1, 10))
        days = [row["window_day"] for row in changed.select("window_day").distinct().collect()]

        def merge(version: int | None) -> int:
            folders = self.table.parts(version).get("data") or {} if version is not None else {}
            merged = changed
            if paths := [folders[day] for day in days if day in folders]:
                stored = self.spark.read.schema(WINDOWS).parquet(*paths)
                kept = stored.join(changed.select("movie_id", "window_start"), ["movie_id", "window_start"], "left_anti")
                merged = kept.withColumn("window_day", F.substring("window_start", 1, 10)).unionByName(changed)
            path = self.table.new_folder("data")
            merged.write.partitionBy("window_day").parquet(path)
            return self.table.commit({"data": folders | self.table.subfolders(path)}, after=version)

        return self.table.update(merge)


def upserted_window_counts(records: DataFrame, root: str, checkpoint: str, trigger: str | None = "5 seconds",
                           delay: str = WATERMARK_DELAY, size: str = SLIDING_SIZE,
                           slide: str = SLIDING_SLIDE) -> StreamingQuery:
    """Update mode: every batch's changed window counts upserted into ``root``."""
    store = WindowStore(records.sparkSession, root)
    counts = watermarked_counts(records, delay, size, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice: the stateful plan runs once
        try:
            store.upsert(batch)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    # A batch without clicks changes no count; it would only clear closed windows from the state, which the next one does.
    conf = records.sparkSession.conf
    before = conf.get(EMPTY_BATCHES)
    conf.set(EMPTY_BATCHES, "false")
    try:
        return start(writer, checkpoint, trigger)
    finally:
        conf.set(EMPTY_BATCHES, before)
