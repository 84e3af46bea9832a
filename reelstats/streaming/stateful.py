"""Click-stream jobs whose running state lives in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.leaderboard import totals_order
from reelstats.operators.ranking import top_k
from reelstats.sinks.stores import SnapshotTable
from reelstats.streaming.common import deduped_clicks, start

TOP_SCHEMA = T.StructType([
    T.StructField("place", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("total_click", T.LongType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("increment", T.LongType()),
])
CATEGORY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("clicks", T.LongType()),
])


def _replace_each_batch(table: SnapshotTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    return write


def stateful_click_totals(records: DataFrame, table: SnapshotTable, checkpoint: str,
                          trigger: str | None = "5 seconds") -> StreamingQuery:
    """Cumulative clicks per movie in streaming state; every batch replaces
    ``table`` with the complete counts."""
    counts = deduped_clicks(records).groupBy("movie_id").agg(F.count(F.lit(1)).alias("increment"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(table))
    return start(writer, checkpoint, trigger)


def streaming_category_totals(records: DataFrame, catalog: DataFrame, table: SnapshotTable, checkpoint: str,
                              trigger: str | None = "5 seconds") -> StreamingQuery:
    """Running clicks per category: the stream joined to the static catalogue."""
    movies = catalog.select(F.col("movie_id").cast("int").alias("movie_id"), "category").distinct()
    clicks = deduped_clicks(records).select("movie_id")
    joined = clicks.join(movies, "movie_id")
    counts = joined.groupBy("category").agg(F.count(F.lit(1)).alias("clicks"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(table))
    return start(writer, checkpoint, trigger)


def live_top_movies(records: DataFrame, table: SnapshotTable, checkpoint: str, n: int = 10,
                    trigger: str | None = "5 seconds") -> StreamingQuery:
    """The ``n`` most clicked movies so far, refreshed after every batch.

    Counts only grow, so the new top ``n`` is found among the previous top
    ``n`` and the movies this batch updated: the state store emits only
    those (update mode), and each refresh reads ``n`` stored rows plus the
    batch's changes instead of every movie.
    """
    counts = deduped_clicks(records).groupBy("movie_id").agg(F.count(F.lit(1)).alias("total_click"))

    def replace_top(updated: DataFrame) -> None:
        previous = table.read().select("movie_id", "total_click")
        candidates = previous.unionByName(updated.select("movie_id", "total_click")).groupBy("movie_id").agg(
            F.max("total_click").alias("total_click")
        )
        table.replace(top_k(candidates, totals_order(), n).select("place", "movie_id", "total_click"))

    def refresh(updated: DataFrame, batch_id: int) -> None:
        # Cached so the stateful plan runs once.
        updated = updated.persist()
        try:
            if updated.count():
                replace_top(updated)
        finally:
            updated.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(refresh)
    return start(writer, checkpoint, trigger)


def enrich_stream(records: DataFrame, catalog: DataFrame, sink: str, checkpoint: str,
                  trigger: str | None = "5 seconds") -> StreamingQuery:
    """Every click with its catalogue title and category, appended to Parquet."""
    lines = catalog.select(F.col("movie_id").cast("int").alias("movie_id"), "title", "category").distinct()
    clicks = deduped_clicks(records).select("seq_no", "movie_id", "event_time")
    enriched = clicks.join(lines, "movie_id", "left").select(
        "seq_no", "movie_id", "event_time", "title", "category"
    )
    writer = enriched.writeStream.format("parquet").option("path", sink).outputMode("append")
    return start(writer, checkpoint, trigger)


def ingest_clicks(records: DataFrame, sink: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append typed, de-duplicated clicks to a Parquet clicks table.

    The file sink commits each batch's files in its own log, so a restart
    continues after the last committed batch without loss or duplicates.
    """
    clicks = deduped_clicks(records).select("seq_no", "movie_id", "event_time")
    writer = clicks.writeStream.format("parquet").option("path", sink).outputMode("append")
    return start(writer, checkpoint, trigger)
