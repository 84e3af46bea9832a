"""Pieces shared by the click-stream jobs.

A redelivered copy repeats its original's ``seq_no``. Files may arrive in any
order and any time after their records were logged, so no watermark bounds the
de-duplication: the state store keeps every sequence number seen, on disk
(RocksDB), and no click is ever dropped as late.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelstats.functions import parse_click_time, parse_movie_id

log = logging.getLogger(__name__)


def run_id_for(checkpoint: str) -> str:
    """A run id that is stable across restarts of one checkpoint and differs
    between checkpoints (batch ids restart at 0 in every run)."""
    return "run-" + hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def typed_stream(records: DataFrame) -> DataFrame:
    """Parsed ids and times, invalid ids dropped, ingest time kept."""
    return records.select(
        "seq_no",
        "ingest_time",
        parse_movie_id("movie_id").alias("movie_id"),
        parse_click_time("click_time").alias("event_time"),
    ).where(F.col("movie_id").isNotNull())


def deduped_clicks(records: DataFrame) -> DataFrame:
    """Typed clicks with redelivered copies removed across micro-batches."""
    return typed_stream(records).dropDuplicates(["seq_no"])


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a query; ``trigger=None`` processes what is available, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query; a failed batch fails the caller."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
