"""The trending job: window snapshot and exactly-once all-time totals.

Each micro-batch (run on the driver by ``foreachBatch``, its work on the
executors) replaces the window snapshot with that batch's sliding-window
counts and adds the batch's per-movie clicks to the totals store. The store
records ``(run_id, batch_id)`` in the same commit as the new totals, so a
batch replayed after a failure or restart adds nothing; a failed write
raises and fails the query rather than losing the batch. A
batch without valid clicks leaves an empty snapshot.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.clicks import click_increments
from reelstats.operators.windows import SLIDING_SIZE, SLIDING_SLIDE, windowed_click_counts
from reelstats.sinks.stores import SnapshotTable, TotalsStore, stamp_rows
from reelstats.streaming.common import deduped_clicks, run_id_for, run_to_end, start

log = logging.getLogger(__name__)


def trending_job(
    spark: SparkSession,
    records: DataFrame,
    snapshot: SnapshotTable | None,
    totals: TotalsStore | None,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    size: str = SLIDING_SIZE,
    slide: str = SLIDING_SLIDE,
) -> StreamingQuery:
    """Start the job over a stream of raw click records.

    ``snapshot`` or ``totals`` may be None to run only the other half.
    """
    run_id = run_id_for(checkpoint)
    clicks = deduped_clicks(records).select("seq_no", "movie_id", "event_time")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Cached once: the snapshot and the totals both read the batch, and
        # every action on an uncached batch would run its plan again.
        batch = batch.persist()
        try:
            rows = batch.count()
            if snapshot is not None:
                snapshot.replace(stamp_rows(windowed_click_counts(batch, size, slide), "create_time"))
            if totals is not None:
                totals.apply_batch(run_id, batch_id, click_increments(batch))
            log.info("batch %s of %s: %d clicks", batch_id, run_id, rows)
        finally:
            batch.unpersist()

    return start(clicks.writeStream.foreachBatch(process), checkpoint, trigger)


def share_of(records: DataFrame, share: int, shares: int) -> DataFrame:
    """The records that one of several jobs reads; copies of a record go to the same job."""
    return records.where(F.pmod("seq_no", F.lit(shares)) == share)


def shared_totals(spark: SparkSession, shares: list[DataFrame], totals: TotalsStore, checkpoints: list[str]) -> None:
    """Add several click streams into one totals table at the same time, until all have read what is there.

    Every job has its own checkpoint and its own mark in the table. A job that
    finds another's commit merges its batch again on top of it. If one job
    fails, the others stop and the error is raised; all resume from their checkpoints.
    """
    jobs = []
    try:
        for records, checkpoint in zip(shares, checkpoints, strict=True):
            jobs.append(trending_job(spark, records, None, totals, checkpoint, trigger=None))
        for job in jobs:
            run_to_end(job)
    finally:
        for job in jobs:
            job.stop()
