"""Click-stream jobs that keep bursts, fading scores and a history of snapshots up to date.

Each micro-batch adds its own part once, recorded with its batch number in the
same commit. Late clicks count, however late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.trends import merge_bursts, merge_scores, single_bursts, single_scores
from reelstats.operators.windows import SLIDING_SIZE, SLIDING_SLIDE, windowed_click_counts
from reelstats.sinks.history import SnapshotHistory
from reelstats.sinks.merged import MergedTable
from reelstats.streaming.common import deduped_clicks, run_id_for, start, typed_stream
from reelstats.streaming.seen import SeenNumbers


def _summary_job(records: DataFrame, table: MergedTable, summary: Callable[[DataFrame], DataFrame], checkpoint: str,
                 trigger: str | None) -> StreamingQuery:
    run_id = run_id_for(checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.count()  # a replayed batch adds nothing, but its de-duplication state must be written
            table.add_batch(run_id, batch_id, summary(batch))
        finally:
            batch.unpersist()

    clicks = deduped_clicks(records).select("movie_id", "event_time")
    return start(clicks.writeStream.foreachBatch(add), checkpoint, trigger)


def viewing_bursts_job(records: DataFrame, table: MergedTable, checkpoint: str,
                       trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep each movie's bursts of clicks; ``table`` merges with :func:`merge_bursts`."""
    return _summary_job(records, table, lambda clicks: merge_bursts(single_bursts(clicks)), checkpoint, trigger)


def fading_scores_job(records: DataFrame, table: MergedTable, checkpoint: str,
                      trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep scores in which clicks lose half their weight a day; ``table`` merges with :func:`merge_scores`."""
    return _summary_job(records, table, lambda clicks: merge_scores(single_scores(clicks)), checkpoint, trigger)


def snapshot_history_job(records: DataFrame, history: SnapshotHistory, checkpoint: str, trigger: str | None = "5 seconds",
                         size: str = SLIDING_SIZE, slide: str = SLIDING_SLIDE) -> StreamingQuery:
    """Write the window counts of every micro-batch as a version of the rank table.

    A version's label is the first UTC day on which the batch's records arrived.
    """
    run_id = run_id_for(checkpoint)
    seen = SeenNumbers(history.spark, f"{checkpoint.rstrip('/')}/seen")

    def add(batch: DataFrame, batch_id: int) -> None:
        # The day comes from all records: a batch may hold no countable click.
        held = batch.agg(
            F.min(F.to_date("ingest_time")).cast("string").alias("day"), F.min("seq_no").alias("low"), F.max("seq_no").alias("high")
        ).first()
        clicks = typed_stream(batch).select("seq_no", "movie_id", "event_time")
        new = seen.unseen(clicks, held.low, held.high)
        history.append(run_id, batch_id, windowed_click_counts(new, size, slide), held.day)
        seen.add(run_id, batch_id, clicks)  # last, so that a batch that runs again does not find itself

    return start(records.writeStream.foreachBatch(add), checkpoint, trigger)
