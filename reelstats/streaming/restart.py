"""Running totals that survive stops and restarts.

The job is the trending job's totals half: offsets live in the checkpoint,
and the totals store's record of applied ``(run_id, batch_id)`` makes a
batch that was written but not yet committed to the checkpoint harmless
when Spark runs it again after the restart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelstats.sinks.stores import TotalsStore
from reelstats.sources.streams import MAX_FILES, stream_click_log
from reelstats.streaming import trending
from reelstats.streaming.common import run_to_end


def run_totals_once(spark: SparkSession, source: str, store: TotalsStore, checkpoint: str,
                    max_files_per_trigger: int = MAX_FILES) -> None:
    """Process every log file available now into ``store``, then stop."""
    records = stream_click_log(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_to_end(trending.trending_job(spark, records, None, store, checkpoint, trigger=None))
