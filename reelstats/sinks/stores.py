"""The stores the jobs write: window snapshot, all-time totals, keyed recommendations.

* :class:`SnapshotTable` - replaced as a whole on every write (K1).
* :class:`TotalsStore` - all-time click totals plus the ledger of applied
  ``(run_id, batch_id)``; a batch already in the ledger adds nothing (K2).
* :class:`KeyedStore` - recommendation rows upserted by key (K3).

All three commit through :class:`~reelstats.sinks.versioned.VersionedTable`,
so readers never see a partial write and a failed write fails the caller.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import increments as inc
from reelstats.operators.reco_store import STORE_COLUMNS, lookup, upsert_by_key
from reelstats.sinks.versioned import VersionConflict, VersionedTable

log = logging.getLogger(__name__)


def stamp_rows(df: DataFrame, column: str, at=None) -> DataFrame:
    """Set a write-time column (``current_timestamp()`` unless ``at`` is given)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


class SnapshotTable:
    """A table replaced whole on each write."""

    def __init__(self, spark: SparkSession, root: str, schema=schemas.WINDOW_SNAPSHOT,
                 keep_seconds: float | None = None):
        self.table = VersionedTable(spark, root, keep_seconds)
        self.schema = schema

    def replace(self, df: DataFrame) -> int:
        return self.table.commit({"data": df})

    def read(self) -> DataFrame:
        return self.table.read("data", self.schema)


class TotalsStore:
    """All-time totals per movie with a ledger of applied batches.

    Two ledgers are kept, each committed atomically with the totals it
    produced:

    * ``ledger`` - every applied ``(run_id, batch_id)`` of an increment log
      (:meth:`apply_log`), where batches may arrive in any order; a table.
    * ``marks`` - for each streaming run, the last applied batch id
      (:meth:`apply_batch`), kept in the commit file's metadata. Spark
      commits a run's micro-batches in order and only ever re-runs the last
      uncommitted one, so the applied batches of a run are exactly
      ``0..last_batch``: one value per run, checked without a Spark job.

    A part that a write leaves unchanged is carried to the new version by
    location, not rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, keep_seconds: float | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, root, keep_seconds)

    def seed(self, totals: DataFrame | str | None) -> None:
        """Start from stored totals (a location or a frame) and empty ledgers.

        Does nothing if the store has started, also where several jobs start it at once.
        """
        if self.table.version() is None:
            try:
                self.table.commit({"totals": totals, "ledger": None}, after=None, meta={"marks": {}})
            except VersionConflict:
                log.info("another job started the totals")

    def totals(self, version: int | None = None) -> DataFrame:
        return self.table.read("totals", schemas.CLICK_TOTALS, version).select(
            F.col("movie_id").cast("int").alias("movie_id"), "total_click", "update_time"
        )

    def ledger(self, version: int | None = None) -> DataFrame:
        return self.table.read("ledger", schemas.APPLIED_BATCHES, version)

    def run_marks(self, version: int | None = None) -> dict[str, int]:
        return dict(self.table.meta(version).get("marks", {}))

    def marks(self, version: int | None = None) -> DataFrame:
        """The run marks as a table (one row per streaming run)."""
        return self.spark.createDataFrame(sorted(self.run_marks(version).items()), schemas.RUN_MARKS)

    def applied(self) -> DataFrame:
        """Every applied ``(run_id, batch_id)``, from both ledgers."""
        spelled = self.marks().select(
            "run_id", F.explode(F.sequence(F.lit(0).cast("long"), "last_batch")).alias("batch_id")
        )
        return self.ledger().unionByName(spelled)

    def apply_log(self, log_lines: DataFrame) -> int:
        """Merge every not yet applied batch of an increment log; returns the version."""
        lines = inc.distinct_lines(log_lines)

        def merge(version: int | None) -> int:
            ledger, marks = self.ledger(version), self.marks(version)
            # A stream's batches 0..last_batch are applied: one row per run, joined
            # on run_id with a range condition instead of listing every batch id.
            covered = (lines["run_id"] == marks["run_id"]) & (lines["batch_id"] <= marks["last_batch"])
            fresh = inc.unapplied(lines, ledger).join(marks, covered, "left_anti").persist()
            try:
                new_totals = inc.merge_totals(self.totals(version), inc.per_movie(fresh))
                new_ledger = ledger.unionByName(inc.batches_of(fresh))
                return self.table.commit(
                    {"totals": new_totals, "ledger": new_ledger}, after=version, meta=self.table.meta(version)
                )
            finally:
                fresh.unpersist()

        return self.table.update(merge)

    def apply_batch(self, run_id: str, batch_id: int, increments: DataFrame) -> bool:
        """Add one micro-batch's per-movie increments once; False if already applied."""

        def merge(version: int | None) -> bool:
            marks = self.run_marks(version)
            if marks.get(run_id, -1) >= batch_id:
                log.info("batch %s/%s already applied; skipped", run_id, batch_id)
                return False
            new_totals = inc.merge_totals(self.totals(version), increments)
            parts = {"totals": new_totals, "ledger": self.table.parts(version).get("ledger")}
            self.table.commit(parts, after=version, meta={"marks": marks | {run_id: int(batch_id)}})
            return True

        return self.table.update(merge)


class KeyedStore:
    """Recommendation rows keyed ``<user_id>_<movie_id>``, all values text.

    Rows are bucketed by a hash of ``user_id`` (so all keys of a user share
    a bucket). An upsert rewrites only the buckets its new rows fall in; the
    commit maps every bucket to its folder, carrying untouched buckets over
    from the previous version by reference. A store seeded from an
    unbucketed table is bucketed by its first upsert. The number of buckets is
    saved with the store; ``buckets`` sets it for a new one.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.buckets = buckets

    def _buckets(self, version: int | None) -> int:
        return self.table.meta(version).get("buckets", self.buckets) if version is not None else self.buckets

    def seed(self, rows: DataFrame | str | None) -> None:
        if self.table.version() is None:
            self.table.commit({"data": rows})

    def read(self) -> DataFrame:
        return self.table.read("data", schemas.RECO_STORE).select(*STORE_COLUMNS)

    def lookup(self, user_id: int | str) -> DataFrame:
        """Every stored row of one user, reading only that user's bucket."""
        version = self.table.version()
        layout = self.table.parts(version).get("data")
        if not isinstance(layout, dict):
            return lookup(self.read(), user_id)
        bucket = self.spark.range(1).select(
            F.pmod(F.xxhash64(F.lit(str(user_id))), F.lit(self._buckets(version))).alias("b")
        ).first().b
        path = layout.get(str(bucket))
        if path is None:
            return lookup(self.spark.createDataFrame([], schemas.RECO_STORE), user_id)
        return lookup(self.spark.read.schema(schemas.RECO_STORE).parquet(path), user_id)

    def upsert(self, new: DataFrame, key: str = "row_key") -> int:
        """Write the merged rows of the touched buckets as a new version.

        With ``key="user_id"`` each new user's whole stored list is replaced;
        other keys and users survive either way.
        """
        new = new.select(*STORE_COLUMNS).persist()

        def merge(version: int | None) -> int:
            buckets = self._buckets(version)
            bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
            layout = self.table.parts(version).get("data") if version is not None else None
            if isinstance(layout, dict):
                # At most `buckets` small integers reach the driver.
                touched = sorted(r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect())
                paths = [layout[str(b)] for b in touched if str(b) in layout]
                stored = (
                    self.spark.read.schema(schemas.RECO_STORE).parquet(*paths)
                    if paths else self.spark.createDataFrame([], schemas.RECO_STORE)
                )
            else:
                stored = self.table.read("data", schemas.RECO_STORE, version).select(*STORE_COLUMNS)
            merged = upsert_by_key(stored, new, key).withColumn("bucket", bucket)
            path = self.table.new_folder("data")
            # Sorted by user within each bucket, so Parquet statistics let a
            # lookup skip the row groups of other users.
            (
                merged.repartition("bucket").sortWithinPartitions("user_id", "row_key")
                .write.mode("errorifexists").partitionBy("bucket").parquet(path)
            )
            kept = (layout if isinstance(layout, dict) else {}) | self.table.subfolders(path)
            return self.table.commit({"data": kept}, after=version, meta={"buckets": buckets})

        try:
            return self.table.update(merge)
        finally:
            new.unpersist()
