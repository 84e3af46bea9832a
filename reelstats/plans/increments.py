"""Queries and jobs over the micro-batch increment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import session
from reelstats.operators import increments as inc
from reelstats.operators.clicks import click_increments
from reelstats.plans.clicks import clicks_of
from reelstats.plans.sql_parts import CLICKS_CTE
from reelstats.sinks.stores import TotalsStore
from reelstats.sinks.versioned import VersionedTable
from reelstats.tables import read_table, table_path

REPLAYED_SQL = """
SELECT run_id, batch_id, max(n) AS copies, count(*) AS movies
FROM (SELECT run_id, batch_id, movie_id, count(*) AS n FROM total_increments GROUP BY ALL)
GROUP BY run_id, batch_id HAVING max(n) > 1"""

COMPACT_SQL = """
SELECT run_id, CAST(movie_id AS INTEGER) AS movie_id, CAST(sum(increment) AS BIGINT) AS increment,
       count(*) AS batches, max(batch_id) AS last_batch
FROM (SELECT DISTINCT run_id, batch_id, movie_id, increment FROM total_increments)
GROUP BY run_id, movie_id"""

ACCUMULATED_TOTALS_SQL = """
WITH added AS (
  SELECT movie_id, CAST(sum(increment) AS BIGINT) AS inc
  FROM (SELECT DISTINCT run_id, batch_id, movie_id, increment FROM total_increments) GROUP BY movie_id)
SELECT CAST(coalesce(t.movie_id, a.movie_id) AS INTEGER) AS movie_id,
       CAST(coalesce(t.total_click, 0) + coalesce(a.inc, 0) AS BIGINT) AS total_click
FROM click_totals t FULL OUTER JOIN added a ON t.movie_id = a.movie_id"""


AUDIT_SQL = f"""WITH {CLICKS_CTE},
numbers AS (
  SELECT movie_id, 0 AS stored, count(*) AS clicked, 0 AS logged FROM clicks GROUP BY movie_id
  UNION ALL SELECT movie_id, total_click, 0, 0 FROM log_totals
  UNION ALL SELECT movie_id, 0, 0, increment FROM (SELECT DISTINCT batch_id, movie_id, increment FROM log_increments))
SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(sum(stored) AS BIGINT) AS stored_total,
       CAST(sum(clicked) AS BIGINT) AS log_clicks, CAST(sum(logged) AS BIGINT) AS logged_increments,
       CAST(sum(stored) - sum(clicked) AS BIGINT) AS drift
FROM numbers GROUP BY movie_id HAVING sum(stored) <> sum(clicked) OR sum(stored) <> sum(logged)"""


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches whose increment lines were written more than once."""
    session.prepare(spark)
    return inc.replayed_batches(read_table(spark, data_dir, "total_increments"))


def accumulate_into(spark: SparkSession, totals_path: str, log: DataFrame, root: str) -> TotalsStore:
    """Seed a totals store at ``root`` from ``totals_path`` and apply ``log``."""
    store = TotalsStore(spark, root)
    store.seed(totals_path)
    store.apply_log(log)
    return store


def accumulate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals after merging every logged batch exactly once."""
    session.prepare(spark)
    store = accumulate_into(
        spark,
        table_path(data_dir, "click_totals"),
        read_table(spark, data_dir, "total_increments"),
        session.work_dir(spark, "totals"),
    )
    return store.totals()


def compact_log(spark: SparkSession, log: DataFrame, root: str) -> VersionedTable:
    """Replace the compacted log at ``root`` (with its ledger) in one commit."""
    lines = inc.distinct_lines(log).persist()
    try:
        table = VersionedTable(spark, root)
        table.commit({"compacted": inc.compact(lines), "ledger": inc.batches_of(lines)})
    finally:
        lines.unpersist()
    return table


def compact_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and movie, each replayed batch kept once."""
    session.prepare(spark)
    table = compact_log(spark, read_table(spark, data_dir, "total_increments"),
                        session.work_dir(spark, "compacted-increments"))
    return table.read("compacted")


def totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose stored total differs from the click log or the ingest job's increments."""
    clicked = click_increments(clicks_of(spark, data_dir))
    log, stored = (read_table(spark, data_dir, name) for name in ("log_increments", "log_totals"))
    return inc.audit_totals(clicked, log, stored)
