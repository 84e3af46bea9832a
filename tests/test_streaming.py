"""Streams equal batch results for any split, survive replays and drop late data."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelstats import schemas
from reelstats.operators import clicks as ck
from reelstats.sinks.stores import TotalsStore
from reelstats.streaming import  watermarks
from reelstats.streaming.common import run_to_end
from reelstats.streaming.restart import run_totals_once
from reelstats.tables import read_table
from tests.conftest import data_dir


def forget_last_commit(checkpoint: str) -> None:
    """Remove the last commit marker of a test checkpoint (a crash between a
    batch's write and its commit), so the restart runs that batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")  # the local file system's checksum file
    if os.path.exists(checksum):
        os.remove(checksum)


def write_log_files(folder: str, chunks: list[list[tuple]]) -> None:
    """One Parquet file per chunk, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("seq_no", pa.int64()), ("ingest_time", pa.timestamp("us", tz="UTC")),
                        ("movie_id", pa.string()), ("click_time", pa.string())])
    for i, rows in enumerate(chunks):
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def stored_log_chunks(spark, parts: int) -> list[list[tuple]]:
    rows = read_table(spark, data_dir(), "click_log").orderBy("seq_no").collect()
    rows = [tuple(r) for r in rows]
    size = -(-len(rows) // parts)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


@pytest.fixture(scope="module")
def expected_increments(spark):
    clicks = ck.normalize_clicks(read_table(spark, data_dir(), "click_log"))
    return {r.movie_id: r.increment for r in ck.click_increments(clicks).collect()}


def test_running_totals_for_any_split_and_replay(spark, scratch, expected_increments):
    source = f"{scratch}/log"
    write_log_files(source, stored_log_chunks(spark, 5))
    store = TotalsStore(spark, f"{scratch}/totals")
    store.seed(None)
    run_totals_once(spark, source, store, f"{scratch}/ck", max_files_per_trigger=2)
    forget_last_commit(f"{scratch}/ck")  # the last batch runs again on restart
    run_totals_once(spark, source, store, f"{scratch}/ck", max_files_per_trigger=2)
    got = {r.movie_id: r.total_click for r in store.totals().collect()}
    assert got == expected_increments


def test_watermark_drops_late_clicks_in_update_mode(spark, scratch):
    # Made-up clicks of one movie, one file per batch; seconds after
    # epoch 1,700,000,000. Minute text cannot carry seconds, so the
    # files hold typed clicks.
    base = 1_700_000_000
    batches = [[(1, 1), (2, 2)], [(3, 60)], [(4, 61)], [(5, 3), (6, 58)]]
    folder = f"{scratch}/clicks"
    os.makedirs(folder)
    schema = pa.schema([("seq_no", pa.int64()), ("movie_id", pa.int32()), ("event_time", pa.timestamp("us", tz="UTC"))])
    for i, rows in enumerate(batches):
        times = [dt.datetime.fromtimestamp(base + sec, dt.timezone.utc) for _, sec in rows]
        table = pa.Table.from_arrays([pa.array([s for s, _ in rows]), pa.array([9] * len(rows), pa.int32()),
                                      pa.array(times, pa.timestamp("us", tz="UTC"))], schema=schema)
        pq.write_table(table, f"{folder}/b{i}.parquet")
        os.utime(f"{folder}/b{i}.parquet", (base + i, base + i))
    clicks = spark.readStream.schema(schemas.CLICKS).option("maxFilesPerTrigger", 1).parquet(folder)
    emitted = []

    def keep(df, batch_id):
        stamp = dt.datetime.fromtimestamp(base, dt.timezone.utc).replace(tzinfo=None)
        rows = {(int((dt.datetime.fromisoformat(r.window_start) - stamp).total_seconds()), r.click_count)
                for r in df.collect()}
        if rows:
            emitted.append(rows)

    counts = watermarks.counts_of_clicks(clicks)
    q = counts.writeStream.outputMode("update").foreachBatch(keep).option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    run_to_end(q)
    assert emitted == [{(-5, 2), (0, 2)}, {(55, 1), (60, 1)}, {(55, 2), (60, 2)}, {(50, 1), (55, 3)}]


@pytest.mark.parametrize("parts", [3, 7])
def test_totals_do_not_depend_on_arrival_order(spark, scratch, expected_increments, parts):
    chunks = stored_log_chunks(spark, parts)
    write_log_files(f"{scratch}/log", [*chunks[1::2], *chunks[0::2]])
    store = TotalsStore(spark, f"{scratch}/totals")
    store.seed(None)
    run_totals_once(spark, f"{scratch}/log", store, f"{scratch}/ck", max_files_per_trigger=1)
    assert {r.movie_id: r.total_click for r in store.totals().collect()} == expected_increments
