"""Versioned commits, snapshot replacement, exactly-once totals, keyed upserts."""

from __future__ import annotations

import os

import pytest

from reelstats import schemas
from reelstats.operators import reco_store as rs
from reelstats.sinks.stores import KeyedStore, SnapshotTable, TotalsStore


def test_snapshot_replaces_everything(spark, scratch):
    snap = SnapshotTable(spark, f"{scratch}/snap", schemas.WINDOW_SNAPSHOT)
    row = (1, 2, "2024-06-01 00:00:00", "2024-06-01 00:00:10", None)
    snap.replace(spark.createDataFrame([row, (2, *row[1:])], schemas.WINDOW_SNAPSHOT))
    snap.replace(spark.createDataFrame([row], schemas.WINDOW_SNAPSHOT))
    assert [r.movie_id for r in snap.read().collect()] == [1]
    snap.replace(spark.createDataFrame([], schemas.WINDOW_SNAPSHOT))
    assert snap.read().count() == 0


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.TOTAL_INCREMENTS)


def test_totals_add_each_batch_once(spark, scratch):
    # Made-up stored totals and increment lines, with one replayed line.
    stored = spark.createDataFrame([(1, 10, None), (2, 5, None)], schemas.CLICK_TOTALS)
    store = TotalsStore(spark, f"{scratch}/totals")
    store.seed(stored)
    log = _log(spark, [("r", 0, 1, 3), ("r", 0, 1, 3), ("r", 1, 3, 4), ("s", 0, 1, 1)])
    store.apply_log(log)
    first = {r.movie_id: r.total_click for r in store.totals().collect()}
    assert first == {1: 14, 2: 5, 3: 4}
    store.apply_log(log)  # the same log again changes nothing
    assert {r.movie_id: r.total_click for r in store.totals().collect()} == first
    untouched = store.totals().where("movie_id = 2").first()
    assert untouched.update_time is None


def test_stream_batches_apply_once(spark, scratch):
    store = TotalsStore(spark, f"{scratch}/totals")
    store.seed(None)
    inc = spark.createDataFrame([(7, 2)], "movie_id int, increment long")
    assert store.apply_batch("run-a", 0, inc)
    assert not store.apply_batch("run-a", 0, inc)  # replayed batch
    assert store.apply_batch("run-b", 0, inc)  # another run's batch 0
    assert store.apply_batch("run-a", 1, inc)
    assert store.totals().first().total_click == 6
    applied = sorted(tuple(r) for r in store.applied().collect())
    assert applied == [("run-a", 0), ("run-a", 1), ("run-b", 0)]


def _keyed(spark, rows):
    """Keyed store rows from made-up (user, movie, title, score) tuples."""
    return spark.createDataFrame(
        [(f"{u}_{m}", str(u), str(m), t, p) for u, m, t, p in rows], schemas.RECO_STORE
    )


def test_upsert_keeps_other_keys_and_is_repeatable(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    store.seed(_keyed(spark, [(1, 10, "a", "1.0"), (100, 10, "b", "2.0"), (1, 11, "c", "3.0")]))
    new = _keyed(spark, [(1, 10, "a2", "4.5"), (1, 12, "d", "4.0")])
    store.upsert(new)
    once = sorted(tuple(r) for r in store.read().collect())
    store.upsert(new)
    assert sorted(tuple(r) for r in store.read().collect()) == once
    assert [r.movie_id for r in rs.lookup(store.read(), 1).orderBy("movie_id").collect()] == ["10", "11", "12"]
    assert [r.movie_id for r in rs.lookup(store.read(), 100).collect()] == ["10"]
    assert rs.overfull_users(store.read()).collect() == []


def test_replace_user_lists(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    store.seed(_keyed(spark, [(7, 1, "a", "1.0"), (7, 2, "b", "1.0"), (70, 1, "c", "1.0")]))
    store.upsert(_keyed(spark, [(7, 3, "d", "2.0")]), key="user_id")
    assert sorted(r.row_key for r in store.read().collect()) == ["70_1", "7_3"]


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store", buckets=8)
    store.seed(_keyed(spark, [(u, m, "t", "1.0") for u in range(1, 41) for m in (1, 2, 3)]))
    store.upsert(_keyed(spark, [(1, 9, "new", "5.0")]))  # buckets the seeded rows
    before = store.table.parts()["data"]
    assert len(before) == 8
    store.upsert(_keyed(spark, [(2, 9, "new", "5.0")]))
    after = store.table.parts()["data"]
    changed = [b for b in after if after[b] != before[b]]
    assert len(changed) == 1
    rows = store.read()
    assert rows.count() == 122
    assert {r.row_key for r in rows.where("movie_title = 'new'").collect()} == {"1_9", "2_9"}


def test_log_merge_respects_stream_marks(spark, scratch):
    store = TotalsStore(spark, f"{scratch}/totals")
    store.seed(None)
    inc = spark.createDataFrame([(7, 2)], "movie_id int, increment long")
    store.apply_batch("run-a", 0, inc)
    store.apply_batch("run-a", 1, inc)
    # Made-up log: run-a's batches 0 and 1 were already applied by the stream.
    log = _log(spark, [("run-a", 0, 7, 2), ("run-a", 1, 7, 2), ("run-a", 2, 7, 5), ("run-b", 0, 7, 1)])
    store.apply_log(log)
    assert store.totals().first().total_click == 10


def test_replaced_versions_are_removed_and_older_objects_go_on(spark, scratch):
    root = f"{scratch}/totals"
    store = TotalsStore(spark, root, keep_seconds=0)
    store.seed(spark.createDataFrame([(1, 1, None)], schemas.CLICK_TOTALS))
    early_reader, early_writer = TotalsStore(spark, root), TotalsStore(spark, root)
    assert early_reader.totals().first().total_click == 1
    store.apply_log(_log(spark, [("r", 0, 1, 1)]))  # ledger written here, carried later
    inc = spark.createDataFrame([(1, 1)], "movie_id int, increment long")
    for batch in range(4):
        store.apply_batch("s", batch, inc)
    assert len([n for n in os.listdir(f"{root}/_commits") if n.isdigit()]) == 1
    assert len(os.listdir(f"{root}/data")) == 2  # the totals, and the ledger carried over from an older version
    assert early_reader.totals().first().total_click == 6
    early_writer.apply_batch("t", 0, inc)
    assert store.totals().first().total_click == 7
    assert sorted(tuple(r) for r in store.applied().collect())[:1] == [("r", 0)]


def _interrupt(store, other_write):
    """Make another writer commit between this store's first read and its commit."""
    commit, calls = store.table.commit, []

    def late(*args, **kwargs):
        if not calls:
            calls.append(other_write())
        return commit(*args, **kwargs)

    store.table.commit = late


def test_two_writers_lose_no_batch(spark, scratch):
    one, two = (TotalsStore(spark, f"{scratch}/totals") for _ in range(2))
    one.seed(None)
    inc = spark.createDataFrame([(7, 2)], "movie_id int, increment long")
    _interrupt(one, lambda: two.apply_batch("b", 0, inc))
    one.apply_batch("a", 0, inc)
    assert one.totals().first().total_click == 4 and one.run_marks() == {"a": 0, "b": 0}
    merging = TotalsStore(spark, f"{scratch}/totals")
    _interrupt(merging, lambda: two.apply_batch("b", 1, inc))
    merging.apply_log(_log(spark, [("r", 0, 7, 1)]))
    assert merging.totals().first().total_click == 7 and merging.run_marks() == {"a": 0, "b": 1}


def test_two_keyed_writers_and_a_reopened_store(spark, scratch):
    one, two = (KeyedStore(spark, f"{scratch}/store", buckets=8) for _ in range(2))
    one.seed(None)
    _interrupt(one, lambda: two.upsert(_keyed(spark, [(u, 2, "t", "1.0") for u in range(30)])))
    one.upsert(_keyed(spark, [(u, 1, "t", "1.0") for u in range(30)]))
    assert one.read().count() == 60
    reopened = KeyedStore(spark, f"{scratch}/store", buckets=16)
    assert all(reopened.lookup(u).count() == 2 for u in range(0, 30, 5))


def test_lookup_reads_one_bucket(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store", buckets=8)
    store.seed(_keyed(spark, [(u, m, "t", "1.0") for u in (7, 70, 712, 8) for m in (1, 2)]))
    assert sorted(r.movie_id for r in store.lookup(7).collect()) == ["1", "2"]  # before bucketing
    store.upsert(_keyed(spark, [(7, 3, "n", "2.0")]))
    got = store.lookup(7)
    assert sorted(r.movie_id for r in got.collect()) == ["1", "2", "3"]
    assert store.lookup(99).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryFileIndex(1 paths)" in plan  # one bucket folder of eight
