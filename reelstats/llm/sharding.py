"""Even shards that keep equal texts together, and near copies where there is room.

Documents with equal texts form a group. A group goes into one shard wherever
one has room for all of it; a group larger than a shard fills whole shards one
after the other. Documents without copies fill the places that are left, so the
row counts differ by one at most. Groups are cut only where no shard has room
for the whole, and all cuts together are no more than there are shards.

Large groups are few, however many documents there are, so they are placed
first, the largest ones before the others. The small groups are laid along the
free places. Those that would lie across the border of two shards are again
few, and are placed like the large ones.

Copies of one text are interchangeable, so groups are placed by their counts: a
group with a third of all rows is one row.

From this start, balanced label propagation moves documents without copies into
the shards of their near copies (:mod:`reelstats.llm.label_propagation`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelstats.llm.arrow import by_slices
from reelstats.llm.label_propagation import links_of, propagate
from reelstats.llm.numbering import running_total
from reelstats.llm.staging import staged
from reelstats.llm.words import mix, read_words, shingles

LARGE = 8  # a group is large from this part of a shard on
SHINGLE_WORDS = 5
SKETCHES = 3  # near copies share at least one of these with a chance of 1 - (1 - similarity)**3
_TEXT = ["_text", "text_crc32", "size"]  # tell texts apart: two hashes and the length


def _sketches(texts: pa.Array) -> pa.Array:
    """The smallest shingle hash of each text under several orders; none without words."""
    found = []
    for own in shingles(read_words(texts), SHINGLE_WORDS):
        lowest = [int(mix(own ^ np.uint64(salt)).min() ^ np.uint64(salt)) for salt in range(1, SKETCHES + 1)] if len(own) else []
        found.append(np.array(lowest, np.uint64).view(np.int64))
    return pa.array(found, pa.list_(pa.int64()))


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    16), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).
    A null text counts as empty; empty texts are equal texts. With fewer
    documents than shards, the last shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("_text"),
            by_slices(_sketches, "array<long>")("text").alias("sketches"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-rows",
    )
    total = rows.count()
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    copies = rows.groupBy(*_TEXT).agg(F.count(F.lit(1)).alias("_copies"))
    groups = staged(copies.where("_copies > 1"), "shard-groups")
    large = F.col("_copies") > total // shards // LARGE
    parts = _place(groups.where(large).collect(), room)

    small = groups.where(~large).withColumn("_all", F.lit(0))
    laid = running_total(small, ["_all"], F.struct(*_TEXT), "_first", total, F.col("_copies"))
    last = F.col("_first") + F.col("_copies") - 1
    laid = laid.select(*_TEXT, "_copies", _interval(F.col("_first"), room).alias("shard"), _interval(last, room).alias("_last"))
    laid = staged(laid, "shard-laid")
    whole = laid.where("shard = _last")
    for row in whole.groupBy("shard").agg(F.sum("_copies").alias("held")).collect():
        room[row["shard"]] -= row["held"]
    parts += _place(laid.where("shard <> _last").collect(), room)

    kinds = "_text long, text_crc32 long, size long, _ends array<struct<_end: long, shard: int>>"
    placed = staged(docs.sparkSession.createDataFrame(parts, kinds), "shard-parts")
    counted = running_total(rows.join(placed, _TEXT), _TEXT, F.col("doc_id"), "_place", total)
    counted = counted.withColumn("shard", F.expr("filter(_ends, x -> x._end > _place)[0].shard"))
    others = rows.join(placed, _TEXT, "left_anti").join(whole.select(*_TEXT, "shard"), _TEXT, "left")
    others = staged(others, "shard-others")
    # In random order, so that every shard has documents that can make room for others.
    single = others.where("shard is null").withColumn("_all", F.lit(0))
    fill = running_total(single, ["_all"], F.struct(F.xxhash64("row"), "row"), "_place", total)
    fill = fill.withColumn("shard", _interval(F.col("_place"), room))
    fixed = counted.select("row", "shard").union(others.where("shard is not null").select("row", "shard"))
    start = fixed.withColumn("movable", F.lit(False)).union(fill.select("row", "shard", F.lit(True)))
    settled = propagate(start, links_of(rows), total)
    found = rows.select("row", "doc_id", "size", "text_crc32").join(settled.select("row", "shard"), "row").drop("row")
    return running_total(found, ["shard"], F.col("doc_id"), "slot", total)


def _interval(place: Column, room: list[int]) -> Column:
    """The shard that holds ``place`` when shards take their free places one after the other."""
    ends = F.array(*(F.lit(sum(room[: shard + 1])) for shard in range(len(room))))
    return F.size(F.filter(ends, lambda end: end <= place))


def _place(groups: list[Row], room: list[int]) -> list[tuple]:
    """Give each group the tightest shard that holds it, else whole shards until one holds the rest.

    Takes the places from ``room``. Returns the groups' keys with the shards of
    their parts and the count at which each part ends.
    """
    placed = []
    for group in sorted(groups, key=lambda x: (-x["_copies"], *(x[name] for name in _TEXT))):
        left, ends = group["_copies"], []
        while left:
            fitting = [shard for shard, free in enumerate(room) if free >= left]
            shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
            taken = min(left, room[shard])
            room[shard] -= taken
            left -= taken
            ends.append((group["_copies"] - left, shard))
        placed.append((*(group[name] for name in _TEXT), ends))
    return placed
