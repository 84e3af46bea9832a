"""Exact Jaccard join of documents over their word shingles.

The Jaccard distance of shingle sets is a metric, and the join uses the
triangle inequality at each of its levels:

1. *Size rings.* The number of shingles is a set's distance from the empty
   set. Rings of sizes are joined one by one, and a set within linking
   distance of the next smaller ring is replicated into it.
2. *Regions.* Two linked sets of one ring differ in at most ``d`` shingles.
   The shingle space is cut into ``d + 1 + e`` slots, so more than ``e`` slots
   hold equal parts of both sets. Each distinct part of a slot is a pivot at
   distance 0 from the sets that hold it; those sets form its region. Every
   set leaves its ``e`` largest regions: the smallest one that two linked sets
   share is never among them. What many unrelated documents quote makes just
   such large regions.
3. *Recursion.* Regions that touch form a cluster. Its sets are compared in
   blocks, and inside a block pivots split the sets into Voronoi cells; a set
   joins every cell whose pivot is at most twice the linking distance further
   away than its own. Cells are split again until they are small or stop
   shrinking, then compared in full.

No link is lost and none is invented. Documents with equal sets are one node
from the start, so thousands of copies cost no more than one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.staging import staged
from reelstats.llm.words import distinct, mix, read_words, shingles, slices
from reelstats.session import checkpoint_root

FILTER_BITS = 1 << 25  # size of the filter that spares documents outside all clusters
CELL = 48  # sets compared in full
PIVOTS = 8
_RULE = 1 << 24  # a ring's number times this, plus the regions to leave, tells how to treat a set in the ring
_NODE_SALT = np.uint64(0x632BE59BD9B4E019)


def ngram_jaccard_join(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself
    included). Words ignore the case of A-Z. A text shorter than a shingle
    counts as one shingle; a null text or one without words has none and is
    linked with nothing. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    checkpoint_root(docs.sparkSession)
    members = docs.mapInArrow(_fingerprints(shingle_words), "doc_id long, n_shingles long, node long").checkpoint()
    regions = docs.select("text").mapInArrow(_region_keys(shingle_words, percent), "region long, node long, rule int")
    # Regions of empty slots have odd numbers and count as the largest, also where one set alone reports them:
    # another set may have left the same slots at once, so both must rank them alike.
    shared = regions.withColumn("sets", F.expr("count(1) over (partition by region)")).where("sets > 1 or region % 2 != 0")
    largest = Window.partitionBy("node", "rule").orderBy(F.desc(F.col("region") % 2 != 0), F.desc("sets"), "region")
    kept = shared.withColumn("place", F.row_number().over(largest)).where(f"place > rule % {_RULE} and sets > 1")
    touching = kept.select(F.col("node").alias("a"), F.expr("min(node) over (partition by region)").alias("b"))
    clusters = connected_components(touching).checkpoint()
    links = _links_in_clusters(docs, clusters, shingle_words, percent)
    roots = connected_components(links)
    rooted = members.join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    alone = F.col("n_shingles") == 0
    return rooted.join(lowest, "root").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those linked to a smaller ``doc_id``; columns stay unchanged.

    One document of each group of linked documents stays. Documents without
    words are linked with nothing, so they stay.
    """
    groups = ngram_jaccard_join(docs, shingle_words, percent)
    repeated = staged(groups.where("component_id < doc_id").select("doc_id"), "near-duplicates")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def _links_in_clusters(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """A spanning set of the links between the different sets of each cluster."""
    # A cluster of m sets is cut into about sqrt(m) / 8 blocks, compared pair by pair.
    sizes = clusters.groupBy("root").agg(F.ceil(F.sqrt(F.count(F.lit(1))) / 8).cast("int").alias("blocks"))
    dealt = clusters.join(sizes, "root").select(
        "node", F.col("root").alias("cluster"), "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    )
    wanted = _node_filter(clusters)
    sets = docs.select("text").mapInArrow(_shingle_sets(shingle_words, wanted), "node long, shingles array<long>")
    pairs = sets.join(dealt, "node").select(
        "cluster", "block", "node", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    pairs = pairs.select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "shingles"
    )
    return pairs.groupBy("cluster", "low", "high").applyInArrow(_link_block(percent), "a long, b long")


def _node_filter(clusters: DataFrame) -> np.ndarray:
    """One bit per hash class of the clustered nodes: at most ``FILTER_BITS`` bits, whatever the input.

    A node outside all clusters may pass; the join that follows drops it.
    """
    slot = F.pmod("node", F.lit(FILTER_BITS)) + 1  # Spark counts bitmap values from 1
    parts = clusters.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros(FILTER_BITS, bool)
    for part, packed in parts.toLocalIterator():
        low = (part - 1) * 32768
        bits[low : low + 8 * len(packed)] = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
    return np.packbits(bits)


def _nodes(texts: pa.Array, shingle_words: int) -> Iterator[tuple[np.ndarray, int]]:
    """Each text's set in ascending order, and the node that stands for that set."""
    for found in shingles(read_words(texts), shingle_words):
        own = distinct(found)
        total = mix(own ^ _NODE_SALT).sum(dtype=np.uint64) + np.uint64(len(own))
        yield own, int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _fingerprints(shingle_words: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [(len(own), node) for own, node in _nodes(batch.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(x, pa.int64()) for x in zip(*found, strict=True))],
                ["doc_id", "n_shingles", "node"],
            )

    return read


class _Rings:
    """Rings of set sizes and the slots that the shingle space has in each."""

    def __init__(self, percent: int):
        self.percent = percent
        self.last: list[int] = []  # the largest size of each ring
        self.edges: dict[int, np.ndarray] = {}

    def of(self, size: int) -> list[int]:
        """The ring of a set, and the next smaller one if a set of it can be linked."""
        while not self.last or self.last[-1] < size:
            low = self.last[-1] + 1 if self.last else 1
            self.last.append(low * 10_000 // self.percent**2)
        ring = int(np.searchsorted(self.last, size))
        reaches = ring > 0 and 100 * self.last[ring - 1] >= self.percent * size
        return [ring - 1, ring] if reaches else [ring]

    def slots(self, ring: int) -> tuple[np.ndarray, int] | None:
        """Where the slots of a ring begin, and how many regions to leave; none if linked sets of the ring are equal."""
        differ = (100 - self.percent) * self.last[ring] // self.percent
        if differ == 0:
            return None
        spare = 1 + differ // 4
        if ring not in self.edges:
            count = differ + 1 + spare
            self.edges[ring] = np.array([i * 2**64 // count for i in range(count)], np.uint64)
        return self.edges[ring], spare


def _region_keys(shingle_words: int, percent: int) -> Callable:
    """The regions of every different set that a task reads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rings = _Rings(percent)
        for batch in (part for whole in batches for part in slices(whole)):
            found, seen = [], set()
            for own, node in _nodes(batch.column("text"), shingle_words):
                if len(own) == 0 or node in seen:
                    continue
                seen.add(node)
                sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(own ^ _NODE_SALT))))
                for ring in rings.of(len(own)):
                    slots = rings.slots(ring)
                    if slots is None:
                        continue
                    edges, spare = slots
                    at = np.append(np.searchsorted(own, edges), len(own))
                    slot = np.arange(len(edges), dtype=np.uint64) + np.uint64(ring << 40)
                    empty = at[1:] == at[:-1]
                    key = mix(sums[at[1:]] - sums[at[:-1]] + mix(slot)) << np.uint64(1) | empty
                    if empty.sum() <= spare:  # leave those at once
                        key, spare = key[~empty], spare - int(empty.sum())
                    found.append((key, node, ring * _RULE + spare))
            if found:
                sizes = [len(key) for key, _, _ in found]
                columns = [
                    pa.array(np.concatenate([key for key, _, _ in found]).view(np.int64)),
                    pa.array(np.repeat(np.array([node for _, node, _ in found], np.int64), sizes)),
                    pa.array(np.repeat(np.array([rule for _, _, rule in found], np.int32), sizes)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["region", "node", "rule"])

    return read


def _shingle_sets(shingle_words: int, wanted: np.ndarray) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = {}
            for own, node in _nodes(batch.column("text"), shingle_words):
                slot = node % FILTER_BITS
                if len(own) and wanted[slot >> 3] & (128 >> (slot & 7)):
                    found[node] = own.view(np.int64)
            if found:
                ends = np.cumsum([0, *map(len, found.values())])
                sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found.values()])))
                yield pa.RecordBatch.from_arrays([pa.array([*found], pa.int64()), sets], ["node", "shingles"])

    return read


def _link_block(percent: int) -> Callable:
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table.column("node").to_numpy()
        nodes, rows = np.unique(nodes, return_index=True)
        column = table.column("shingles").chunk(0)
        ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
        sets = [flat[ends[i] : ends[i + 1]] for i in rows.tolist()]
        root = spanning_roots(sets, percent)
        linked = root != np.arange(len(root))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    return link


def spanning_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches over links."""
    root = np.arange(len(sets))
    sizes = np.array([len(x) for x in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True) if sets else (np.zeros(0), np.zeros(0, int))
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    first = np.searchsorted(row, np.arange(len(sets) + 1))
    own = [column[first[i] : first[i + 1]] for i in range(len(sets))]

    def overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Shared shingles of each left and right set, in passes of bounded width."""
        total = np.zeros((len(left), len(right)), np.float32)
        width = max(1024, 8_000_000 // (len(left) + len(right)))
        for low in range(0, int(shared.sum()), width):
            sides = []
            for side in (left, right):
                grid = np.zeros((len(side), width), np.float32)
                for i, x in enumerate(side.tolist()):
                    inside = own[x][(own[x] >= low) & (own[x] < low + width)]
                    grid[i, inside - low] = 1
                sides.append(grid)
            total += sides[0] @ sides[1].T
        return total.astype(np.int64)

    def join(rows: np.ndarray) -> None:
        if len(rows) > CELL:
            pivots = rows[:: -(-len(rows) // PIVOTS)]
            common = overlap(rows, pivots)
            distance = 1 - common / (sizes[rows, None] + sizes[pivots] - common)
            window = distance.min(axis=1) + 2 * (1 - percent / 100) + 1e-9
            cells = [rows[distance[:, p] <= window] for p in range(len(pivots))]
            if sum(len(x) ** 2 for x in cells) < len(rows) ** 2 / 2:
                for cell in cells:
                    join(cell)
                return
        common = overlap(rows, rows)
        linked = 100 * common >= percent * (sizes[rows, None] + sizes[rows] - common)
        for i, j in np.argwhere(np.triu(linked, 1)).tolist():
            i, j = _find(root, rows[i]), _find(root, rows[j])
            root[max(i, j)] = min(i, j)

    if sets:
        join(np.arange(len(sets)))
    return np.array([_find(root, i) for i in range(len(sets))], dtype=int)


def _find(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return i
