"""Blocked Bloom filters over 64-bit hashes, built in Spark and probed in numpy.

A key sets five bits within one 64-bit block, so that a probe reads memory
once. A filter answers "perhaps" for every key in it, and for few others; what
it lets through must be checked elsewhere. Its size has an upper limit: beyond
it, more other keys pass, which costs work but no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 20
MAX_BITS = 1 << 27  # 16 MB, whatever the number of keys
_BUCKET_BITS = 32768  # bits in one row of Spark's bitmap aggregate
_FIELDS = range(0, 30, 6)  # the low 30 bits of a hash choose five bits of its block


def filter_bits(keys: int, limit: int = MAX_BITS) -> int:
    """A power of two: the size of a filter for so many keys."""
    wanted = max(_BUCKET_BITS, keys * BITS_PER_KEY)
    return min(1 << (wanted - 1).bit_length(), limit)


def build_filters(keys: DataFrame, shard: Column, code: Column, bits: dict[int, int]) -> dict[int, np.ndarray]:
    """One filter per shard of the 64-bit hashes ``code``; ``bits`` gives each shard's size.

    The driver receives the filters alone, at most the sum of ``bits``.
    """
    if not bits:
        return {}
    # The high bits of a hash choose its block.
    shifts = F.create_map(*[F.lit(x) for shard_id, size in bits.items() for x in (shard_id, 71 - size.bit_length())])
    rows = keys.select(shard.cast("int").alias("shard"), code.alias("code"))
    block = F.call_function("shiftrightunsigned", F.col("code"), shifts[F.col("shard")])
    places = F.array(*[block * 64 + F.shiftrightunsigned("code", field).bitwiseAND(63) for field in _FIELDS])
    spots = rows.select("shard", F.explode(places).alias("at"))
    # Spark's bitmap functions number bits from 1.
    parts = spots.groupBy("shard", F.bitmap_bucket_number(F.col("at") + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("at") + 1)).alias("bitmap")
    )
    filters = {shard_id: np.zeros(size // 64, np.uint64) for shard_id, size in bits.items()}
    for row in parts.collect():
        low = (row.bucket - 1) * (_BUCKET_BITS // 64)
        filters[row.shard][low : low + _BUCKET_BITS // 64] = np.frombuffer(row.bitmap, np.uint64)
    return filters


def contains(blocks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each hash, whether the filter may hold it."""
    shift = np.uint64(65 - len(blocks).bit_length())
    found = blocks[codes >> shift]
    passed = (found >> (codes & np.uint64(63))) & np.uint64(1) == 1
    rest = np.flatnonzero(passed)
    for field in _FIELDS[1:]:
        bit = (codes[rest] >> np.uint64(field)) & np.uint64(63)
        rest = rest[(found[rest] >> bit) & np.uint64(1) == 1]
    passed[:] = False
    passed[rest] = True
    return passed
