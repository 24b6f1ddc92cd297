"""A Bloom filter cascade for exact membership tests in a known universe, as a column expression.

The first level stores the members. The second stores the first level's false positives, the third
stores the members that are false positives of the second, and so on until none remain. The levels
are built and queried using only Spark built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.scale import aggregate
from firstsight.session import materialize

# Spark builds bitmaps in chunks of this size.
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class BloomLevel:
    seed: int
    n_hashes: int
    bits: bytes

    def may_contain(self, key: Column) -> Column:
        def is_bit_set(hash_index: Column) -> Column:
            position = _bit_position(self.seed, hash_index, key, len(self.bits))
            byte = F.substring(F.lit(self.bits), F.shiftright(position, 3) + 1, 1)
            return F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for keys in the universe and unreliable otherwise."""
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.may_contain(key) & ~found
        return found


def build_cascade(universe: DataFrame, max_bytes: int) -> BloomCascade | None:
    """Build a cascade from distinct keys (``key``, ``member``), or return None if over ``max_bytes``.

    Each level is sized to produce at most half as many false positives as it has keys. The cascade
    therefore grows with the number of members, but only logarithmically with non-members.
    """
    levels = []
    remaining = universe.selectExpr("key", "member AS inside")
    while True:
        remaining = materialize(remaining)
        n_included, n_keys = remaining.selectExpr(
            "count_if(inside)", "count(*)"
        ).first()
        if not n_included:
            return BloomCascade(tuple(levels))
        n_hashes = math.ceil(math.log2(max(4, 2 * (n_keys - n_included) / n_included)))
        n_bytes = math.ceil(n_included * n_hashes / math.log(2) / 8)
        if n_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            return None
        levels.append(
            _build_level(remaining.filter("inside"), len(levels), n_hashes, n_bytes)
        )
        positives = remaining.filter(levels[-1].may_contain(F.col("key")))
        remaining = positives.selectExpr("key", "NOT inside AS inside")


def _build_level(keys: DataFrame, seed: int, n_hashes: int, n_bytes: int) -> BloomLevel:
    hashes = keys.selectExpr("key", f"explode(sequence(1, {n_hashes})) AS number")
    positions = hashes.select(
        _bit_position(seed, F.col("number"), F.col("key"), n_bytes).alias("bit")
    )
    chunks = aggregate(
        positions,
        [F.expr(f"bit DIV {8 * _CHUNK_BYTES} * {_CHUNK_BYTES} AS start")],
        bitmap=f"bitmap_construct_agg(bit % {8 * _CHUNK_BYTES})",
    )
    bits = bytearray(n_bytes + _CHUNK_BYTES)
    for start, bitmap in chunks.collect():
        bits[start : start + _CHUNK_BYTES] = bitmap
    return BloomLevel(seed, n_hashes, bytes(bits[:n_bytes]))


def _bit_position(seed: int, hash_index: Column, key: Column, n_bytes: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), hash_index, key), F.lit(8 * n_bytes)).cast(
        "int"
    )
