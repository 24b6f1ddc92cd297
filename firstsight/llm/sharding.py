"""Sharding by extendible hashing, using only built-in functions.

A shard holds the rows whose key hash starts with its prefix. Only shards over the byte limit are
split, on the next bit, so the others keep their id and their rows as the corpus grows. In binary,
a shard id is a 1 followed by its prefix: shard n splits into 2n and 2n + 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.scale import aggregate, union_by_name
from firstsight.session import materialize

_HASH_BITS = 62
# Number of split levels resolved in one pass over the row sizes.
_BITS_PER_PASS = 8
_DEPTH = "length(bin(shard)) - 1"


@dataclass(frozen=True)
class ShardDirectory:
    """Directory of shards whose prefixes partition the hash space of ``keys``.

    ``shards`` has the columns ``shard``, ``prefix``, ``depth``, ``n_rows``, ``n_bytes`` and
    ``oversized``. Empty shards are included so that rows added later also map to a shard.
    """

    keys: Sequence[str]
    shards: DataFrame

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column, replacing any existing column of that name."""
        hashed = df.drop("shard").select(
            F.struct("*").alias("row"), _hash_keys(self.keys)
        )
        return _assign_shards(hashed, self.shards).select("row.*", "shard")

    def write(
        self, df: DataFrame, folder: str, task_bytes: int = 256 << 20
    ) -> DataFrame:
        """Write one Parquet file per shard, then the directory, and return the written rows.

        Output goes to ``shards/shard=<n>`` and ``directory`` under ``folder``; neither may already
        exist. Each task sorts whole shards, so the partition count is increased if the session's
        shuffle partitions would average more than ``task_bytes``.
        """
        assigned = self.assign(df)
        n_partitions = math.ceil(
            self.shards.selectExpr("sum(n_bytes)").first()[0] / task_bytes
        )
        fits_default = n_partitions <= int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = (
            assigned.repartition("shard")
            if fits_default
            else assigned.repartition(n_partitions, "shard")
        )
        ordered = repartitioned.sortWithinPartitions("shard", *self.keys)
        ordered.write.partitionBy("shard").parquet(f"{folder}/shards")
        self.shards.write.parquet(f"{folder}/directory")
        return df.sparkSession.read.schema(assigned.schema).parquet(f"{folder}/shards")


def build_directory(
    df: DataFrame,
    row_size: Column,
    max_bytes: int,
    keys: Sequence[str] = ("doc_id",),
    earlier: DataFrame | None = None,
) -> ShardDirectory:
    """Split shards until each shard's total ``row_size`` is at most ``max_bytes``.

    Splitting starts from a single shard, or from the shards of an ``earlier`` directory. A null
    size counts as 0, and null is a valid key. Rows with equal keys, including duplicates, are all
    counted and colocated; if they alone exceed the limit, they get their own shard, which is marked
    ``oversized``. Other columns are ignored. Empty input produces one empty shard.
    """
    if max_bytes <= 0:
        raise ValueError("max_bytes must be positive.")
    n_bytes = F.coalesce(row_size.cast("long"), F.lit(0)).alias("n_bytes")
    sizes = materialize(df.select(_hash_keys(keys), n_bytes))
    initial_shards = (
        df.sparkSession.sql("SELECT 1L AS shard") if earlier is None else earlier
    )
    pass_results, pending_shards = [], initial_shards
    while not pass_results or not pending_shards.isEmpty():
        pass_results.append(
            materialize(_measure_subtrees(sizes, pending_shards, max_bytes))
        )
        pending_shards = pass_results[-1].filter("splits AND deepest")

    shard_stats = union_by_name(pass_results).drop("deepest").distinct()
    child_shards = shard_stats.filter("splits").selectExpr(
        "explode(array(2 * shard, 2 * shard + 1))"
    )
    shards = (
        initial_shards.select("shard")
        .union(child_shards)
        .join(shard_stats, "shard", "left")
        .fillna({"n_rows": 0, "n_bytes": 0, "splits": False})
        .filter("NOT splits")
        .selectExpr(
            "shard",
            "substring(bin(shard), 2) AS prefix",
            f"{_DEPTH} AS depth",
            "n_rows",
            "n_bytes",
            f"n_bytes > {max_bytes} AS oversized",
        )
    )
    return ShardDirectory(keys, materialize(shards))


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys and prepend a 1 bit, so that right shifts give the shard id at each depth."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _HASH_BITS)
    return bits.bitwiseOR(1 << _HASH_BITS).alias("hash")


def _assign_shards(hashed: DataFrame, shards: DataFrame) -> DataFrame:
    """Add the ``shard`` of each ``hash`` by joining to a directory indexed by its leading bits.

    The directory has about one entry per shard. Shallower shards span several entries and deeper
    ones share an entry, so a single very deep shard does not inflate the directory.
    """
    suffix_bits = _HASH_BITS - shards.count().bit_length()
    entries = (
        shards.selectExpr("shard", f"{_HASH_BITS} - ({_DEPTH}) AS free")
        .selectExpr(
            "*", "shiftleft(shard, free) AS first", "shiftleft(1L, free) - 1 AS span"
        )
        .selectExpr(
            "shard",
            "free",
            f"explode(sequence(first >> {suffix_bits}, (first + span) >> {suffix_bits})) AS entry",
        )
    )
    return (
        hashed.withColumn("entry", F.shiftright("hash", suffix_bits))
        .join(entries, "entry")
        .filter("shiftright(hash, free) = shard")
    )


def _measure_subtrees(sizes: DataFrame, shards: DataFrame, max_bytes: int) -> DataFrame:
    """Compute sizes and split flags for non-empty shards and descendants within one pass."""
    assigned = _assign_shards(sizes, shards).selectExpr(
        "*", f"least(free, {_BITS_PER_PASS}) AS levels"
    )
    leaf_stats = aggregate(
        assigned.withColumn("shard", F.expr("shiftright(hash, free - levels)")),
        ["shard", "levels"],
        n_rows="count(*)",
        n_bytes="sum(n_bytes)",
        low="min(hash)",
        high="max(hash)",
    )
    ancestors = leaf_stats.selectExpr("*", "explode(sequence(0, levels)) AS up")
    return aggregate(
        ancestors.withColumn("shard", F.expr("shiftright(shard, up)")),
        ["shard"],
        splits=f"sum(n_bytes) > {max_bytes} AND min(low) < max(high)",
        deepest="max(up) = 0",
        n_rows="sum(n_rows)",
        n_bytes="sum(n_bytes)",
    )
