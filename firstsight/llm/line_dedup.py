"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased,
stored as a 128-bit hash. A counts table tracks the exact document frequency of each key. Sharded
cuckoo filters hold the keys with a count of two or more, so only the few lines that match a filter
are looked up in that table. Deleting a document decrements its key counts and updates the filters,
after which the index behaves as if the document had never been inserted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.cuckoo import CuckooFilter
from firstsight.llm.text import slice_batches, to_utf8_bytes
from firstsight.scale import aggregate, lookup, repartition_if_small
from firstsight.session import materialize

_MIN_SHARDS, _REFERENCES_PER_SHARD = 64, 1_000_000
_FILTER_SCHEMA = "shard int, cuckoo binary"
_FILTER_HASH = "xxhash64(1, key) AS hash"
_TABLES = ("references", "counts", "filters")


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a corpus. Every update returns a new index.

    ``references`` holds the distinct (``key``, ``doc_id``) pairs. ``counts`` holds each key's
    ``n_docs`` and its ``owner``, the minimum ``doc_id`` containing it. ``filters`` holds the
    ``cuckoo`` filter of each ``shard``.

    An update writes only the affected rows, as a delta on top of the existing tables. Saving and
    reloading compacts these deltas, which keeps reads fast after many updates.

    Documents are rows of (``doc_id``, ``text``). Keys shorter than ``min_length`` code points are
    not indexed. Rows that share an id are treated as one document, so inserts are idempotent. Rows
    with a null id are not indexed and keep all their lines. Empty input produces an empty index.
    """

    min_length: int
    n_shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 10, n_shards: int | None = None
    ) -> LineIndex:
        """Index the documents. ``n_shards`` scales with the input by default and is then fixed."""
        references = materialize(_extract_line_references(docs, min_length).distinct())
        if n_shards is None:
            n_shards = max(
                _MIN_SHARDS, math.ceil(references.count() / _REFERENCES_PER_SHARD)
            )
        counts = materialize(
            aggregate(references, ["key"], n_docs="count(*)", owner="min(doc_id)")
        )
        filters = materialize(
            _build_filters(_with_shard(counts.filter("n_docs > 1"), n_shards))
        )
        return cls(min_length, n_shards, references, counts, filters)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        settings = spark.read.parquet(f"{folder}/settings").first()
        return cls(
            *settings, *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        )

    def save(self, folder: str) -> None:
        """Write to a new folder. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings_sql = (
            f"SELECT {self.min_length} AS min_length, {self.n_shards} AS n_shards"
        )
        self.counts.sparkSession.sql(settings_sql).write.parquet(f"{folder}/settings")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with ``docs`` added. To update a document, delete it first."""
        incoming_refs = materialize(
            _extract_line_references(docs, self.min_length).distinct()
        )
        existing_refs = self.references.join(
            incoming_refs, incoming_refs.columns, "left_semi"
        )
        new_refs = materialize(
            incoming_refs.join(existing_refs, incoming_refs.columns, "left_anti")
        )
        changes = aggregate(
            new_refs, ["key"], n_added="count(*)", newcomer="min(doc_id)"
        )
        count_updates = self._with_counts(materialize(changes)).selectExpr(
            "key",
            "nvl(n_docs, 0) AS n_before",
            "nvl(n_docs, 0) + n_added AS n_docs",
            "least(owner, newcomer) AS owner",
        )
        return self._updated(self.references.unionByName(new_refs), count_updates)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return a new index without the given ``doc_id`` values, reassigning line ownership."""
        deleted_ids = materialize(docs.select("doc_id").distinct())
        remaining_refs = self.references.join(deleted_ids, "doc_id", "left_anti")
        removed_refs = self.references.join(deleted_ids, "doc_id", "left_semi")
        changes = materialize(aggregate(removed_refs, ["key"], n_removed="count(*)"))
        affected_refs = lookup(remaining_refs, changes, ["key"], "doc_id", "left_semi")
        new_owners = aggregate(affected_refs, ["key"], heir="min(doc_id)")
        changes_with_counts = self._with_counts(changes).join(new_owners, "key", "left")
        count_updates = changes_with_counts.selectExpr(
            "key", "n_docs AS n_before", "n_docs - n_removed AS n_docs", "heir AS owner"
        )
        return self._updated(remaining_refs, count_updates)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop lines from ``text`` that are duplicated in the index and owned by another document.

        Text is split and rejoined on line feeds; null or empty text counts as one empty line and is
        returned as an empty string. Every row is returned, with ``n_lines`` (before deduplication)
        and ``n_dropped``. Other columns are preserved unless they have one of those two names.
        """
        candidates = materialize(
            self._filter_hits(
                materialize(_extract_line_references(docs, self.min_length))
            )
        )
        duplicates = lookup(
            candidates, self.counts.filter("n_docs > 1"), ["key"], "doc_id"
        )
        keys_to_drop = aggregate(
            duplicates.filter("doc_id != owner"), ["doc_id"], lost="collect_set(key)"
        )

        passthrough = F.struct("*").dropFields("text").alias("rest")
        packed_docs = docs.drop("n_lines", "n_dropped").select(
            "doc_id", "text", passthrough
        )
        packed_docs = packed_docs.join(keys_to_drop, "doc_id", "left").drop("doc_id")
        schema = packed_docs.selectExpr(
            "rest", "text", "0L AS n_lines", "0L AS n_dropped"
        ).schema
        min_length = self.min_length
        deduplicated = packed_docs.mapInArrow(
            lambda batches: _drop_lines(batches, min_length), schema
        )
        return deduplicated.select("rest.*", "text", "n_lines", "n_dropped")

    def _with_counts(self, changes: DataFrame) -> DataFrame:
        """Add each key's ``n_docs`` and ``owner``. Small updates do not shuffle ``counts``."""
        return changes.join(
            self.counts.join(changes, "key", "left_semi"), "key", "left"
        )

    def _updated(self, references: DataFrame, count_updates: DataFrame) -> LineIndex:
        """Upsert counts and update the filters for keys that became or ceased to be duplicates."""
        count_updates = materialize(count_updates)
        counts = _upsert(self.counts, count_updates.drop("n_before"), "key").filter(
            "n_docs > 0"
        )
        transitions = _with_shard(
            count_updates.filter("(n_before > 1) != (n_docs > 1)"), self.n_shards
        )
        changes = transitions.selectExpr("shard", _FILTER_HASH, "n_docs > 1 AS enters")
        changed_shards = materialize(changes.select("shard").distinct())
        stored_filters = self.filters.join(changed_shards, "shard", "left_semi")
        cogrouped = stored_filters.groupBy("shard").cogroup(changes.groupBy("shard"))
        updated_filters = materialize(
            cogrouped.applyInArrow(_update_filter, _FILTER_SCHEMA)
        )
        shards_to_rebuild = updated_filters.filter("cuckoo IS NULL").select("shard")
        if not shards_to_rebuild.isEmpty():
            duplicate_keys = _with_shard(counts.filter("n_docs > 1"), self.n_shards)
            rebuilt = materialize(
                _build_filters(
                    duplicate_keys.join(shards_to_rebuild, "shard", "left_semi")
                )
            )
            updated_filters = updated_filters.dropna().union(rebuilt)
        filters = _upsert(self.filters, updated_filters, "shard")
        return replace(self, references=references, counts=counts, filters=filters)

    def _filter_hits(self, lines: DataFrame) -> DataFrame:
        """Return candidate duplicate lines. Shards with hot keys are salted to mitigate skew."""
        lines = _with_shard(lines, self.n_shards)
        rows_per_task = min(
            2 * lines.count() // self.n_shards + 1, _REFERENCES_PER_SHARD
        )
        task_counts = materialize(
            aggregate(lines, ["shard"], tasks=f"ceil(count(*) / {rows_per_task})")
        )
        probes = lookup(lines, task_counts, ["shard"], "doc_id").selectExpr(
            "shard",
            "pmod(xxhash64(doc_id), tasks) AS salt",
            _FILTER_HASH,
            "key",
            "doc_id",
        )
        salted_filters = self.filters.join(task_counts, "shard").selectExpr(
            "shard", "explode(sequence(0, tasks - 1)) AS salt", "cuckoo"
        )
        cogrouped = salted_filters.groupBy("shard", "salt").cogroup(
            probes.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(_probe_filter, "key binary, doc_id long")


def hash_lines(text: bytes, min_length: int) -> list[bytes | None]:
    """Return the hash of each normalized line, or None if it is shorter than ``min_length``."""
    # A code point takes at most four bytes, so long keys can skip decoding.
    return [
        (
            xxhash.xxh3_128_digest(key)
            if len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
            else None
        )
        for key in map(bytes.strip, text.lower().split(b"\n"))
    ]


def _extract_line_references(docs: DataFrame, min_length: int) -> DataFrame:
    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys_per_doc = [
                set(hash_lines(text, min_length)) - {None}
                for text in to_utf8_bytes(batch["text"])
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, keys_per_doc))
            )
            flat_keys = pa.array(
                [key for doc_keys in keys_per_doc for key in doc_keys], pa.binary()
            )
            yield pa.record_batch({"key": flat_keys, "doc_id": doc_ids})

    valid_docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    return repartition_if_small(valid_docs).mapInArrow(
        extract_keys, "key binary, doc_id long"
    )


def _upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    return target.join(updates.select(key), key, "left_anti").unionByName(updates)


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    return df.withColumn("shard", F.expr(f"int(pmod(xxhash64(key), {n_shards}))"))


def _build_filters(keys: DataFrame) -> DataFrame:
    def build_filter(shard: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _make_filter_row(
            shard, CuckooFilter.holding(table["hash"].to_numpy()).to_bytes()
        )

    return (
        keys.selectExpr("shard", _FILTER_HASH)
        .groupBy("shard")
        .applyInArrow(build_filter, _FILTER_SCHEMA)
    )


def _update_filter(
    shard: tuple[pa.Scalar, ...], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    """Return a shard's updated filter, or null if it must be rebuilt from the exact counts."""
    if not len(stored):
        return _make_filter_row(shard, None)
    cuckoo = CuckooFilter(stored["cuckoo"][0].as_py())
    hashes = changes["hash"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    cuckoo.delete(hashes[~is_insert])
    return _make_filter_row(
        shard, cuckoo.to_bytes() if cuckoo.insert(hashes[is_insert]) else None
    )


def _make_filter_row(shard: tuple[pa.Scalar, ...], cuckoo: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": pa.array(shard), "cuckoo": pa.array([cuckoo], pa.binary())}
    )


def _probe_filter(stored: pa.Table, probes: pa.Table) -> pa.Table:
    lines = probes.select(["key", "doc_id"])
    if not len(stored):
        return lines[:0]
    cuckoo = CuckooFilter(stored["cuckoo"][0].as_py())
    return lines.filter(cuckoo.contains(probes["hash"].to_numpy()))


def _drop_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts, n_lines, n_dropped = [], [], []
        for text, keys_to_drop in zip(
            to_utf8_bytes(batch["text"]), batch["lost"].to_pylist()
        ):
            retained_lines = lines = text.split(b"\n")
            if keys_to_drop := set(keys_to_drop or ()):
                keys = hash_lines(text, min_length)
                retained_lines = [
                    line for line, key in zip(lines, keys) if key not in keys_to_drop
                ]
            texts.append(b"\n".join(retained_lines))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(retained_lines))
        texts = pa.array(texts, pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "rest": batch["rest"],
                "text": texts,
                "n_lines": n_lines,
                "n_dropped": n_dropped,
            }
        )
