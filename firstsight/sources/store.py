"""A versioned table store with atomic multi-table commits.

Spark writes each change to a new folder, and nothing is ever overwritten. A version is a small
JSON manifest that lists the folders of every table. It is published by one atomic rename, so
readers see all of a job's writes or none, and a job that fails midway has no visible effect.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from firstsight.scale import aggregate
from firstsight.session import create_scratch_folder, scratch_scope, run_concurrently
from firstsight.sources.files import Location
from firstsight.sources.tables import Table

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
# Once a table has this many folders, its next write also compacts the small ones.
MAX_FOLDERS = 16

APPLIED_FILES = Table("applied_files", "source string, file string, n_bytes bigint")


class VersionConflict(RuntimeError):
    """Raised when concurrent writers modify tables that a job read or replaces."""


class Batch(NamedTuple):
    """Identifies an input batch for exactly-once processing. Batch numbers increase per source.

    The names and sizes of its ``files`` are written to ``APPLIED_FILES`` in the same commit.
    """

    source: str
    number: int = 0
    files: tuple[tuple[str, int], ...] = ()


@dataclass
class Changes:
    """A job's writes: rows to ``add`` (append, or upsert if keyed) and tables to ``replace``."""

    add: dict[Table, DataFrame] = field(default_factory=dict)
    replace: dict[Table, DataFrame] = field(default_factory=dict)


@dataclass
class Snapshot:
    """A view of the store's tables as of one version, isolated from later commits."""

    spark: SparkSession
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    tables_read: set[Table] = field(default_factory=set)

    def has_applied(self, batch: Batch) -> bool:
        return self.batches.get(batch.source, -1) >= batch.number

    def folders_of(self, table: Table) -> list[str]:
        return self.folders.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        self.tables_read.add(table)
        return _drop_tombstones(
            _merge_on_read(self.spark, table, self.folders_of(table)), table
        )

    def read_keys(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows of a keyed table whose key is in ``lookup_keys``.

        Each folder is semi-joined before the folders are merged, so for a small key set the table
        is scanned without a shuffle.
        """
        self.tables_read.add(table)
        layers = [
            table.read(self.spark, folder).join(
                lookup_keys, list(table.key), "left_semi"
            )
            for folder in self.folders_of(table)
        ]
        return _drop_tombstones(
            _get_latest_per_key(layers or [table.read(self.spark)], table.key), table
        )


class Store:
    """Versioned tables under one root folder. Requires a file system with atomic renames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def latest(self) -> Snapshot:
        return self.as_of(self._latest_version())

    def as_of(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.spark)
        folder = self._version_folder(version).require(f"version {version}")
        manifest = json.loads((folder / "tables.json").read_text())
        return Snapshot(self.spark, version, manifest["folders"], manifest["batches"])

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    def adopt(self, table_paths: Mapping[Table, str]) -> Snapshot:
        """Register external files as tables. They are read in place and never modified."""
        folders = {
            table: [str(Location(self.spark, path).require(f"table {table.name}"))]
            for table, path in table_paths.items()
        }
        return self._publish(self.latest(), {}, folders, None)

    def update(
        self, plan: Callable[[Snapshot], Changes], batch: Batch | None = None
    ) -> Snapshot:
        """Run ``plan`` on the latest snapshot and commit its changes as the next version.

        An already applied batch is a no-op. If a concurrent writer modifies a table that the plan
        read or replaces, the plan is retried on the newer version, up to ``MAX_ATTEMPTS`` attempts
        in total. Scratch tables created by the plan are cleaned up afterwards.
        """
        for attempt in range(1, MAX_ATTEMPTS + 1):
            base = self.latest()
            if batch and base.has_applied(batch):
                logger.info(
                    "Skipping %s #%d, applied before.", batch.source, batch.number
                )
                return base
            try:
                with scratch_scope():
                    return self._commit(base, plan(base), batch)
            except VersionConflict as conflict:
                logger.warning("Attempt %d of %d: %s", attempt, MAX_ATTEMPTS, conflict)
        raise VersionConflict(
            f"{self.root} changed during each of {MAX_ATTEMPTS} attempts"
        )

    def export_json(self, table: Table, output: str) -> None:
        """Incrementally export a table's appended rows to ``output`` as JSON Lines.

        Each append becomes one ``batch=...`` partition, published atomically and exactly once.
        """
        target = Location(self.spark, output)
        pending = {}
        for version in range(self._latest_version(), 0, -1):
            folders = self.as_of(version).folders_of(table)
            if (
                not folders
                or (partition := target / f"batch={basename(folders[-1])}").exists()
            ):
                break
            pending[folders[-1]] = partition
        for folder, partition in reversed(pending.items()):
            staging = target / f"_draft-{uuid.uuid4().hex}"
            table.read(self.spark, folder).write.json(str(staging))
            staging.rename_if_free(partition)

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return str(self.root / "_progress" / stream_name)

    def _commit(
        self, base: Snapshot, changes: Changes, batch: Batch | None
    ) -> Snapshot:
        if not (changes.add or changes.replace or batch):
            return base
        if batch and batch.files:
            files = [(batch.source, *file) for file in batch.files]
            changes.add[APPLIED_FILES] = self.spark.createDataFrame(
                files, APPLIED_FILES.schema
            )
        writers = []

        def queue_write(table: Table, df: DataFrame) -> str:
            folder = (
                f"{self.root}/{table.name}/{base.version + 1:08d}-{uuid.uuid4().hex}"
            )
            writers.append(
                _conform_to_schema(df, table)
                .write.format(table.format)
                .option("path", folder)
            )
            return folder

        added = {table: queue_write(table, df) for table, df in changes.add.items()}
        replaced = {
            table: [queue_write(table, df)] for table, df in changes.replace.items()
        }
        for table in added.keys() - replaced.keys():
            if len(base.folders_of(table)) >= MAX_FOLDERS:
                large_folders, small_folders = self._split_by_size(
                    base.folders_of(table)
                )
                compacted = _merge_on_read(self.spark, table, small_folders)
                # Tombstones are only needed while an older folder may contain the deleted rows.
                compacted = (
                    compacted if large_folders else _drop_tombstones(compacted, table)
                )
                replaced[table] = [*large_folders, queue_write(table, compacted)]
        run_concurrently(self.spark, DataFrameWriter.save, writers)
        return self._publish(base, added, replaced, batch)

    def _split_by_size(self, folders: list[str]) -> tuple[list[str], list[str]]:
        """Split off old folders larger than all later ones combined, to limit write amplification."""
        sizes = [Location(self.spark, folder).size() for folder in folders]
        split_idx = 0
        while split_idx < len(folders) // 2 and sizes[split_idx] > sum(
            sizes[split_idx + 1 :]
        ):
            split_idx += 1
        return folders[:split_idx], folders[split_idx:]

    def _publish(
        self,
        base: Snapshot,
        added: Mapping[Table, str],
        replaced: Mapping[Table, list[str]],
        batch: Batch | None,
    ) -> Snapshot:
        """Publish the next version, rebasing onto any non-conflicting concurrent commits."""
        head = base
        while True:
            folders = head.folders | {
                table.name: paths for table, paths in replaced.items()
            }
            for table, path in added.items():
                folders[table.name] = [*folders.get(table.name, []), path]
            batches = head.batches | ({batch.source: batch.number} if batch else {})
            staging = self.root / f"_versions/_draft-{uuid.uuid4().hex}"
            (staging / "tables.json").create(
                json.dumps({"folders": folders, "batches": batches})
            )
            if staging.rename_if_free(self._version_folder(head.version + 1)):
                return Snapshot(self.spark, head.version + 1, folders, batches)
            head = self.latest()
            if batch and head.has_applied(batch):
                return head
            for table in base.tables_read | set(replaced):
                if head.folders_of(table) != base.folders_of(table):
                    raise VersionConflict(
                        f"{table.name} changed after version {base.version}"
                    )

    def _version_folder(self, version: int) -> Location:
        return self.root / f"_versions/{version:08d}"

    def _latest_version(self) -> int:
        """Find the latest of the contiguous versions by exponential search, avoiding a listing."""
        version, step = 0, 1
        while step:
            if self._version_folder(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing columns with null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({column.name if column.name in input_columns else 'null'}"
            f" AS {column.dataType.simpleString()}) AS {column.name}"
            for column in StructType.fromDDL(table.schema)
        )
    )


def _merge_on_read(spark: SparkSession, table: Table, folders: list[str]) -> DataFrame:
    """Read ``folders``, ordered oldest first. For a keyed table, keep the latest row per key."""
    if not table.key or len(folders) < 2:
        return table.read(spark, *folders)
    base, *deltas = (table.read(spark, folder) for folder in folders)
    upserts = _get_latest_per_key(deltas, table.key)
    unchanged = base.join(upserts.select(*table.key), list(table.key), "left_anti")
    return unchanged.unionByName(upserts).select(*base.columns)


def _drop_tombstones(df: DataFrame, table: Table) -> DataFrame:
    return df.dropna(subset=[table.required]) if table.required else df


def _get_latest_per_key(layers: list[DataFrame], key: tuple[str, ...]) -> DataFrame:
    if len(layers) == 1:
        return layers[0]
    indexed_layers = [
        df.selectExpr(*key, "struct(*) AS row", f"{layer_idx} AS layer")
        for layer_idx, df in enumerate(layers)
    ]
    latest = aggregate(
        reduce(DataFrame.union, indexed_layers), key, row="max_by(row, layer)"
    )
    return latest.select(
        *key, *(f"row.{name}" for name in layers[0].columns if name not in key)
    )
