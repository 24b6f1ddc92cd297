"""Access to a folder of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from firstsight.functions.rules import Rule
from firstsight.operators.sanitize import Sanitizer, load_base_rules
from firstsight.plans.detection import Detector
from firstsight.scale import repartition_if_small
from firstsight.sources import tables
from firstsight.sources.events import get_non_empty_events
from firstsight.sources.exports import export_messages
from firstsight.sources.store import Batch, Store
from firstsight.sources.tables import Table
from firstsight.streaming.runner import default_batch_bytes


@dataclass(frozen=True)
class Dataset:
    """Provides queries with readers, sanitizers and scratch stores for one input folder."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return table.read_existing(self.spark, self.path(table))

    def scan(self, table: Table) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize costly decoding or sanitizing."""
        return repartition_if_small(self.read(table))

    def stream(self, table: Table) -> DataFrame:
        """Read a stored table in place as a stream, in micro-batches sized to the cluster."""
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        path_glob = f"{self.folder}/{{{table.name}.parquet}}"
        stream_df = table.read_stream(
            self.spark, path_glob, default_batch_bytes(self.spark)
        )
        return repartition_if_small(stream_df, sized_like=self.read(table))

    def events(self) -> DataFrame:
        return get_non_empty_events(self.scan(tables.LOG_EVENTS))

    def export_messages(self) -> DataFrame:
        return export_messages(self.scan(tables.LOG_EXPORTS))

    @cached_property
    def base_rules(self) -> tuple[Rule, ...]:
        return load_base_rules(self.read(tables.BASE_RULES))

    def base_sanitizer(self) -> Sanitizer:
        return Sanitizer(self.base_rules)

    def stream_sanitizer(self) -> Sanitizer:
        return Sanitizer(self.base_rules, self.read(tables.PROFILES))

    def batch(self, table: Table) -> Batch:
        """Return a batch identifier covering the whole table."""
        return Batch(self.path(table))

    def store(self, *seed_tables: Table) -> Store:
        """Create a scratch store seeded with the given tables from this folder."""
        store = Store.scratch(self.spark)
        if seed_tables:
            store.adopt({table: self.path(table) for table in seed_tables})
        return store

    def detector(self, *seed_tables: Table) -> Detector:
        """Create a detector on a scratch store with this folder's rules, profiles and deployments."""
        store = self.store(tables.PROFILES, *seed_tables)
        return Detector(store, self.base_rules, self.path(tables.DEPLOYMENTS))
