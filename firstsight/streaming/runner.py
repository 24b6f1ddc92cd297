"""Run streaming jobs and backfill them from historical data."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstsight.scale import estimate_size_bytes, repartition_if_small
from firstsight.session import create_scratch_folder
from firstsight.sources.store import Batch, Changes, Snapshot, Store
from firstsight.sources.tables import PROFILES, Table

_BATCH_BYTES_PER_CORE = 512 << 20
_PROFILE_CHECK_SECONDS = 30


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default maximum input bytes per micro-batch, scaled to the cluster size."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def foreach_batch_writer(
    df: DataFrame,
    store: Store,
    name: str,
    process: Callable[[DataFrame, Batch], object],
) -> DataStreamWriter:
    """Return a writer that calls ``process`` on each micro-batch, with an ID stable across replays.

    The checkpoint is kept inside the store, so the two cannot get out of sync.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process(batch_df, Batch(name, batch_id))

    return df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", store.progress_folder(name)
    )


def store_writer(
    df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame, Snapshot], Changes],
) -> DataStreamWriter:
    """Return a writer that commits the result of ``build_changes`` exactly once per micro-batch."""

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        if store.latest().has_applied(batch):
            # Spark saves the state of a stateful stream only if the replayed batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.update(lambda snapshot: build_changes(batch_df, snapshot), batch)

    return foreach_batch_writer(df, store, name, commit_batch)


def upsert_writer(updates: DataFrame, store: Store, table: Table) -> DataStreamWriter:
    """Return a writer that upserts the results of a streaming aggregation into a keyed table."""
    writer = store_writer(
        updates, store, table.name, lambda df, _: Changes(add={table: df})
    )
    return writer.outputMode("update")


def parquet_append_writer(
    df: DataFrame, output_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Return a writer that appends rows to a Parquet folder exactly once."""
    return df.writeStream.format("parquet").options(
        path=output_path, checkpointLocation=checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process all available data, then stop the query. A later run resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


class ProfileRefreshRunner:
    """Runs a streaming query whose plan embeds the store's profiles, and keeps them current.

    ``build_writer`` builds the stream from the profiles. When they change, the query is rebuilt
    between micro-batches and resumes from its checkpoint with its state intact.
    """

    def __init__(
        self, store: Store, build_writer: Callable[[DataFrame], DataStreamWriter]
    ):
        self._store, self._job = store, build_writer
        self._start()

    def refresh(self) -> None:
        """Restart the query with the latest profiles if they have changed."""
        if self._store.latest().folders_of(PROFILES) == self._in_use:
            return
        last_progress_ts = self._last_finished()
        while (
            self.query.status["isTriggerActive"]
            and self._last_finished() == last_progress_ts
        ):
            time.sleep(0.1)
        self.query.stop()
        self._start()

    def run(self) -> None:
        """Poll for profile changes until the query fails or is stopped."""
        while not self.query.awaitTermination(_PROFILE_CHECK_SECONDS):
            self.refresh()

    def _start(self) -> None:
        snapshot = self._store.latest()
        self._in_use = snapshot.folders_of(PROFILES)
        self.query = self._job(snapshot.read(PROFILES)).start()

    def _last_finished(self) -> str | None:
        return (self.query.lastProgress or {}).get("timestamp")


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key`` in each Arrow batch.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so without this
    every duplicate of a hot key would go to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[key].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(codes, return_index=True)[1])

    return df.mapInArrow(keep_first_per_key, df.schema)


@dataclass(frozen=True)
class StagingDirectory:
    """A temporary directory that stages a table's rows, unchanged, as a streaming file source."""

    spark: SparkSession
    table: Table
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, table: Table) -> StagingDirectory:
        return cls(spark, table, create_scratch_folder(spark, "inbox"))

    def stream(self) -> DataFrame:
        return self.table.read_stream(
            self.spark, self.folder, default_batch_bytes(self.spark)
        )

    def deliver(self, df: DataFrame) -> None:
        repartition_if_small(df).write.parquet(self.folder, mode="append")


def backfill_table(
    history: DataFrame,
    table: Table,
    time_column: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    chunk_bytes: int | None = None,
) -> None:
    """Backfill a streaming job from an entire stored table, oldest rows first.

    The table is staged in two or more chunks of up to about ``chunk_bytes``. Each chunk is a single
    micro-batch because its files are unordered. The job stops after each chunk and resumes from its
    checkpoint, as it would when run on a schedule.
    """
    spark = history.sparkSession
    num_chunks = max(
        2,
        math.ceil(
            estimate_size_bytes(history) / (chunk_bytes or default_batch_bytes(spark))
        ),
    )
    quantiles = F.lit([i / num_chunks for i in range(1, num_chunks)])
    cutoffs = (
        history.select(
            F.percentile_approx(F.unix_micros(time_column), quantiles)
        ).first()[0]
        or []
    )
    staging = StagingDirectory.open(spark, table)
    remaining = history
    writer = build_writer(table.read_stream(spark, staging.folder))
    for cutoff in cutoffs:
        within_cutoff = F.col(time_column) <= F.timestamp_micros(F.lit(cutoff))
        staging.deliver(remaining.filter(within_cutoff))
        run_available_now(writer)
        remaining = history.filter(~within_cutoff)
    staging.deliver(remaining)
    run_available_now(writer)
