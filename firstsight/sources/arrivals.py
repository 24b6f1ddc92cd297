"""Incremental file ingestion that processes each file in a folder exactly once."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.sources.files import Location
from firstsight.sources.store import APPLIED_FILES, Batch, Store
from firstsight.sources.tables import Table

# Characters that Spark interprets as glob syntax in a path.
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_new_files(
    store: Store, table: Table, path: str, source: str
) -> tuple[DataFrame, Batch]:
    """Return the rows and batch for the files at ``path`` that ``source`` has not applied yet.

    The store commits the batch's file list in the same version as its results. If there are no new
    files, the last applied batch is returned, which jobs skip. Raises ``ValueError`` if an applied
    file is missing or has changed size: its rows may have moved to a new file and would be
    double-counted.
    """
    spark, snapshot = store.spark, store.latest()
    root = str(Location(spark, path).require(f"table {table.name}"))
    listing = (
        spark.read.format("binaryFile")
        .load(_escape_glob(root))
        .select("path", "length")
    )
    current_files = {
        (file.removeprefix(root), n_bytes) for file, n_bytes in listing.collect()
    }
    file_log = snapshot.read(APPLIED_FILES).filter(F.col("source") == source)
    applied_files = set(map(tuple, file_log.select("file", "n_bytes").collect()))
    if changed_files := applied_files - current_files:
        raise ValueError(
            f"{root}{min(changed_files)[0]} is gone or has changed since it was applied. Put new files"
            " in a folder of their own, or follow this one with a stream."
        )

    new_files = sorted(current_files - applied_files)
    last_batch = snapshot.batches.get(source, -1)
    paths = [root + file for file, _ in new_files]
    read_options = {} if paths == [root] else {"basePath": root}
    df = table.read(spark, *map(_escape_glob, paths), **read_options)
    return df, Batch(
        source, last_batch + 1 if new_files else max(last_batch, 0), tuple(new_files)
    )


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)
