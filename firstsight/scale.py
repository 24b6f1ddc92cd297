"""Partitioning, join, aggregation and ranking helpers that handle data skew."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from firstsight.session import materialize

# Maximum data size to collect to the driver and broadcast to tasks.
MAX_BROADCAST_BYTES = 32 << 20

_PEEK_ROWS = 1000
# Number of salt buckets per hot key in ``salted_join`` and ``lookup``, respectively.
_REPLICATION_SALTS = 64
_LOOKUP_SALTS = 4096

# Compressed input size that justifies a separate task when per-row processing is expensive.
_BYTES_PER_TASK = 128 << 10
# At this input size per core, Spark's default size-based partitioning keeps all cores busy.
_TARGET_BYTES_PER_CORE = 64 << 20


def collect_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> list[Row] | None:
    """Collect all rows if their total JSON size is at most ``max_bytes``, otherwise return None.

    The common case of a few small rows needs only one short job; other inputs are measured first.
    """
    row_size_sql = "octet_length(to_json(struct(*)))"
    size_capped = df.selectExpr(
        f"if({row_size_sql} <= {max_bytes // _PEEK_ROWS}, struct(*), null)"
    )
    head = [row for (row,) in size_capped.take(_PEEK_ROWS)]
    if len(head) < _PEEK_ROWS and None not in head:
        return head
    return (
        df.collect()
        if df.selectExpr(f"sum({row_size_sql})").first()[0] <= max_bytes
        else None
    )


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition for parallelism if the input is a few small files; otherwise skip the shuffle.

    A streaming DataFrame has no size estimate, so pass a comparable table as ``sized_like``.
    """
    reference_df = df if sized_like is None else sized_like
    num_partitions = _partition_count_if_small(reference_df)
    return (
        df.repartition(num_partitions)
        if num_partitions and num_partitions > len(reference_df.inputFiles())
        else df
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` for compute-heavy processing of groups of bounded size.

    AQE would coalesce a small shuffle into one task, so its partition count is set explicitly.
    """
    num_partitions = _partition_count_if_small(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_by_range(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Create balanced range partitions with few ``key`` values each. Hot keys span several."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_partitions = max(
        num_cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    tasks_per_core = estimate_size_bytes(df) // (num_cores * _TARGET_BYTES_PER_CORE) + 1
    num_partitions = _partition_count_if_small(df) or min(
        num_cores * tasks_per_core, max_partitions
    )
    return df.repartitionByRange(num_partitions, key, F.xxhash64(spread_by))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so the optimizer cannot inline it in downstream filters and joins."""
    return df.withColumn(output_col, F.explode(F.array(expr)))


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute SQL aggregates, using each keyword as the column alias."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def salted_join(
    df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a much smaller dimension table in one pass over ``df``, which may be streaming.

    Unless broadcast, the dimension table is replicated per salt to spread hot keys across tasks.
    """
    if _will_be_broadcast(dimension_df):
        return df.join(dimension_df, list(keys), how)
    salted = df.selectExpr("*", f"spark_partition_id() % {_REPLICATION_SALTS} AS _salt")
    replicated = dimension_df.selectExpr(
        "*", f"explode(sequence(0, {_REPLICATION_SALTS - 1})) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join group-level attributes to ``df`` on high-cardinality, skewed join keys.

    Rows are salted by the ``spread_by`` column, and each lookup row is replicated only to the salts
    its key uses. ``df`` is scanned twice, so it should be a table or a cheap view of one.
    """
    if _will_be_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {_LOOKUP_SALTS}) AS _salt"
    )
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int, spread_by: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``max_rows`` rows and larger groups (None if absent).

    Groups in the first result are safe to collect in one task. ``df`` is scanned several times.
    """
    skewed_keys = aggregate(df, keys, _rows="count(*)").filter(f"_rows > {max_rows}")
    if skewed_keys.isEmpty():
        return df, None
    skewed_keys = materialize(skewed_keys)
    return tuple(
        lookup(df, skewed_keys, keys, spread_by, how)
        for how in ("left_anti", "left_semi")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle, so
    no task receives an entire skewed group. Above it, rows are numbered by a range sort.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        ranked = with_row_number(df, keys, order_by, output_col).drop("group_rows")
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(output_col, F.row_number().over(window))
    return ranked.filter(f"{output_col} <= {n}").withColumn(
        output_col, F.expr(f"int({output_col})")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col`` and the group size as ``group_rows``.

    A window would sort an entire group in one task. Range partitioning distributes the sort, so the
    window only processes one count per group and partition. Keys must not be null; with no keys,
    the whole table is one group.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    window = Window.partitionBy(*keys)
    offsets = aggregate(
        partitioned, [*keys, "_range"], _rows="count(*)", _last="max(_row)"
    ).select(
        *keys,
        "_range",
        (F.sum("_rows").over(window.orderBy("_range")) - F.col("_last")).alias(
            "_offset"
        ),
        F.sum("_rows").over(window).alias("group_rows"),
    )
    return partitioned.join(offsets, [*keys, "_range"]).selectExpr(
        *df.columns, f"_row + _offset AS {output_col}", "group_rows"
    )


def _partition_count_if_small(df: DataFrame) -> int | None:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    if size >= num_cores * _TARGET_BYTES_PER_CORE:
        return None
    return min(num_cores, math.ceil(size / _BYTES_PER_TASK))


def _will_be_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits the auto-broadcast threshold, so a join needs no shuffle or salting."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(df) <= setting_bytes(threshold)


def setting_bytes(size: str) -> int:
    """Parse a Spark config size string, such as ``10MB`` or ``-1``, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate, used only to pick between equivalent plans."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
