"""Mix sources to target weights using a low-discrepancy schedule of fixed-size word blocks.

Each source is a stream of documents, reshuffled every epoch and split into blocks. Van der Corput
points, mapped through the cumulative weights, determine which source fills each slot of the mix,
and a source's n-th slot gets its n-th block. Any contiguous range of the mix approximates the
weights, and the full mix meets every target word count exactly. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstsight.llm.text import WORD_PATTERN
from firstsight.scale import aggregate, lookup, repartition_if_small, with_row_number
from firstsight.session import materialize

# Non-null join key for a source. Sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '-') AS source_key"


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` (the word count of ``text``).

    Null or blank text has size 0, and a null source is treated as its own source. Every row is a
    separate document, identified by ``row_id`` even if its ``doc_id`` is null or duplicated. Other
    columns are ignored, and empty input produces empty output, here and in all downstream steps.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(
        repartition_if_small(docs.select("doc_id", "source", "text")).select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "source",
            F.expr(_SOURCE_KEY),
            word_count.alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = sizes.select("source_key", "source").distinct()
    numbered = with_row_number(sources, [], ["source_key"], "position")
    weight_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, cycle)))[weight_index].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` times the total word count by ``weights`` (``source``, ``weight``).

    Each ``target`` is capped at ``max_epochs`` times ``source_size``, and the excess is
    redistributed until no source exceeds its cap. Sources without a positive weight get 0.
    """
    weights = weights.filter("weight > 0").selectExpr(
        _SOURCE_KEY, "double(weight) AS weight"
    )
    totals = aggregate(
        sizes, ["source_key", "source"], source_docs="count(*)", source_size="sum(size)"
    )
    sources = materialize(
        totals.join(
            aggregate(weights, ["source_key"], weight="sum(weight)"),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn("cap", F.expr(f"if(weight > 0, source_size * {max_epochs}, 0)"))
    )
    words_per_weight = _words_per_weight(sources, budget)
    return sources.withColumn(
        "target", F.least(F.col("cap"), F.col("weight") * words_per_weight)
    ).drop("cap")


def build_source_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Map each ``slot`` of the mix to a ``source_key`` and a ``block`` of that source.

    The first 2^n van der Corput points hit each of 2^n equal intervals (steps) exactly once. Each
    source is assigned one step per block it needs, so it gets exactly that many slots. Points in
    unassigned steps are skipped, which leaves gaps in the slot numbers.
    """
    quotas = targets.selectExpr(
        "source_key",
        f"ceil(round(target) / {block_words}) AS blocks",
        "pmod(xxhash64(source_key), 1024) AS range",
    ).filter("blocks > 0")
    n_sources, n_blocks = quotas.selectExpr(
        "count(*)", "coalesce(sum(blocks), 0)"
    ).first()
    n_bits = max(1, (n_blocks - 1).bit_length())
    # Match points to sources with a binned range join. A source overlaps few bins on average.
    bin_size = max(1, n_blocks // max(n_sources, math.isqrt(n_blocks), 1))

    source_bins = _with_exclusive_prefix_sum(
        quotas, [], ["source_key"], "blocks", "first"
    ).selectExpr(
        "source_key",
        "first",
        "blocks",
        f"explode(sequence(first DIV {bin_size}, (first + blocks - 1) DIV {bin_size})) AS cell",
    )
    points = targets.sparkSession.range(1 << n_bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10)) AS step",
    )
    slots = (
        points.withColumn("cell", F.expr(f"step DIV {bin_size}"))
        .join(materialize(source_bins), "cell")
        .filter("step >= first AND step < first + blocks")
        .selectExpr(
            "slot",
            "source_key",
            f"shiftright(slot, {n_bits // 2}) AS range",
            "1 AS one",
        )
    )
    ranked = _with_exclusive_prefix_sum(slots, ["source_key"], ["slot"], "one", "block")
    return ranked.select("slot", "source_key", "block")


def mix_sources(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the mix as document spans, to be read in (``slot``, ``slot_offset``) order.

    A span is ``n_words`` words starting at ``first_word`` of a document (``row_id``, ``doc_id``,
    ``source``) in one ``epoch``. Every slot holds ``block_words`` words, except that a source's
    last slot is truncated at its target. The mix depends on ``seed``, but not on input row order.
    """
    active_targets = targets.filter("round(target) > 0").selectExpr(
        "source_key", "source_size", "source_docs", "bigint(round(target)) AS words"
    )
    shuffled = (
        lookup(sizes.filter("size > 0"), active_targets, ["source_key"], "row_id")
        .selectExpr("*", "explode(sequence(0, (words - 1) DIV source_size)) AS epoch")
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({seed}, epoch, doc_id, size), 11) AS draw",
        )
        .selectExpr("*", "floor(draw / pow(2, 53) * sqrt(source_docs)) AS range")
    )
    sort_keys = ["draw", "doc_id", "size", "row_id"]
    blocks_expr = f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    spans = (
        _with_exclusive_prefix_sum(
            shuffled, ["source_key", "epoch"], sort_keys, "size", "before"
        )
        .withColumn("start", F.expr("epoch * source_size + before"))
        .filter("start < words")
        .withColumn("stop", F.expr("least(start + size, words)"))
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .withColumn("entry", F.expr(f"greatest(start, block * {block_words})"))
    )
    return spans.join(
        build_source_schedule(targets, block_words), ["source_key", "block"]
    ).selectExpr(
        "slot",
        f"entry - block * {block_words} AS slot_offset",
        "row_id",
        "doc_id",
        "source",
        "epoch",
        "entry - start AS first_word",
        f"least(stop, (block + 1) * {block_words}) - entry AS n_words",
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the words ``taken`` per document, including repeats, with source size and target."""
    source_stats = targets.select("source_key", "source_size", "target")
    sampled_counts = aggregate(spans, ["row_id"], taken="sum(n_words)")
    return (
        lookup(sizes, source_stats, ["source_key"], "row_id")
        .join(sampled_counts, "row_id", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight by water-filling until no more sources reach their cap."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        n_capped, total_words, capped_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _with_exclusive_prefix_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the per-group exclusive prefix sum of ``value_col``, ordered by ``range``, ``sort_keys``.

    One window runs within each range and another over the range totals, so no window has to process
    all rows of a group.
    """
    range_totals = aggregate(df, [*group_keys, "range"], total=f"sum({value_col})")
    totals_window = Window.partitionBy(*group_keys).orderBy("range")
    offsets = range_totals.withColumn(
        "total", F.sum("total").over(totals_window) - F.col("total")
    )
    local_window = Window.partitionBy(*group_keys, "range").orderBy(*sort_keys)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sum = F.col("total") + F.sum(value_col).over(local_window) - F.col(value_col)
    return (
        df.join(offsets, [*group_keys, "range"])
        .withColumn(output_col, prefix_sum)
        .drop("total")
    )
