"""Chat formatting with round-trip validation: every output parses back to its source turns."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstsight.llm.chat_template import ChatTemplate, Turn
from firstsight.llm.text import slice_batches
from firstsight.scale import repartition_by_keys, split_skewed_groups, with_row_number

FORMATTED_SCHEMA = (
    "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>, "
    "escaped_turns long"
)
AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, escaped_turns long"
)
_CHARS_PER_BATCH = 2 << 20


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) as training texts with a loss mask.

    The result has the ``FORMATTED_SCHEMA`` columns plus ``whole``. ``loss_spans`` holds the code
    point range of each text from ``trained_roles``, excluding template markers. A conversation with
    more than ``turns_per_part`` turns has ``whole`` set to false and is rendered across tasks, in
    parts that are numbered from 0 and concatenate to the full text.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty input yields empty output.
    """
    sort_cols = [F.col("turn").asc_nulls_last(), "role", "text"]
    cleaned_turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )

    def render(key: tuple[int, int], rows: Iterable[dict]) -> tuple:
        source_turns = [Turn(row["role"], row["text"]) for row in rows]
        text, spans, n_escaped = template.render(source_turns, continued=key[1] > 0)
        loss_spans = [
            span
            for turn, span in zip(source_turns, spans)
            if turn.role in trained_roles
        ]
        return *key, text, loss_spans, n_escaped

    def render_parts(parts: DataFrame, whole: bool) -> DataFrame:
        keys = ["conv_id", "part"]
        ordered = repartition_by_keys(parts, keys).sortWithinPartitions(
            *keys, *sort_cols
        )
        return _reduce_sorted_groups(
            ordered, keys, render, FORMATTED_SCHEMA
        ).withColumn("whole", F.lit(whole))

    unskewed, skewed = split_skewed_groups(
        cleaned_turns, ["conv_id"], turns_per_part, spread_by="turn"
    )
    formatted = render_parts(unskewed.withColumn("part", F.lit(0)), whole=True)
    if skewed is None:
        return formatted
    numbered = with_row_number(skewed, ["conv_id"], sort_cols, "position")
    parts = numbered.withColumn("part", F.expr(f"(position - 1) DIV {turns_per_part}"))
    return formatted.unionByName(render_parts(parts, whole=False))


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted conversations and hash their turns and the text in their loss spans.

    The result has the ``AUDIT_SCHEMA`` columns. A turn is hashed as its role and its text, each
    followed by a newline. Only multi-part conversations are shuffled, because SHA-256 needs its
    input in order; their parts are streamed through the hash one at a time.
    """

    def audit(conv_id: int, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = n_escaped = 0
        for part in parts:
            text = part["text"]
            for turn, _ in template.parse(text, continued=part["part"] > 0):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            n_chars += len(text)
            n_escaped += part["escaped_turns"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
            n_escaped,
        )

    multipart = formatted.filter("NOT whole").repartition("conv_id")
    multipart = multipart.sortWithinPartitions("conv_id", "part")
    return _reduce_sorted_groups(
        formatted.filter("whole"), ["conv_id"], audit, AUDIT_SCHEMA
    ).unionByName(_reduce_sorted_groups(multipart, ["conv_id"], audit, AUDIT_SCHEMA))


def _reduce_sorted_groups(
    df: DataFrame, keys: list[str], reducer: Callable, schema: str
) -> DataFrame:
    """Reduce each group of consecutive rows with equal keys to one row via ``reducer(key, rows)``."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in slice_batches(batches) for record in batch.to_pylist()
        )
        results, buffered_chars = [], 0
        for key, rows in groupby(records, itemgetter(*keys)):
            results.append(reducer(key, rows))
            buffered_chars += sum(
                len(value) for value in results[-1] if isinstance(value, str)
            )
            if buffered_chars >= _CHARS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
                results, buffered_chars = [], 0
        if results:
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(reduce_partition, schema)
