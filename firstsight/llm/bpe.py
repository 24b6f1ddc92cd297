"""Encode documents to BPE token IDs and decode them, in a single pass without a shuffle."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstsight.llm.bpe_vocabulary import Vocabulary
from firstsight.llm.text import slice_batches, strings, to_utf8_bytes
from firstsight.scale import MAX_BROADCAST_BYTES, repartition_if_small

# Limits for each worker's token ID caches: one for words and one for whitespace-delimited runs.
_CACHE_ENTRIES, _CACHED_LENGTH = 400_000, 48
_DECODE_BATCH_SIZE = 512


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Tokenize each ``text`` into ``ids``. If ``decode`` is set, also add the ``decoded`` text.

    The IDs match the tokenizers library's output for the same file, with no special tokens added,
    no truncation and no padding; a special token that appears in a text gets its own ID. Results can
    differ only for characters newer than either implementation's Unicode tables.

    Null or empty text yields no IDs. Duplicate rows are each encoded, and empty input yields empty
    output. Other columns are preserved unless they share a name with an added column.
    """
    new_fields = StructType.fromDDL(
        "ids array<int>, decoded string" if decode else "ids array<int>"
    )
    docs = docs.drop(*new_fields.names)
    load_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec()
        for batch in slice_batches(batches):
            batch = batch.append_column("ids", codec.encode(batch["text"]))
            yield (
                batch.append_column("decoded", codec.decode(batch["ids"]))
                if decode
                else batch
            )

    return repartition_if_small(docs).mapInArrow(
        encode_batches, StructType([*docs.schema, *new_fields])
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids``, including special tokens, into a new or replaced ``decoded`` column.

    Null and out-of-vocabulary IDs are skipped, and a null list decodes to an empty string.
    """
    encoded = encoded.drop("decoded")
    load_codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec()
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_DECODE_BATCH_SIZE):
                yield chunk.append_column("decoded", codec.decode(chunk["ids"]))

    return encoded.mapInArrow(
        decode_batches, StructType([*encoded.schema]).add("decoded", "string")
    )


class Codec:
    """Encodes and decodes Arrow columns. Most words repeat, so caching avoids most BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._cuts_at_white_space = vocabulary.drops_white_space
        self._words = _Cache(
            lambda word: array("i", vocabulary.encode_word(word)).tobytes()
        )
        self._runs = _Cache(self._encode_run)
        self._strings = pa.array(vocabulary.strings, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._cuts_at_white_space:
            return _unpack_token_ids(list(map(self._encode_run, to_utf8_bytes(texts))))
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        runs = split.flatten().dictionary_encode()
        ids = _unpack_token_ids(
            list(map(self._runs.__getitem__, to_utf8_bytes(runs.dictionary)))
        ).take(runs.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of IDs by joining its token strings."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()]
        )
        if tokens.null_count:
            offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        return pa.array(
            strings(pc.binary_join(token_lists, self._vocabulary.separator)),
            pa.string(),
        )

    def _encode_run(self, text: bytes) -> bytes:
        """Return the token IDs of ``text`` as packed 32-bit integers."""
        vocabulary, packed = self._vocabulary, []
        for segment in vocabulary.split_at_added(text.decode(errors="replace")):
            if segment in vocabulary.added_ids:
                packed.append(array("i", [vocabulary.added_ids[segment]]).tobytes())
            else:
                packed.extend(map(self._words.__getitem__, vocabulary.words(segment)))
        return b"".join(packed)


class _Cache(dict):
    """Memoizes a function's results for short keys.

    When full, it evicts the newest quarter of its entries, since frequent words tend to appear first.
    """

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str | bytes) -> bytes:
        value = self._compute(key)
        if len(key) <= _CACHED_LENGTH:
            if len(self) >= _CACHE_ENTRIES:
                for _ in range(_CACHE_ENTRIES // 4):
                    self.popitem()
            self[key] = value
        return value


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    """Validate and broadcast the tokenizer file, and return a codec loader.

    Each worker builds one codec and reuses its caches across tasks.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    spec = path.read_text(encoding="utf-8")
    Vocabulary(spec)
    broadcast = spark.sparkContext.broadcast({"spec": spec})

    def load_codec() -> Codec:
        state = broadcast.value
        if "codec" not in state:
            state["codec"] = Codec(Vocabulary(state["spec"]))
        return state["codec"]

    return load_codec
