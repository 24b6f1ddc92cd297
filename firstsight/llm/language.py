"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved, one bit per language in each cell, so a single lookup returns a
bitmask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for false positives, and the language with the highest hit rate is predicted.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstsight.functions.batches import group_indices_by_value
from firstsight.llm.text import slice_batches, strings
from firstsight.scale import MAX_BROADCAST_BYTES, aggregate, repartition_if_small
from firstsight.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_MAX_NGRAM_LENGTH = 4
_CELLS_PER_NGRAM = 10
# Odd multipliers: one for the rolling n-gram hash, and one for each Bloom filter probe.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_MULTIPLIERS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64
)
_WORD_SEPARATOR = ord(" ")
_CODE_POINTS_PER_WINDOW = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier backed by bit-sliced Bloom filters.

    Language ``n`` is stored in bit ``n % 8`` of row ``n // 8`` of ``cells`` (at most 32 MB).
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

        The score is the estimated fraction of the text's n-grams found in the predicted language.
        Ties go to the language that sorts first by code point. Null texts and texts without letters
        get ``und`` with score 0, as do all texts if the model has no languages. Duplicate rows are
        each scored, and empty input produces empty output. Existing ``lang_pred`` and ``score``
        columns are replaced, and all other columns are preserved.
        """
        docs = docs.drop("lang_pred", "score")

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = _NgramHasher()
            for batch in slice_batches(batches):
                labels, scores = self._decide(strings(batch["text"]), hasher)
                yield batch.append_column("lang_pred", labels).append_column(
                    "score", scores
                )

        schema = (
            StructType([*docs.schema]).add("lang_pred", "string").add("score", "double")
        )
        return repartition_if_small(docs).mapInArrow(predict, schema)

    def _decide(
        self, texts: list[str], hasher: _NgramHasher
    ) -> tuple[pa.Array, pa.Array]:
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts))
        for window in hasher.windows(texts):
            totals[window.texts] += window.count(window.valid)
            cell_indices = _cell_indices(window.hashes, self.cells.shape[1])
            for row, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce(cells.take(cell_indices)) * window.valid
                for bit in range(min(8, len(self.languages) - 8 * row)):
                    hits[window.texts, 8 * row + bit] += window.count(masks >> bit & 1)

        # Correct for absent n-grams, which still match at each filter's false positive rate.
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        labels = pa.array([*self.languages, UNDETERMINED])
        best_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return labels.take(best_indices), pa.array(
            np.where(has_letter, scores.max(axis=1), 0.0)
        )


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 2000,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to about ``texts_per_language`` texts per language.

    Texts are sampled by hash and processed in full. An n-gram is characteristic of a language if
    its relative frequency there is at least ``min_rate``, which bounds the filter size, and at
    least ``min_relative_rate`` times its highest relative frequency in any language, which excludes
    foreign quotations. Rows with a null in either column are skipped, duplicates count once, and
    other columns are ignored.
    """
    doc_counts = materialize(
        aggregate(docs.select("lang").dropna(), ["lang"], n_docs="count(*)")
    )
    if doc_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    labelled_docs = (
        docs.select("lang", "text").dropna().join(F.broadcast(doc_counts), "lang")
    )
    sampled_docs = labelled_docs.filter(
        f"pmod(xxhash64(text), n_docs) < {texts_per_language}"
    ).distinct()
    partial_counts = sampled_docs.mapInArrow(
        _count_ngrams, "lang string, ngram long, n long"
    )
    ngram_counts = materialize(aggregate(partial_counts, ["lang", "ngram"], n="sum(n)"))
    selected_ngrams = (
        ngram_counts.join(
            F.broadcast(aggregate(ngram_counts, ["lang"], total="sum(n)")), "lang"
        )
        .selectExpr("lang", "ngram", "n / total AS rate")
        .selectExpr("*", "max(rate) OVER (PARTITION BY ngram) AS top_rate")
        .filter(
            F.col("rate")
            >= F.greatest(F.lit(min_rate), min_relative_rate * F.col("top_rate"))
        )
    )
    return _build_filters(materialize(selected_ngrams.select("lang", "ngram")))


def _build_filters(selected_ngrams: DataFrame) -> LanguageModel:
    vocab_sizes = dict(selected_ngrams.groupBy("lang").count().collect())
    n_rows = max(1, math.ceil(len(vocab_sizes) / 8))
    target_cells = 2 * _CELLS_PER_NGRAM * max(vocab_sizes.values(), default=1)
    n_cells = 2 ** int(math.log2(min(target_cells, MAX_BROADCAST_BYTES // n_rows)))

    def build_slice(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_cells, bool)
        bits[_cell_indices(ngrams["ngram"].to_numpy().view(np.uint64), n_cells)] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    bit_slices = selected_ngrams.groupBy("lang").applyInArrow(
        build_slice, "lang string, bits binary"
    )
    cells = np.zeros((n_rows, n_cells), np.uint8)
    fp_rates = []
    for lang_index, (_, packed_bits) in enumerate(sorted(bit_slices.collect())):
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        cells[lang_index // 8] |= bits << lang_index % 8
        fp_rates.append(bits.mean() ** len(_PROBE_MULTIPLIERS))
    return LanguageModel(tuple(sorted(vocab_sizes)), cells, np.array(fp_rates))


class _NgramWindow(NamedTuple):
    """A window of code points, with the indices (``texts``) and offsets (``starts``) of its texts.

    ``hashes`` and ``valid`` are indexed by n-gram length and position. They hold each n-gram's hash
    and whether the n-gram lies within a single word.
    """

    texts: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    valid: np.ndarray

    def count(self, bits: np.ndarray) -> np.ndarray:
        """Count the n-grams in each text whose bit is set."""
        return np.add.reduceat(
            bits.sum(axis=0, dtype=np.uint8), self.starts, dtype=np.int64
        )


class _NgramHasher:
    """Hashes the character n-grams of each lowercased word, padded with a space on both sides."""

    def __init__(self):
        self._folded = np.empty(0, np.uint64)

    def windows(self, texts: list[str]) -> Iterator[_NgramWindow]:
        padded = [f" {text} " for text in texts]
        offsets = np.cumsum([0, *map(len, padded)])
        joined = "".join([*padded, " " * _MAX_NGRAM_LENGTH])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._cover(int(code_points.max()))
        for start in range(0, offsets[-1], _CODE_POINTS_PER_WINDOW):
            end = min(start + _CODE_POINTS_PER_WINDOW, offsets[-1])
            text_indices = np.arange(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            )
            starts = np.maximum(offsets[text_indices] - start, 0)
            normalized = self._folded.take(code_points[start : end + _MAX_NGRAM_LENGTH])
            yield _NgramWindow(
                text_indices, starts, *_hash_ngrams(normalized, end - start)
            )

    def _cover(self, max_code_point: int) -> None:
        """Extend the lookup table that lowercases letters and marks and maps the rest to spaces."""
        if max_code_point >= len(self._folded):
            new_entries = [
                (
                    ord(char.lower()[0])
                    if unicodedata.category(char)[0] in "LM"
                    else _WORD_SEPARATOR
                )
                for char in map(chr, range(len(self._folded), max_code_point + 1))
            ]
            self._folded = np.concatenate(
                [self._folded, np.array(new_entries, np.uint64)]
            )


def _hash_ngrams(
    code_points: np.ndarray, n_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    is_letter = code_points != _WORD_SEPARATOR
    hashes = np.empty((_MAX_NGRAM_LENGTH, n_positions), np.uint64)
    valid = np.empty((_MAX_NGRAM_LENGTH, n_positions), bool)
    hashes[0], valid[0] = code_points[:n_positions], is_letter[:n_positions]
    within_word = is_letter[:n_positions] | is_letter[1 : n_positions + 1]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes[offset] = (
            hashes[offset - 1] * _ROLLING_HASH_MULTIPLIER
            ^ code_points[offset : offset + n_positions]
        )
        valid[offset] = within_word
        within_word &= is_letter[offset : offset + n_positions]
    return hashes, valid


def _cell_indices(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """Return each hash's Bloom filter cell indices, with the probes along a new first axis."""
    products = np.multiply.outer(_PROBE_MULTIPLIERS, hashes)
    products >>= np.uint64(65 - n_cells.bit_length())
    return products.view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _NgramHasher()
    for batch in slice_batches(batches):
        for lang, indices in group_indices_by_value(batch["lang"]):
            for window in hasher.windows(strings(batch["text"].take(indices))):
                ngrams, counts = np.unique(
                    window.hashes[window.valid], return_counts=True
                )
                langs = pa.repeat(pa.scalar(lang), len(ngrams))
                yield pa.record_batch(
                    {"lang": langs, "ngram": ngrams.view(np.int64), "n": counts}
                )
