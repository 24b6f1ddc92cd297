"""Compute embeddings for the messages of unprocessed patterns."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.text import truncate, trim
from firstsight.learning.models import call_with_failure_isolation
from firstsight.operators.patterns import EMBEDDED, UNPROCESSED, filter_by_status
from firstsight.scale import aggregate, evaluate_once

# Takes a batch of texts and returns one vector per text.
Embedder = Callable[[list[str]], Sequence[Sequence[float]]]

# Input limit in code points, sized for common embedding models. Stored messages are shorter anyway.
MAX_INPUT_LENGTH = 8000

_EMBEDDING_BATCH_SIZE = 256
_WORD = re.compile(r"\w+")
_NON_WORD_WEIGHT = 0.25


def hashed_words(texts: list[str]) -> np.ndarray:
    """Embed texts in 64 dimensions. This default embedder needs no model download or training.

    Each unigram and bigram contributes its 64 hash bits as +1 or -1, giving a random projection of
    the bag of words. Tokens with digits or underscores are down-weighted because they are the IDs
    and timestamps that vary between messages of the same family.
    """
    tokens, offsets = [], []
    for text in texts:
        offsets.append(len(tokens))
        tokens += _WORD.findall(text.lower()) or [text]
    offsets = np.array(offsets, np.int64)
    is_alpha = np.fromiter(map(str.isalpha, tokens), bool)
    weights = np.where(is_alpha, 1, _NON_WORD_WEIGHT).astype(np.float32)

    # Pair each token with the previous one. The bigram at each text boundary gets zero weight.
    bigrams = list(map(" ".join, pairwise(["", *tokens])))
    bigram_weights = np.minimum(weights, np.roll(weights, 1))
    bigram_weights[offsets] = 0
    return _project(tokens, weights, offsets) + _project(
        bigrams, bigram_weights, offsets
    )


def embed_pending_patterns(
    patterns: DataFrame, embedder: Embedder = hashed_words
) -> DataFrame:
    """Return the unprocessed patterns with unit-norm message embeddings, marked as embedded.

    Rows whose message is blank or fails to embed are left unchanged for the next run.
    """

    def embed_batch(texts: list[str]) -> list[bytes | None]:
        return [_to_normalized_bytes(vector) for vector in embedder(texts)]

    def embed(messages: pa.Array) -> pa.Array:
        texts = messages.drop_null().to_pylist()
        vectors = []
        for start in range(0, len(texts), _EMBEDDING_BATCH_SIZE):
            vectors += call_with_failure_isolation(
                embed_batch, texts[start : start + _EMBEDDING_BATCH_SIZE]
            )
        nulls = pa.nulls(len(messages), pa.binary())
        return pc.replace_with_mask(
            nulls, messages.is_valid(), pa.array(vectors, pa.binary())
        )

    text = F.when(trim("message") != "", truncate("message", MAX_INPUT_LENGTH))
    pending = filter_by_status(patterns, UNPROCESSED)
    columns = {
        "status": F.expr(f"if(fresh IS NULL, status, '{EMBEDDED}')"),
        "embedding": F.coalesce("fresh", "embedding"),
    }
    embedded = evaluate_once(pending, "fresh", F.arrow_udf(embed, "binary")(text))
    return embedded.withColumns(columns).drop("fresh")


def count_embedding_results(results: DataFrame) -> DataFrame:
    """Count embedded and failed rows per stream in the output of ``embed_pending_patterns``."""
    return aggregate(
        results,
        ["stream_id"],
        embedded=f"count_if(status = '{EMBEDDED}')",
        failed=f"count_if(status = '{UNPROCESSED}')",
    )


def _project(
    features: list[str], weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the weighted hash bits, as +1 or -1, over each segment delimited by ``offsets``."""
    hashes = pd.util.hash_array(np.array(features, object), categorize=False).astype(
        "<u8"
    )
    # Use one row per bit so that each sum reads contiguous memory.
    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    bits = hash_bytes[:, None] >> np.arange(7, -1, -1, dtype=np.uint8)[:, None] & 1
    set_bit_sums = np.add.reduceat(bits.reshape(64, -1) * weights, offsets, axis=1)
    return np.ascontiguousarray(
        (2 * set_bit_sums - np.add.reduceat(weights, offsets)).T
    )


def _to_normalized_bytes(vector: Sequence[float]) -> bytes | None:
    values = np.asarray(vector, np.float64)
    norm = np.linalg.norm(values)
    is_valid = values.ndim == 1 and 0 < norm < np.inf
    return (values / norm).astype("<f4").tobytes() if is_valid else None
