"""Embeddings: stored as little-endian float32 bytes, compared by cosine similarity in float64."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType

# Lower bound on the norm when normalizing, so a zero vector has zero similarity to every vector.
MIN_NORM = 1e-10

# Infinities and NaNs have all exponent bits set: the top bit of byte 3 and the low seven of byte 4.
_NON_FINITE_IN_HEX = "^(?:.{8})*?.{4}[89A-F].[7F]F"


def is_valid_embedding(embedding: Column | str) -> Column:
    """Return whether the bytes encode a non-empty vector of finite float32 values. Never null."""
    num_bytes = F.length(embedding)
    is_valid = (
        (num_bytes > 0)
        & (num_bytes % 4 == 0)
        & ~F.hex(embedding).rlike(_NON_FINITE_IN_HEX)
    )
    return is_valid.eqNullSafe(True)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether an array is non-empty and has no null or non-finite values. Never null."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return ((F.size(vector) > 0) & all_finite).eqNullSafe(True)


def embedding_dimension(embedding: Column | str) -> Column:
    return (F.length(embedding) / 4).cast("int")


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(_dot(vector, vector))


def normalize_vector(vector: Column | str, norm: Column | str) -> Column:
    """Divide the vector by its ``norm``, which is passed in to avoid recomputing it."""
    return F.transform(vector, lambda value: value / F.greatest(norm, F.lit(MIN_NORM)))


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two arrays; null if their dimensions differ."""
    norms = [F.greatest(l2_norm(vector), F.lit(MIN_NORM)) for vector in (left, right)]
    return _dot(left, right) / norms[0] / norms[1]


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return one minus the cosine similarity, clamped to [0, 2]; null if the dimensions differ."""
    distance = 1 - cosine_similarity(left, right)
    return F.when(distance < 0, 0.0).when(distance > 2, 2.0).otherwise(distance)


@F.arrow_udf(BinaryType())
def encode_vector(vectors: pa.Array) -> pa.Array:
    """Encode a float array as little-endian float32 bytes."""
    return pa.array(
        [
            None if vector is None else np.asarray(vector, "<f4").tobytes()
            for vector in vectors.to_numpy(zero_copy_only=False)
        ],
        pa.binary(),
    )


@F.arrow_udf(ArrayType(FloatType()))
def decode_embedding(embeddings: pa.Array) -> pa.Array:
    """Decode embedding bytes to a float array; null if the byte length is not a multiple of 4."""
    return pa.array(
        [
            (
                None
                if encoded is None or len(encoded) % 4
                else np.frombuffer(encoded, "<f4")
            )
            for encoded in embeddings.to_numpy(zero_copy_only=False)
        ],
        pa.list_(pa.float32()),
    )


def to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more valid embeddings of equal dimension into a matrix of L2-normalized rows."""
    packed = b"".join(embeddings.to_numpy(zero_copy_only=False))
    matrix = (
        np.frombuffer(packed, "<f4").reshape(len(embeddings), -1).astype(np.float64)
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), MIN_NORM)


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
