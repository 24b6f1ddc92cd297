"""Row validation and exact inner products shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from firstsight.functions.vectors import is_valid_vector

_PRODUCTS_PER_CHUNK = 1 << 18


def is_valid_vector_row() -> Column:
    """Check that a row has a ``vec_id`` and a nonzero ``embedding`` of finite values."""
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.col("vec_id").isNotNull() & is_valid_vector("embedding") & is_nonzero


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype).reshape(len(lists), -1)


def inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner products of the given row pairs.

    Terms are summed sequentially, so equal vectors give identical results in any tile.
    """
    products = np.empty(len(left_indices))
    chunk_size = max(1, _PRODUCTS_PER_CHUNK // left.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        terms = left[left_indices[chunk]] * right[right_indices[chunk]]
        products[chunk] = np.cumsum(terms, axis=1, out=terms)[:, -1]
    return products
