"""Binary quantization after a random rotation, with a correction factor for unbiased estimates.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical
Error Bound for Approximate Nearest Neighbor Search", SIGMOD 2024. A unit vector o is stored as the
nearest vertex c of a randomly rotated hypercube, and the factor f = c.o. For any unit vector q,

    c.q / f  =  o.q  +  sqrt(1 - (o.q)^2) * sqrt(1 - f^2) / f * X,

where X is one coordinate of a uniformly random unit vector with one fewer dimension.

Two codes also estimate the angle between their vectors, as each bit differs with probability
angle / pi. The bounds on that estimate assume independent bits; bits from a rotation have lower
variance (Ji et al., "Super-Bit Locality-Sensitive Hashing", NIPS 2012).
"""

from __future__ import annotations

import math

import numpy as np

# Tolerance for float32 rounding error.
_ROUNDING_TOLERANCE = 1e-4
# Shorter vectors are zero-padded so that codes alone can distinguish them from unrelated vectors.
_MIN_BITS = 256


class BinaryEncoder:
    """Encodes unit vectors of a fixed dimension. Deterministic across machines for a given seed."""

    def __init__(self, dimension: int, seed: int):
        self.n_bits = max(_MIN_BITS, 64 * math.ceil(dimension / 64))
        self._seed = seed
        gaussian = np.random.default_rng([seed, dimension]).normal(
            size=(self.n_bits, dimension)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotation = (q * np.sign(np.diag(r))).T

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._rotation).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code, packed into 64-bit words, and its correction factor."""
        rotated = self.rotate(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(self.n_bits)
        return np.packbits(rotated > 0, axis=1).view(np.int64), factors

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return rows whose dot products with rotated unit vectors are unbiased cosine estimates."""
        signs = 2 * np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) - 1
        return signs / (factors[:, None] * math.sqrt(self.n_bits))

    def least_estimates(
        self, factors: np.ndarray, cosine: float, risk: float
    ) -> np.ndarray:
        """Return a per-code lower bound on the estimate for pairs with similarity >= ``cosine``.

        The bound fails with probability at most ``risk``.
        """
        coord_bound = math.sqrt(-2 * math.log(risk) / (self.n_bits - 1))
        error_scale = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        return (
            cosine
            - math.sqrt(1 - cosine**2) * error_scale * coord_bound
            - _ROUNDING_TOLERANCE
        )

    def most_differing_bits(self, cosine: float, risk: float) -> int:
        """Return an upper bound on the Hamming distance for pairs with similarity >= ``cosine``.

        The bound fails with probability at most ``risk``.
        """
        tail_probs = np.cumsum(self._distance_chances(cosine)[::-1])
        return np.count_nonzero(tail_probs > risk) - 1

    def hash_tables(self, bucket_bits: int, cosine: float, risk: float) -> np.ndarray:
        """Sample enough LSH tables (rows of bit positions) for close pairs to collide in one.

        A pair is close if its similarity is at least ``cosine`` and its Hamming distance is within
        ``most_differing_bits``. The probability that it shares no bucket is at most ``risk``.
        """
        miss_probs = self._distance_chances(cosine)[
            : self.most_differing_bits(cosine, risk) + 1
        ]
        remaining_bits = self.n_bits - np.arange(bucket_bits)
        collision_probs = np.prod(
            1 - np.arange(len(miss_probs))[:, None] / remaining_bits, axis=1
        )
        rng = np.random.default_rng([self._seed, self.n_bits, bucket_bits])
        tables = []
        while miss_probs.sum() > risk:
            tables.append(rng.choice(self.n_bits, bucket_bits, replace=False))
            miss_probs = miss_probs * (1 - collision_probs)
        return np.array(tables)

    def _distance_chances(self, cosine: float) -> np.ndarray:
        """Return the binomial PMF of the Hamming distance for a pair with similarity ``cosine``."""
        p_flip = math.acos(cosine) / math.pi
        bits = np.arange(self.n_bits + 1)
        log_factorials = np.cumsum(np.log(np.maximum(bits, 1)))
        log_binomials = log_factorials[-1] - log_factorials - log_factorials[::-1]
        return np.exp(
            log_binomials + bits * math.log(p_flip) + bits[::-1] * math.log1p(-p_flip)
        )


def compute_buckets(codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return each code's bucket in each table by packing the sampled bits into an integer."""
    bits = np.unpackbits(codes.view(np.uint8), axis=1)
    buckets = np.zeros((len(codes), len(tables)), np.int64)
    for positions in tables.T:
        buckets = buckets << 1 | bits[:, positions]
    return buckets


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the codes in ``left`` and ``right``."""
    distances = np.zeros(
        (len(left), len(right)), np.min_scalar_type(64 * left.shape[1])
    )
    for left_words, right_words in zip(left.T, np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(
            (left_words[:, None] ^ right_words).view(np.uint64)
        )
    return distances
