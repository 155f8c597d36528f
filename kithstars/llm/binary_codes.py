"""One-bit quantization of rotated unit vectors for unbiased inner product estimation.

Based on Gao and Long, "RaBitQ", SIGMOD 2024. Each vector is randomly rotated and quantized to the
signs of its coordinates. Its *correction factor* is the inner product of the rotated vector with
its own code. Dividing by this factor makes the estimate unbiased; the factor also determines the
width of the confidence bound.
"""

from functools import lru_cache

import numpy as np

# Low-dimensional vectors are rotated into this many dimensions to tighten the error bounds.
MIN_CODE_BITS = 128


@lru_cache(maxsize=4)
def rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random matrix with one orthonormal row per dimension and one column per bit."""
    n_bits = max(MIN_CODE_BITS, -(-dimension // 8) * 8)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def encode(unit_vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and the correction factor of each unit vector."""
    rotated = unit_vectors @ rotation(unit_vectors.shape[1], seed)
    return (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / rotated.shape[1] ** 0.5,
    )


def estimate_inner_products(
    codes: np.ndarray, factors: np.ndarray, queries: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate inner products between encoded vectors (rows) and unit query vectors (columns).

    Returns the estimates and a column vector that bounds the standard error of each row.
    """
    rotated = (queries @ rotation(queries.shape[1], seed)).astype(np.float32)
    n_bits = rotated.shape[1]
    scale = (1 / (factors * n_bits**0.5)).astype(np.float32)[:, None]
    corrected = np.where(np.unpackbits(codes, axis=1), scale, -scale)
    error_bounds = np.sqrt(np.maximum(1 / factors**2 - 1, 0) / (n_bits - 1))
    return corrected @ rotated.T, error_bounds[:, None]
