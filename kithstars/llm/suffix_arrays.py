"""Suffix array construction for the text of a single batch."""

import math

import numpy as np


def suffix_array(symbols: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are
    still tied, by the rank of the suffix after their common prefix. Symbols must be small
    non-negative integers.
    """
    n = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[shift : shift + n]

    order = np.argsort(keys)
    positions = np.arange(n)
    suffixes = order
    keys = keys[order]
    ranks = np.zeros(n + 1, np.int32)
    while len(positions) and prefix_length < depth:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1]) + 1
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        order[positions] = suffixes
        prefix_length *= 2
    return order
