"""Text segmentation by winnowing, so identical windows get the same seed wherever they occur.

A window's *seed* is its minimizer: the smallest hash of its fixed-length substrings (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). It depends only on the window's bytes. A *segment* is a run of
consecutive windows with the same seed, so each window of a text belongs to exactly one segment.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from kithstars.llm.arrays import expand_ranges, find_run_starts

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of windows hashed per batch, chosen to keep the working arrays in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, offset in that text, window count and seed.

    ``recurs`` flags segments in which the seed repeats. Only these can contain duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    seeds: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, seed_length: int
) -> Segments:
    """Split a batch of texts, given as concatenated bytes and offsets, into segments."""
    starts, seeds, seed_positions = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_BATCH + window - 1].astype(
            np.uint64
        )
        hashes = _rolling_reduce(chunk, seed_length, _mix_hashes)
        minimizers = _rolling_reduce(hashes, window - seed_length + 1, np.minimum)
        seed_positions.append(
            chunk_start + np.flatnonzero(hashes[: len(minimizers)] == minimizers)
        )
        run_starts = find_run_starts(minimizers)
        starts.append(chunk_start + run_starts)
        seeds.append(minimizers[run_starts])
    starts, seeds, seed_positions = map(np.concatenate, (starts, seeds, seed_positions))
    run_starts = find_run_starts(seeds)
    starts = np.append(starts[run_starts], len(data))
    seeds = seeds[run_starts]

    # Clip the runs so that no window crosses a text boundary.
    texts = np.flatnonzero(np.diff(offsets) >= window)
    begin = offsets[texts]
    end = offsets[texts + 1] - window + 1
    first_run = np.searchsorted(starts, begin, "right") - 1
    text_idx, run_idx = expand_ranges(
        first_run, np.searchsorted(starts, end) - first_run
    )
    low = np.maximum(starts[run_idx], begin[text_idx])
    high = np.minimum(starts[run_idx + 1], end[text_idx])

    # Split long runs, since periodic text can keep the same seed indefinitely.
    parent_idx, part_idx = expand_ranges(np.zeros_like(low), -((low - high) // window))
    text_idx = text_idx[parent_idx]
    low = low[parent_idx] + part_idx * window
    n_windows = np.minimum(high[parent_idx] - low, window)

    # If a window starts with its seed and the next window has the same seed, the seed must repeat.
    seed_repeats = np.searchsorted(seed_positions, low) < np.searchsorted(
        seed_positions, low + n_windows - 1
    )
    seeds = seeds[run_idx[parent_idx]].view(np.int64)
    return Segments(
        texts[text_idx], low - begin[text_idx], n_windows, seeds, seed_repeats
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= HASH_MULTIPLIER
    return mixed
