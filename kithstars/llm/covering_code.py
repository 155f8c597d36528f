"""Map each half of a 64-bit fingerprint to anchors, the codewords of a Golay covering code.

The binary Golay code is perfect: every 23-bit word lies within 3 bits of exactly one of its 4,096
codewords. Each half consists of one such block and 9 uncoded bits, which together determine its
*home* (nearest) anchor out of 2.1 million. If two halves are within Hamming distance ``d``, each
lies within the covering radius plus ``d`` of the other's home anchor, so that anchor can serve as
a join key (Afrati et al., "Fuzzy Joins Using MapReduce", ICDE 2012).
"""

from functools import cache

import numpy as np

from kithstars.llm.arrays import expand_ranges, lengths_to_offsets

HALF_BITS = 32
BLOCK_BITS = 23
CHECK_BITS = 11
MESSAGE_BITS = BLOCK_BITS - CHECK_BITS
BLOCK_RADIUS = 3
PLAIN_BITS = HALF_BITS - BLOCK_BITS
ANCHORS_PER_HALF = 1 << MESSAGE_BITS + PLAIN_BITS
N_ANCHORS = 2 * ANCHORS_PER_HALF

# The Golay code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


class CoveringCode:
    """Finds the anchors near fingerprint halves using the error patterns of each Golay syndrome.

    A half is passed as the lowest ``HALF_BITS`` bits of an integer. Higher bits are ignored.
    """

    def __init__(self, max_distance: int):
        self._max_distance = max_distance
        self._check_bits = np.arange(1 << MESSAGE_BITS) << CHECK_BITS
        for bit in reversed(range(CHECK_BITS, BLOCK_BITS)):
            self._check_bits ^= (self._check_bits >> bit & 1) * (
                GENERATOR_POLYNOMIAL << bit - CHECK_BITS
            )

        weights = np.bitwise_count(np.arange(1 << BLOCK_BITS, dtype=np.int32))
        patterns = np.flatnonzero(weights <= BLOCK_RADIUS + max_distance)
        excess = np.maximum(weights[patterns].astype(np.int64) - BLOCK_RADIUS, 0)
        syndromes = self._syndromes(patterns)
        order = np.lexsort([excess, syndromes])
        self._patterns = patterns[order]
        self._excess = excess[order]
        counts = np.zeros((1 << CHECK_BITS, max_distance + 1), dtype=np.int64)
        np.add.at(counts, (syndromes, excess), 1)
        self._n_within = counts.cumsum(axis=1)
        self._first = lengths_to_offsets(self._n_within[:, -1])

        flips = np.array(sorted(range(1 << PLAIN_BITS), key=int.bit_count))
        self._flips = flips << BLOCK_BITS
        self._n_flips = np.bincount(
            np.bitwise_count(flips), minlength=max_distance + 1
        ).cumsum()

    def homes(self, halves: np.ndarray) -> np.ndarray:
        """Return the nearest anchor for each half."""
        return self._anchors(halves, 0)[1]

    def nearby(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each half's index with every anchor that could be a neighbour's home anchor.

        An anchor qualifies if the block's Hamming distance in excess of the covering radius, plus
        the number of differing uncoded bits, is at most ``max_distance``.
        """
        return self._anchors(halves, self._max_distance)

    def _anchors(
        self, halves: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        syndromes = self._syndromes(halves & (1 << BLOCK_BITS) - 1)
        half_idx, pattern_idx = expand_ranges(
            self._first[syndromes], self._n_within[syndromes, max_distance]
        )
        remaining_distance = max_distance - self._excess[pattern_idx]
        row_idx, flip_idx = expand_ranges(
            np.zeros_like(half_idx), self._n_flips[remaining_distance]
        )
        codewords = (
            halves[half_idx[row_idx]]
            ^ self._patterns[pattern_idx[row_idx]]
            ^ self._flips[flip_idx]
        )
        return half_idx[row_idx], (codewords >> CHECK_BITS) % ANCHORS_PER_HALF

    def _syndromes(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks & (1 << CHECK_BITS) - 1) ^ self._check_bits[blocks >> CHECK_BITS]


@cache
def covering_code(max_distance: int) -> CoveringCode:
    """Return the covering code for ``max_distance``, cached per process."""
    return CoveringCode(max_distance)
