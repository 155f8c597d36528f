"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix-array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (SODA 2018). Matching statistics are streamed from
it following Boucher et al. (DCC 2021): within a run, a match is extended without comparing text,
and its length is recomputed against a sampled neighbour only at run boundaries. Repetitive text
has few runs.
"""

import numpy as np

from kithstars.llm.arrays import lengths_to_offsets, find_run_starts
from kithstars.llm.suffix_arrays import suffix_array

# Sentinel appended to every passage. Byte values are incremented by one to reserve it.
TERMINATOR = 0


class RunLengthIndex:
    """An r-index over one or more passages, built from their concatenated bytes and offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._text = np.insert(data.astype(np.int16) + 1, offsets[1:], TERMINATOR)
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]

        self._first_rows = find_run_starts(bwt)
        self._last_rows = np.append(self._first_rows[1:], len(bwt)) - 1
        self._symbols = bwt[self._first_rows]
        self._first_samples = suffixes[self._first_rows]
        self._last_samples = suffixes[self._last_rows]
        # Suffixes that begin with a terminator sort first.
        self._passage_ends = suffixes[: len(offsets) - 1].copy()

    @property
    def n_runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._symbols)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All passages are traversed backwards in lockstep using the last-to-first (LF) mapping. Each
        tracks the longest common prefix (LCP) of its current suffix with the rows above and below.
        The match length is the larger of the two.
        """
        runs_by_symbol = np.argsort(self._symbols, kind="stable")
        run_lengths = self._last_rows - self._first_rows + 1
        lf_offsets = -self._first_rows
        lf_offsets[runs_by_symbol] += lengths_to_offsets(run_lengths[runs_by_symbol])[
            :-1
        ]
        run_lcp_above, run_lcp_below = self._matches_across_runs(runs_by_symbol)

        match_lengths = np.zeros(len(self._text), np.int32)
        rows = np.arange(len(self._passage_ends))
        positions = self._passage_ends
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        while len(rows):
            runs = np.searchsorted(self._last_rows, rows)
            is_active = self._symbols[runs] != TERMINATOR
            if not is_active.all():
                rows = rows[is_active]
                runs = runs[is_active]
                positions = positions[is_active]
                lcp_above = lcp_above[is_active]
                lcp_below = lcp_below[is_active]
            lcp_above = np.where(
                rows == self._first_rows[runs], run_lcp_above[runs], lcp_above + 1
            )
            lcp_below = np.where(
                rows == self._last_rows[runs], run_lcp_below[runs], lcp_below + 1
            )
            rows = rows + lf_offsets[runs]
            positions = positions - 1
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
        return match_lengths[self._text != TERMINATOR]

    def _matches_across_runs(
        self, runs_by_symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run boundary's LCP with the nearest same-symbol run, counting that symbol."""
        prev_runs = runs_by_symbol[:-1]
        next_runs = runs_by_symbol[1:]
        symbols = self._symbols[next_runs]
        is_same_symbol = (self._symbols[prev_runs] == symbols) & (symbols != TERMINATOR)
        prev_runs = prev_runs[is_same_symbol]
        next_runs = next_runs[is_same_symbol]
        lcp = 1 + self._common_lengths(
            self._last_samples[prev_runs], self._first_samples[next_runs]
        )
        lcp_above, lcp_below = np.zeros((2, self.n_runs), np.int32)
        lcp_above[next_runs], lcp_below[prev_runs] = lcp, lcp
        return lcp_above, lcp_below

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of text positions, stopping at passage boundaries."""
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.arange(len(left))
        stride = 1
        while len(active_pairs):
            offsets = np.arange(stride)[:, None] + lengths[active_pairs]
            symbols = self._text.take(left[active_pairs] + offsets, mode="clip")
            is_match = symbols == self._text.take(
                right[active_pairs] + offsets, mode="clip"
            )
            is_match = np.logical_and.accumulate(is_match & (symbols != TERMINATOR))
            lengths[active_pairs] += is_match.sum(axis=0, dtype=np.int32)
            active_pairs = active_pairs[is_match[-1]]
            stride = min(2 * stride, 1 + len(left) // (8 * len(active_pairs) + 1))
        return lengths
