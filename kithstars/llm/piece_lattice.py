"""Segment words into vocabulary pieces using suffix-array matching.

The words in a batch are concatenated and indexed. Every piece is looked up by binary search, which
returns all its occurrences as one range of the suffix array. Each occurrence is a lattice edge from
its start to its end. The edges are sorted by position and relaxed, vectorized across all words.
"""

from typing import NamedTuple

import numpy as np

from kithstars.llm.arrays import expand_ranges, lengths_to_offsets, find_run_starts
from kithstars.llm.merge_order import MergeOrder
from kithstars.llm.suffix_arrays import suffix_array
from kithstars.llm.word_cache import ID_TYPE, Encoded

# Two bytes that never occur in UTF-8. One separates words, and the other sorts after all others.
SEPARATOR = b"\xfe"
MAX_BYTE_SENTINEL = b"\xff"

NO_PIECE = -1


class _Edges(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


class PieceLattice:
    """Segments words according to a unigram or byte-pair encoding (BPE) model.

    Args:
        pieces: the id and score of each regular piece, keyed by its UTF-8 bytes.
        byte_ids: the ids of the 256 byte-fallback pieces for out-of-vocabulary characters.
        by_merges: whether the scores rank BPE merges rather than being log-probabilities.
    """

    def __init__(
        self,
        pieces: dict[bytes, tuple[int, float]],
        byte_ids: list[int],
        by_merges: bool,
    ):
        n_ids = 1 + max(*byte_ids, *(piece_id for piece_id, _ in pieces.values()))
        self._merges = MergeOrder(pieces, n_ids) if by_merges else None
        usable_pieces = sorted(
            p for p in pieces if not by_merges or self._merges.can_form(pieces[p][0])
        )
        self._byte_ids = np.array(byte_ids)
        self._ids = np.array([pieces[piece][0] for piece in usable_pieces])
        self._lengths = np.array([len(piece) for piece in usable_pieces])
        self._is_character = np.array(
            [len(piece.decode()) == 1 for piece in usable_pieces]
        )
        self._bounds = np.array(
            [*usable_pieces, *(piece + MAX_BYTE_SENTINEL for piece in usable_pieces)]
        )
        self._scores = np.zeros(n_ids)
        self._scores[self._ids] = [pieces[piece][1] for piece in usable_pieces]

    def encode(self, words: list[str]) -> Encoded:
        """Encode words as a flat array of piece ids and per-word offsets into it."""
        text = np.frombuffer(
            b"".join(word.encode() + SEPARATOR for word in words), np.uint8
        )
        word_ends = np.flatnonzero(text == ord(SEPARATOR))
        word_starts = np.append(0, word_ends[:-1] + 1)
        _, offsets_in_word = expand_ranges(
            np.zeros_like(word_ends), word_ends - word_starts + 1
        )
        last_id, last_start = self._relax(self._edges(text), offsets_in_word)

        is_piece_end = np.zeros(len(text), bool)
        positions = word_ends
        while len(positions := positions[last_id[positions] != NO_PIECE]):
            is_piece_end[positions] = True
            positions = last_start[positions]
        offsets = lengths_to_offsets(is_piece_end)[np.append(word_starts, len(text))]
        return last_id[is_piece_end].astype(ID_TYPE), offsets

    def _edges(self, text: np.ndarray) -> _Edges:
        suffixes = suffix_array(text, depth=self._lengths.max())
        range_starts, range_ends = np.split(self._search(text, suffixes), 2)
        piece_indices, suffix_indices = expand_ranges(
            range_starts, range_ends - range_starts
        )
        starts = suffixes[suffix_indices]
        lengths = self._lengths[piece_indices]

        needs_fallback = text != ord(SEPARATOR)
        is_single_char = self._is_character[piece_indices]
        needs_fallback[
            expand_ranges(starts[is_single_char], lengths[is_single_char])[1]
        ] = False
        fallback_positions = np.flatnonzero(needs_fallback)
        return _Edges(
            np.concatenate([starts, fallback_positions]),
            np.concatenate([starts + lengths, fallback_positions + 1]),
            np.concatenate(
                [self._ids[piece_indices], self._byte_ids[text[fallback_positions]]]
            ),
        )

    def _search(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Count the suffixes that sort before each piece's lower and upper bounds."""
        padded = np.append(text, np.zeros(self._bounds.itemsize, np.uint8))
        prefixes = np.ndarray(len(text), self._bounds.dtype, padded, strides=(1,))
        ranks = np.zeros(len(self._bounds), np.int64)
        for bit in reversed(range(len(text).bit_length())):
            candidates = np.minimum(ranks + (1 << bit), len(text))
            ranks = np.where(
                prefixes[suffixes[candidates - 1]] < self._bounds, candidates, ranks
            )
        return ranks

    def _relax(
        self, edges: _Edges, offsets_in_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return backpointers: the id and start of the selected piece ending at each position.

        A unigram model selects the edge with the best total score (Viterbi). A BPE model selects
        the only edge that may follow the piece ending at its start.
        """
        end_offsets = offsets_in_word[edges.ends].astype(
            np.min_scalar_type(offsets_in_word.max())
        )
        sort_order = np.argsort(end_offsets, kind="stable")
        bounds = np.append(find_run_starts(end_offsets[sort_order]), len(end_offsets))
        edges = _Edges(*(column[sort_order] for column in edges))

        last_id, last_start = np.full((2, len(offsets_in_word)), NO_PIECE)
        best_scores = np.where(offsets_in_word == 0, 0.0, -np.inf)
        for low, high in zip(bounds, bounds[1:]):
            starts = edges.starts[low:high]
            ends = edges.ends[low:high]
            ids = edges.ids[low:high]
            if self._merges:
                selected = self._merges.may_follow(last_id[starts], ids)
            else:
                path_scores = best_scores[starts] + self._scores[ids]
                np.maximum.at(best_scores, ends, path_scores)
                selected = path_scores == best_scores[ends]
            last_id[ends[selected]], last_start[ends[selected]] = (
                ids[selected],
                starts[selected],
            )
        return last_id, last_start
