"""Checks for whether two pieces can be adjacent in byte-pair encoding (BPE) output.

BPE starts from characters and repeatedly merges the adjacent pair that forms the highest-scoring
piece, taking the leftmost on ties. Its output is the only segmentation in which every adjacent
pair, encoded in isolation, yields the same two pieces. This reduces merging to a pairwise check.
"""

import numpy as np

# Size of the hash table that caches pairwise results. This is a prime number.
CACHE_SLOTS = 4_194_301

NO_MERGE_SCORE = -np.inf


class MergeOrder:
    """The merge sequence of each piece, built from a mapping of UTF-8 bytes to ``(id, score)``.

    The id -1, and any id that is not a regular piece, never merges.
    """

    def __init__(self, pieces: dict[bytes, tuple[int, float]], n_ids: int):
        vocab = {piece.decode(): entry for piece, entry in pieces.items()}
        self._n_rows = n_ids + 1
        shape = (self._n_rows, max(map(len, vocab)))
        # Per piece and step: the next merge's score, and the first and last symbols before it.
        self._next_score = np.full(shape, NO_MERGE_SCORE, np.float32)
        self._first_symbol, self._last_symbol = np.full((2, *shape), n_ids, np.int32)
        self._formed = np.zeros(n_ids, bool)
        for piece in vocab:
            self._record(piece, vocab)

        merges = sorted(
            (vocab[piece[:split]][0] * self._n_rows + vocab[piece[split:]][0], score)
            for piece, (_, score) in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        self._join_keys = np.array([key for key, _ in merges] + [self._n_rows**2])
        self._join_scores = np.array(
            [score for _, score in merges] + [NO_MERGE_SCORE], np.float32
        )
        self._memo = None

    def can_form(self, piece_id: int) -> bool:
        """Return whether merging a piece's characters produces that piece."""
        return bool(self._formed[piece_id])

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the id pairs for which no merge crosses the boundary between them."""
        if self._memo is None:
            self._memo = np.full(CACHE_SLOTS, -1)
        keys = (left + 1) * self._n_rows + right
        entries = self._memo[keys % CACHE_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._replay(
                new_keys // self._n_rows - 1, new_keys % self._n_rows
            )
            self._memo[new_keys % CACHE_SLOTS] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _record(self, piece: str, vocab: dict[str, tuple[int, float]]) -> None:
        piece_id, symbols = vocab[piece][0], list(piece)
        if not all(symbol in vocab for symbol in symbols):
            return
        for step in range(len(piece)):
            self._first_symbol[piece_id, step] = vocab[symbols[0]][0]
            self._last_symbol[piece_id, step] = vocab[symbols[-1]][0]
            scores = [
                vocab.get(a + b, (None, NO_MERGE_SCORE))[1]
                for a, b in zip(symbols, symbols[1:])
            ]
            if max(scores, default=NO_MERGE_SCORE) == NO_MERGE_SCORE:
                break
            best_idx = scores.index(max(scores))
            self._next_score[piece_id, step] = scores[best_idx]
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        self._formed[piece_id] = len(symbols) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority and flag pairs with no cross-boundary merge."""
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(pairs):
            left_idx = (left[pairs], left_step)
            right_idx = (right[pairs], right_step)
            keys = self._last_symbol[left_idx] * np.int64(self._n_rows)
            keys += self._first_symbol[right_idx]
            merge_idx = np.searchsorted(self._join_keys, keys)
            boundary_score = np.where(
                self._join_keys[merge_idx] == keys,
                self._join_scores[merge_idx],
                NO_MERGE_SCORE,
            )
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > NO_MERGE_SCORE
            )
            pairs = pairs[is_active]
            left_first = (left_score >= right_score)[is_active]
            left_step = left_step[is_active] + left_first
            right_step = right_step[is_active] + ~left_first
        return is_compatible
