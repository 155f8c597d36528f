"""A word-level token id cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from kithstars.llm.arrays import (
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    to_python_values,
)

# The dtype used to serialize token ids to bytes.
ID_TYPE = np.dtype("<u4")

# The cache is a fixed-size, direct-mapped table with one word per slot. A slot fills one CPU cache
# line, so words that exceed these limits are not cached and are re-encoded in every batch.
KEY_BYTES = 24
MAX_IDS = 9
SLOT_DTYPE = np.dtype(
    [("key", "<u8", KEY_BYTES // 8), ("n_ids", ID_TYPE), ("ids", ID_TYPE, MAX_IDS)]
)

# Odd constants with well-mixed bits, one for each 64-bit part of a key.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

# Keys are padded with a byte that never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

# The concatenated token ids of a list of words, and each word's offset into them.
Encoded = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Caches the results of a batch word encoder in a hash table of ``2 ** slot_bits`` slots."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Encoded],
        words_at_once: int,
        slot_bits: int = 19,
    ):
        self._slot_bits = slot_bits
        self._encode_words = encode_words
        self._words_at_once = words_at_once

    @cached_property
    def _table(self) -> np.ndarray:
        return np.zeros(1 << self._slot_bits, SLOT_DTYPE)

    def encode(self, words: pa.Array) -> Encoded:
        """Encode ``words``, calling the wrapped encoder only for distinct cache misses."""
        dict_encoded = words.dictionary_encode()
        keys, fits_key = _keys(dict_encoded.dictionary)
        slots = ((keys ^ keys >> 29) @ HASH_MULTIPLIERS >> 64 - self._slot_bits).astype(
            np.int64
        )
        entries = self._table.take(slots)
        is_hit = fits_key & (entries["key"] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        n_ids = entries["n_ids"] * is_hit
        id_chunks = [entries["ids"][np.arange(MAX_IDS) < n_ids[:, None]]]
        uncached_words = to_python_values(dict_encoded.dictionary.take(misses))
        for start in range(0, len(misses), self._words_at_once):
            chunk = slice(start, start + self._words_at_once)
            ids, offsets = self._encode_words(uncached_words[chunk])
            id_chunks.append(ids)
            n_ids[misses[chunk]] = np.diff(offsets)

        order = np.concatenate([hits, misses])
        ids = np.concatenate(id_chunks)
        offsets = lengths_to_offsets(n_ids[order])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        to_cache = np.flatnonzero(~is_hit & fits_key & (n_ids <= MAX_IDS))
        self._remember(
            slots[to_cache],
            keys[to_cache],
            n_ids[to_cache],
            _rows(ids, offsets[inverse_order[to_cache]], MAX_IDS),
        )
        ids_per_word = to_list_array(ids, offsets).take(
            inverse_order[dict_encoded.indices]
        )
        return ids_per_word.flatten().to_numpy(), ids_per_word.offsets.to_numpy()

    def _remember(self, slots: np.ndarray, *columns: np.ndarray) -> None:
        entries = np.empty(len(slots), SLOT_DTYPE)
        for name, column in zip(SLOT_DTYPE.names, columns):
            entries[name] = column
        self._table.put(slots, entries)


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fixed-width cache key per word, and a mask of words that fit without truncation."""
    data, offsets = to_byte_buffers(words)
    lengths = np.diff(offsets)
    keys = _rows(data, offsets[:-1], KEY_BYTES)
    keys[np.arange(KEY_BYTES) >= lengths[:, None]] = PADDING_BYTE
    return keys.view("<u8"), lengths <= KEY_BYTES


def _rows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, width)), width)[
        starts
    ]
