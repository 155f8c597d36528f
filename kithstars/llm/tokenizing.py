"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kithstars.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    to_python_values,
    to_string_array,
)
from kithstars.llm.batches import Columns, with_computed_columns
from kithstars.llm.documents import to_valid_utf8
from kithstars.llm.word_cache import ID_TYPE, Encoded, WordCache

# Per-text overhead dominates the library's cost, so words are joined and encoded in chunks. A rare
# separator token marks the word boundaries in the output.
WORDS_PER_CHUNK = 64
WORD_SEPARATOR = "\x01"

# Cache misses are expensive enough to justify a 128 MB cache per worker.
CACHE_SLOT_BITS = 21

# Punctuation that ends a word when it follows a letter.
PUNCTUATION = ".,;:!?#$%&*"

_IS_STOP, _IS_BLANK, _IS_SMALL, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        PUNCTUATION,
        string.whitespace,
        string.ascii_lowercase,
        string.ascii_letters,
    )
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def with_token_ids(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, followed by ``eos_id``.

    Ids are packed as 32-bit little-endian bytes. Null or empty text yields only ``eos_id``. The
    tokenizer file is read once and broadcast to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> Columns:
        return [
            [ids + eos_bytes for ids in _get_encoder(definition.value).encode(texts)]
        ]

    return with_computed_columns(docs, to_valid_utf8(), encode, "ids BINARY")


class _Encoder:
    """Encodes through a word cache if the tokenizer allows it, and falls back to whole texts.

    Caching requires a tokenizer that has an end-of-word suffix and produces the same ids on both
    paths for a probe string of whitespace, uppercase letters, punctuation and its added tokens.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(WORD_SEPARATOR)
        self._words = None
        if (
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
            and len(self._divider) == 1
        ):
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            delimiter_cases = [
                f" The{delimiter}end" for delimiter in PUNCTUATION + string.whitespace
            ]
            probe = " ".join(
                [*delimiter_cases, *added_tokens, *map(str.capitalize, added_tokens)]
            )
            self._words = WordCache(
                self._encode_words, WORDS_PER_CHUNK, CACHE_SLOT_BITS
            )
            if next(self.encode(pa.array([probe]))) != self._ids(probe).tobytes():
                self._words = None

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if self._words is None:
            return (self._ids(text).tobytes() for text in to_python_values(texts))
        words = pc.ascii_split_whitespace(_normalize_texts(texts))
        ids, word_offsets = self._words.encode(words.flatten())
        return (
            text_ids.tobytes()
            for text_ids in np.split(ids, word_offsets[words.offsets[1:-1]])
        )

    def _encode_words(self, words: list[str]) -> Encoded:
        ids = self._ids(f" {WORD_SEPARATOR} ".join(words))
        is_separator = ids == self._divider
        separator_indices = np.flatnonzero(is_separator)
        if len(separator_indices) == len(words) - 1:
            bounds = np.concatenate([[-1], separator_indices, [len(ids)]])
            return ids[~is_separator], bounds + 1 - np.arange(len(bounds))
        ids_per_word = [self._ids(word) for word in words]
        return np.concatenate(ids_per_word), lengths_to_offsets(
            [len(ids) for ids in ids_per_word]
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the initial of capitalized words and split punctuation from a preceding letter."""
    data, offsets = to_byte_buffers(texts)
    data = data.copy()
    upper_indices = np.flatnonzero((data[:-1] >= ord("A")) & (data[:-1] <= ord("Z")))
    is_word_initial = (
        _IS_BLANK[data[upper_indices - 1]] & _IS_SMALL[data[upper_indices + 1]]
    )
    data[upper_indices[is_word_initial]] += ord("a") - ord("A")
    punct_indices = np.flatnonzero((data > ord(" ")) & (data < ord("A")))
    punct_indices = punct_indices[
        _IS_STOP[data[punct_indices]] & _IS_LETTER[data[punct_indices - 1]]
    ]
    return to_string_array(
        np.insert(data, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # Disable tokenizer threads by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
