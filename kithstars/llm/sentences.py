"""Vectorized sentence and word tokenization for a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithstars.llm.arrays import to_byte_buffers, lengths_to_offsets, to_string_array

# Prefix lengths used as stem features, so that inflected forms of a word share features.
STEM_LENGTHS = (4, 5, 6, 7)

_IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_STRIP_PUNCTUATION_TABLE = np.arange(256, dtype=np.uint8)
_STRIP_PUNCTUATION_TABLE[list(string.punctuation.encode())] = ord(" ")

# Non-ASCII quotes and punctuation to trim from both ends of a word.
UNICODE_PUNCTUATION = "«»„“”‘’‚‹›¿¡…–—·。，！？"


class Sentences:
    """A batch of texts split into sentences and words.

    A sentence ends at a newline, or at whitespace after ``.``, ``!`` or ``?``. Sentences without
    words are dropped.

    Attributes:
        document_of_sentence: the document index of each sentence.
        sentence_of_word: the sentence index of each word.
        word_numbers: each word's index into the arrays returned by ``features``.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._text_offsets = data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:] = data == ord("\n")
        is_boundary[2:] |= _IS_SENTENCE_TERMINATOR[data[:-1]] & _IS_WHITESPACE[data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)

        segments = pc.ascii_split_whitespace(
            to_string_array(_STRIP_PUNCTUATION_TABLE[data], offsets)
        )
        encoded = segments.flatten().dictionary_encode()
        self._words = pc.utf8_lower(
            pc.utf8_trim(encoded.dictionary, UNICODE_PUNCTUATION)
        )
        is_word = pc.binary_length(self._words).to_numpy()[encoded.indices] > 0
        self.word_numbers = encoded.indices.to_numpy()[is_word]

        segment_indices = pc.list_parent_indices(segments).to_numpy()[is_word]
        has_words = np.bincount(segment_indices, minlength=len(segments)) > 0
        self.sentence_of_word = lengths_to_offsets(has_words)[segment_indices]
        self._starts = offsets[:-1][has_words]
        self._ends = offsets[1:][has_words]
        self.document_of_sentence = (
            np.searchsorted(text_offsets, self._starts, "right") - 1
        )

    def features(self) -> list[pa.Array]:
        """Return the vocabulary, then one stem array per stem length (null for short words)."""
        lengths = pc.utf8_length(self._words)
        return [self._words] + [
            pc.if_else(
                pc.greater(lengths, length),
                pc.utf8_replace_slice(self._words, length, len(self._data), "-"),
                None,
            )
            for length in STEM_LENGTHS
        ]

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code-point offsets of the given sentences within their texts."""
        if not len(indices):
            return indices, indices
        char_offsets = lengths_to_offsets(self._data & 0xC0 != 0x80)
        doc_starts = char_offsets[
            self._text_offsets[self.document_of_sentence[indices]]
        ]
        ends = self._ends[indices] - _IS_WHITESPACE[self._data[self._ends[indices] - 1]]
        return (
            char_offsets[self._starts[indices]] - doc_starts,
            char_offsets[ends] - doc_starts,
        )
