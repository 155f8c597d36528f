"""SentencePiece encoding and decoding for DataFrames.

The ``sentencepiece`` package reads the model file and normalises the text. ``piece_lattice``
handles segmentation and produces the same ids as ``sentencepiece``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from kithstars.llm.arrays import (
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    to_python_values,
    to_string_array,
)
from kithstars.llm.batches import Columns, with_computed_columns
from kithstars.llm.documents import to_valid_utf8
from kithstars.llm.piece_lattice import PieceLattice
from kithstars.llm.word_cache import WordCache

# The symbol SentencePiece models use to represent a space.
SPACE_MARK = "▁"

# Maximum number of words per suffix array, which bounds the memory used by lattice edges.
WORDS_PER_BATCH = 30_000


class PieceModel:
    """A unigram or BPE model with byte fallback, whose pieces never cross word boundaries."""

    def __init__(self, path: str):
        self._processor = model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id)
            .replace(SPACE_MARK, " ")
            .encode(): (piece_id, model.get_score(piece_id))
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        }
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")

        # BPE scores are negated ranks (integers), whereas unigram scores are log-probabilities.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self._words = WordCache(
            PieceLattice(pieces, byte_ids, is_bpe).encode, WORDS_PER_BATCH
        )
        self._added_prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        id_to_bytes = {piece_id: piece for piece, (piece_id, _) in pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._spelling = pa.array(
            [id_to_bytes.get(i, b"") for i in range(len(model))], "large_binary"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of piece ids."""
        normalised = map(self._processor.normalize, to_python_values(texts))
        data, offsets = to_byte_buffers(
            pa.array([t.replace(SPACE_MARK, " ") for t in normalised], "utf8")
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, id_offsets = self._words.encode(to_string_array(data, word_offsets))
        return to_list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode non-null lists of ids to text. Null or unknown ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spelling)), ids, self._processor.unk_id()
        )
        data, piece_offsets = to_byte_buffers(self._spelling.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        texts = (
            str(data[start:end].data, "utf-8", "replace")
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [text.removeprefix(self._added_prefix) for text in texts], "utf8"
        )


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each ``text``, adding ``piece_ids`` and a ``lossless`` flag for an exact round trip.

    Null and empty texts produce no ids. Encoding is lossy if normalisation changes the text or if
    the text contains U+2581, which decodes as a space. Long texts and words are never truncated.
    An empty input produces an empty result.
    """
    encode = partial(_encode_and_verify, model=_broadcast_model(docs, model_path))
    return with_computed_columns(
        docs, to_valid_utf8(), encode, "piece_ids ARRAY<INT>, lossless BOOLEAN"
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``text`` column.

    Null and empty lists decode to ''. Control ids produce no text, null or out-of-range ids decode
    as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(df, model_path)
    ids = coalesce(col("piece_ids").cast("array<long>"), array().cast("array<long>"))
    return with_computed_columns(
        df, ids, lambda id_lists: [model.value.decode(id_lists)], "text STRING"
    )


def _broadcast_model(df: DataFrame, path: str) -> Broadcast:
    """Load and broadcast the model. The broadcast size depends only on the vocabulary."""
    return df.sparkSession.sparkContext.broadcast(PieceModel(path))


def _encode_and_verify(texts: pa.Array, model: Broadcast) -> Columns:
    ids = model.value.encode(texts)
    return ids, pc.equal(model.value.decode(ids), texts)
