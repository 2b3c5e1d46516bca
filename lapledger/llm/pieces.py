"""SentencePiece vocabulary loading and pre-tokenization."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lapledger.llm.arrays import sizes_to_offsets, to_binary_array

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker.
MARK = "▁"


def read_model(path: str | None = None) -> bytes:
    """Read a tokenizer model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


class MarkedWords(NamedTuple):
    """Text ``i`` consists of the ``distinct`` words at ``index[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each piece to its id, excluding control, unknown, byte and unused pieces.

    Raises ``ValueError`` if any piece spans a word boundary, since words could then not be encoded
    independently.
    """
    special_predicates = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = list(range(model.get_piece_size()))
    is_special = np.any([predicate(ids) for predicate in special_predicates], axis=0)
    pieces = {
        piece: i for i, piece in enumerate(model.id_to_piece(ids)) if not is_special[i]
    }
    if cross_word_pieces := [piece for piece in pieces if MARK in piece.lstrip(MARK)]:
        raise ValueError(
            f"the model has pieces that span words, such as {cross_word_pieces[0]!r}"
        )
    return pieces


class PreTokenizer:
    """Normalizes texts and splits them at boundaries that no piece in the model can span.

    Splits occur before each run of space markers, and next to any non-alphanumeric ASCII character
    (including line breaks) that no piece joins to its neighbour.
    """

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        pieces = get_text_piece_ids(model)
        has_byte_fallback = model.is_byte(model.piece_to_id("<0x00>"))
        symbols = [
            c
            for c in map(chr, range(128))
            if not c.isalnum() and (has_byte_fallback or c in pieces)
        ]
        self._is_sign = bytes(chr(byte) in symbols for byte in range(256))
        # The separator is invalid UTF-8, so it adds no byte pair that could occur in a text.
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        self._is_joined = np.zeros((256, 256), bool)
        self._is_joined[piece_bytes[:-1], piece_bytes[1:]] = True

    def __call__(self, texts: Sequence[bytes]) -> MarkedWords:
        normalized = [self._model.normalize(text) if text else b"" for text in texts]
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        concatenated = b"".join(normalized)
        marker = MARK.encode()
        data = np.frombuffer(concatenated, np.uint8)
        marker_offsets = np.flatnonzero(data == marker[0])
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == marker[1])
            & (data[marker_offsets + 2] == marker[2])
        ]
        is_symbol = np.frombuffer(concatenated.translate(self._is_sign), bool)
        pair_offsets = np.flatnonzero(is_symbol[:-1] | is_symbol[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets] = True
        is_boundary[marker_offsets + len(marker)] = False
        is_boundary[
            pair_offsets[~self._is_joined[data[pair_offsets], data[pair_offsets + 1]]]
            + 1
        ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        return MarkedWords(
            words.dictionary.cast(pa.large_string()),
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )
