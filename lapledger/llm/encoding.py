"""SentencePiece encoding and decoding, with Viterbi results reused across common word prefixes."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lapledger.llm.arrays import sizes_to_offsets
from lapledger.llm.blocks import (
    get_list_offsets,
    to_list_array,
    to_utf8_bytes,
    with_computed_columns,
)
from lapledger.llm.pieces import MARK, PreTokenizer, read_model, get_text_piece_ids

# Penalty that SentencePiece subtracts from the minimum piece score for an unknown character.
_UNKNOWN_PENALTY = 10.0

# Per-task memory limits; these do not affect results.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_ID_BYTES = 32 * 1024**2
_MAX_CACHED_STEPS = 200_000
_BLOCK_BYTES = 2 * 1024**2

# A trie node: the best score for its prefix, the last piece on the best path, and the longest
# suffix of that prefix that is also a prefix of some piece.
_Node = tuple[float, str, str]


def with_token_ids(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text`` with a unigram or BPE SentencePiece model.

    Each block's distinct pre-tokenized words are encoded with ``TrieViterbi``, and their ids are
    reassembled per text. No shuffle is needed and only the model is broadcast. The ids match
    SentencePiece's, without BOS or EOS tokens; user-defined symbols get no special handling.

    Null or empty text yields an empty list. Long texts are never truncated, and duplicate rows are
    each encoded.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def create_encoder():
        model = SentencePieceProcessor(model_proto=model_broadcast.value)
        pre_tokenizer = PreTokenizer(model)
        encoder = WordEncoder(TrieViterbi(model))

        def encode(texts: pa.Array):
            words = pre_tokenizer(texts.to_pylist())
            packed_ids = encoder(words.distinct.to_numpy(zero_copy_only=False).tolist())
            ids = np.frombuffer(b"".join(packed_ids), np.int32)
            ids_by_word = to_list_array(
                ids, sizes_to_offsets(list(map(len, packed_ids))) // ids.itemsize
            ).take(words.index)
            return [
                to_list_array(
                    ids_by_word.flatten(), get_list_offsets(ids_by_word)[words.offsets]
                )
            ]

        return encode

    return with_computed_columns(
        docs, to_utf8_bytes(), "token_ids array<int>", create_encoder, _BLOCK_BYTES
    )


def with_decoded_text(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``.

    This inverts ``with_token_ids`` up to the model's normalization, which turns a literal space
    marker into a space. A null or empty list yields an empty string. Control tokens are dropped,
    null and out-of-range ids decode as the unknown token, and invalid UTF-8 becomes U+FFFD.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def create_decoder():
        model = SentencePieceProcessor(model_proto=model_broadcast.value)
        token_bytes = pa.array(
            [_token_to_bytes(model, i) for i in range(model.get_piece_size())]
        )
        dummy_prefix = model.normalize("a").removesuffix("a")

        def decode(column: pa.ListArray):
            ids = column.flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(token_bytes)), ids, model.unk_id())
            text_bytes = pc.binary_join(
                to_list_array(token_bytes.take(ids), get_list_offsets(column)), b""
            )
            normalized_texts = (
                text.decode(errors="replace") for text in text_bytes.to_pylist()
            )
            return [
                [
                    text.removeprefix(dummy_prefix).replace(MARK, " ")
                    for text in normalized_texts
                ]
            ]

        return decode

    return with_computed_columns(
        docs, F.col("token_ids"), "decoded string", create_decoder
    )


def _token_to_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes([int(piece[1:-1], 16)])
    is_special = model.is_control(token_id) or model.is_unknown(token_id)
    return (model.decode([token_id]) if is_special else piece).encode()


class WordEncoder:
    """Encodes words as packed 32-bit token ids, segmenting only on a cache miss.

    In scripts without spaces a word can be a whole paragraph, so the cache is bounded by byte size
    as well as by word count.
    """

    def __init__(self, viterbi: TrieViterbi, max_id_bytes: int = _MAX_CACHED_ID_BYTES):
        self._viterbi = viterbi
        self._max_id_bytes = max_id_bytes
        self._known: dict[str, bytes] = {}
        self._id_bytes = 0

    def __call__(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS or self._id_bytes > self._max_id_bytes:
            self._known, self._id_bytes = {}, 0
        cache = self._known
        for word, ids in self._viterbi.segment(
            word for word in words if word not in cache
        ):
            cache[word] = packed_ids = array("i", ids).tobytes()
            self._id_bytes += len(packed_ids)
        return [cache[word] for word in words]


class TrieViterbi:
    """Finds the best segmentation of many words, computing each shared prefix's forward score once.

    For a unigram model, the best path maximizes the sum of piece scores. BPE scores are merge
    priorities, so summing them is meaningless. However, a piece sequence is a valid BPE encoding
    if and only if every adjacent pair, encoded in isolation, yields that same pair. Allowing only
    these transitions leaves a single path through the same lattice, which is the BPE encoding.
    """

    def __init__(self, model: SentencePieceProcessor):
        self._ids = get_text_piece_ids(model)
        self._scores = dict(zip(self._ids, model.get_score(list(self._ids.values()))))
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[: n + 1] for piece in self._ids for n in range(len(piece))
        }
        self._unknown = model.unk_id()
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._is_unigram = _is_unigram(model)
        memoize = lru_cache(_MAX_CACHED_STEPS)
        self._endings = memoize(self._endings)
        self._merges = memoize(self._merges)
        self._stay_apart = memoize(self._stay_apart)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids. Sorting the words traverses their trie depth-first."""
        path: list[_Node] = [(0.0, "", "")]
        prev_word = ""
        for word in sorted(words):
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            for next_char in word[common_prefix_len:]:
                path.append(self._child(path, next_char))
            yield word, self._backtrack(path)
            prev_word = word

    def _child(self, path: list[_Node], char: str) -> _Node:
        suffix, candidates = self._endings(path[-1][2] + char)
        best_score, best_piece = -inf, char
        for piece, length, score in candidates:
            prefix_score, prev_piece, _ = path[-length]
            if self._is_unigram:
                if prefix_score + score > best_score:
                    best_score = prefix_score + score
                    best_piece = piece
            elif length == 1 or self._stay_apart(prev_piece, piece):
                return prefix_score + score, piece, suffix
        return best_score, best_piece, suffix

    def _endings(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix that starts a piece, and the suffix pieces, longest first."""
        suffixes = [
            text[start:]
            for start in range(len(text) - 1)
            if text[start:] in self._beginnings
        ]
        pieces = [suffix for suffix in suffixes if suffix in self._scores] + [text[-1]]
        scores = (self._scores.get(piece, self._unknown_score) for piece in pieces)
        return (suffixes or pieces)[0], list(zip(pieces, map(len, pieces), scores))

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on one piece, recording the priority and first and last symbols before each merge."""
        symbols, states = list(piece), []
        while True:
            priorities = [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            max_priority = max(priorities, default=-inf)
            states.append((max_priority, symbols[0], symbols[-1]))
            if max_priority == -inf:
                return states
            pos = priorities.index(max_priority)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE (best, then leftmost pair first) encodes ``left + right`` as these two pieces."""
        if not left:
            return self._merges(right)[-1][1] == right
        left_states = iter(self._merges(left))
        right_states = iter(self._merges(right))
        (left_priority, _, left_last), (right_priority, right_first, _) = next(
            left_states
        ), next(right_states)
        while (
            boundary_priority := self._scores.get(left_last + right_first, -inf)
        ) <= left_priority or boundary_priority < right_priority:
            if left_priority < right_priority:
                right_priority, right_first, _ = next(right_states)
            elif left_priority > -inf:
                left_priority, _, left_last = next(left_states)
            else:
                return right_first == right
        return False

    def _backtrack(self, path: list[_Node]) -> list[int]:
        reversed_ids: list[int] = []
        depth = len(path) - 1
        while depth:
            piece = path[depth][1]
            depth -= len(piece)
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._byte_ids[0] != self._unknown:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            elif reversed_ids[-1:] != [self._unknown]:
                reversed_ids.append(self._unknown)
        return reversed_ids[::-1]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
