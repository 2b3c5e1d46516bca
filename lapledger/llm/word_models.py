"""Tokenizer wrappers that expose pre-tokenization and per-word encoding as separate steps."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapledger.llm.arrays import sizes_to_offsets
from lapledger.llm.pieces import MarkedWords, PreTokenizer, get_text_piece_ids

# A serialized normalizer spec: no character map, no dummy prefix, whitespace preserved. Appending it
# to a model overrides the model's own spec, so already normalized words pass through unchanged.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Sentinel for any added token. It can't collide, since pre-tokenizers never emit an empty word.
_ADDED_TOKEN = ""


def load_word_model(model_bytes: bytes) -> SentencePieceModel | HuggingFaceModel:
    """Load a model from the contents of a ``.model`` or ``.json`` file."""
    return (
        HuggingFaceModel(model_bytes)
        if model_bytes.startswith(b"{")
        else SentencePieceModel(model_bytes)
    )


class SentencePieceModel:
    """A SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        self.cut = PreTokenizer(SentencePieceProcessor(model_proto=model_bytes))
        self._merger = SentencePieceProcessor(
            model_proto=model_bytes + _NO_NORMALIZATION
        )

    def vocabulary(self) -> list[str]:
        """Return the vocabulary tokens in the same form as pre-tokenized words."""
        return list(get_text_piece_ids(self._merger))

    def merged_lengths(self, words: list[str]) -> list[int]:
        """Return the token count of each word."""
        return [len(ids) for ids in self._merger.encode(words, num_threads=1)]


class HuggingFaceModel:
    """A Hugging Face tokenizers model that splits words with its own normalizer and pre-tokenizer.

    Rejects configurations that make a word's encoding nondeterministic or context-dependent.
    """

    def __init__(self, model_bytes: bytes):
        config = json.loads(model_bytes)
        added_tokens = config["added_tokens"]
        if (
            config["model"].get("dropout")
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or '"prepend_scheme": "first"' in json.dumps(config["pre_tokenizer"])
        ):
            raise ValueError(
                "the tokenizer doesn't encode each word by itself and always alike"
            )
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._added_as_written = _compile_alternation(
            t["content"] for t in added_tokens if not t["normalized"]
        )
        self._added_normalized = _compile_alternation(
            self._normalize(t["content"]) for t in added_tokens if t["normalized"]
        )

    def vocabulary(self) -> list[str]:
        """Return the vocabulary tokens in the same form as pre-tokenized words."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = self._tokenizer.get_vocab(with_added_tokens=False)
        return sorted(
            token.removesuffix(suffix) for token in tokens if token.endswith(suffix)
        )

    def merged_lengths(self, words: list[str]) -> list[int]:
        """Return the token count of each word."""
        tokenize = self._tokenizer.model.tokenize
        return [1 if word == _ADDED_TOKEN else len(tokenize(word)) for word in words]

    def cut(self, texts: Sequence[bytes]) -> MarkedWords:
        """Pre-tokenize texts into dictionary-encoded words."""
        words_by_text = [
            list(self._words(text.decode(errors="replace"))) for text in texts
        ]
        words = pa.array(
            chain.from_iterable(words_by_text), pa.large_string()
        ).dictionary_encode()
        offsets = sizes_to_offsets(list(map(len, words_by_text)))
        return MarkedWords(words.dictionary, words.indices.to_numpy(), offsets)

    def _normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _words(self, text: str) -> Iterator[str]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = map(self._normalize, self._added_as_written.split(text))
        for index, segment in enumerate(
            chain.from_iterable(map(self._added_normalized.split, normalized))
        ):
            if index:
                yield _ADDED_TOKEN
            if segment and pre_tokenizer is None:
                yield segment
            elif segment:
                yield from (word for word, _ in pre_tokenizer.pre_tokenize_str(segment))


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex for the leftmost-longest match among ``strings``. With no strings it never matches."""
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )
