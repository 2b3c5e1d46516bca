"""Exact token counting that skips subword merging for single-token words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapledger.llm.arrays import sum_segments
from lapledger.llm.blocks import to_utf8_bytes, with_computed_columns
from lapledger.llm.pieces import read_model
from lapledger.llm.word_models import load_word_model

# Each distinct word is encoded once per block, so a larger block size than usual saves work.
_BLOCK_BYTES = 4 * 1024**2


def find_single_token_strings(model_bytes: bytes) -> list[str]:
    """Return the vocabulary strings of a tokenizer file that encode to exactly one token.

    Vocabulary membership is not enough, because the merges may segment the string differently. Each
    string is therefore checked by encoding it on its own.
    """
    model = load_word_model(model_bytes)
    words = model.vocabulary()
    return [
        word
        for word, token_count in zip(words, model.merged_lengths(words))
        if token_count == 1
    ]


def with_token_count(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``.

    ``model_path`` points to a SentencePiece ``.model`` or a Hugging Face tokenizers ``.json`` file.
    Tokens never cross word boundaries, so a text's count is the sum over its words. Words returned
    by ``find_single_token_strings``, which runs once before the job, count as one token. Only a
    block's remaining distinct words are encoded. There is no shuffle, and the broadcast size is
    bounded by the vocabulary.

    BOS and EOS tokens are not counted. Special tokens inside a text follow each library's default:
    ordinary text for a ``.model``, one token for a ``.json``. Null or empty text has 0 tokens, long
    text is never truncated, and duplicate rows are each counted.
    """
    model_bytes = read_model(model_path)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model_bytes, find_single_token_strings(model_bytes))
    )

    def make_counter():
        model_bytes, single_token_words = model_broadcast.value
        model, single_token_words = load_word_model(model_bytes), pa.array(
            single_token_words, pa.large_string()
        )

        def count_tokens(texts: pa.Array):
            words = model.cut(texts.to_pylist())
            unmatched_idx = np.flatnonzero(
                pc.invert(pc.is_in(words.distinct, single_token_words))
            )
            token_counts = np.ones(len(words.distinct), np.int64)
            token_counts[unmatched_idx] = model.merged_lengths(
                words.distinct.take(unmatched_idx).to_pylist()
            )
            return [sum_segments(token_counts[words.index], words.offsets)]

        return count_tokens

    return with_computed_columns(
        docs, to_utf8_bytes(), "n_tokens long", make_counter, _BLOCK_BYTES
    )
