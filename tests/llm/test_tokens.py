import json
import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from lapledger.llm import queries
from lapledger.llm.encoding import (
    TrieViterbi,
    WordEncoder,
    with_decoded_text,
    with_token_ids,
)
from lapledger.llm.pieces import PreTokenizer, get_text_piece_ids
from lapledger.llm.token_counts import find_single_token_strings, with_token_count
from lapledger.llm.word_models import HuggingFaceModel
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
)

UNIGRAM, BPE = 1, 2


def handmade_model(model_type: int, scores: dict[str, float]) -> bytes:
    """Build a serialized SentencePiece model from synthetic pieces and their scores."""

    def encode_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        fields = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(0x0A, encode_field(0x0A, text.encode()) + fields)

    pieces = encode_piece("<unk>", 0, piece_type=2) + b"".join(
        encode_piece(*item) for item in scores.items()
    )
    return (
        pieces
        + encode_field(0x12, bytes([0x18, model_type]))
        + encode_field(0x1A, encode_field(0x0A, b"identity"))
    )


def encode_by_trie(
    pre_tokenizer: PreTokenizer, viterbi: TrieViterbi, text: str
) -> list[int]:
    words = pre_tokenizer([text.encode()])
    distinct_words = words.distinct.to_pylist()
    ids_by_word = dict(viterbi.segment(distinct_words))
    return [
        token_id
        for word_index in words.index
        for token_id in ids_by_word[distinct_words[word_index]]
    ]


@pytest.fixture(scope="module")
def cutter(tokenizer):
    return PreTokenizer(tokenizer)


@pytest.fixture(scope="module")
def viterbi(tokenizer):
    return TrieViterbi(tokenizer)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def json_path(request) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def with_added_tokens(json_path) -> tuple[Tokenizer, HuggingFaceModel]:
    """Return a Hugging Face tokenizer with overlapping synthetic added tokens, and its word model."""
    hf_tokenizer = Tokenizer.from_file(json_path)
    hf_tokenizer.add_tokens(
        [AddedToken("<A>"), AddedToken("<A><A>"), AddedToken("A>x", normalized=False)]
    )
    return hf_tokenizer, HuggingFaceModel(hf_tokenizer.to_str().encode())


def test_token_counts_match_sentencepiece_on_edge_cases(odd_docs, tokenizer):
    counts_df = with_token_count(odd_docs.withColumn("N_Tokens", F.lit("replaced")))
    assert counts_df.columns == [*odd_docs.columns, "n_tokens"]
    expected = [
        (*row, *CLASHING_NAMES, len(tokenizer.encode(row[1] or "")))
        for row in make_edge_case_rows()
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_token_counts_match_hugging_face_on_edge_cases(odd_docs, json_path):
    hf_tokenizer = Tokenizer.from_file(json_path)
    expected = [
        (i, len(hf_tokenizer.encode(text or "", add_special_tokens=False)))
        for i, text in make_edge_case_rows()
    ]
    counts_df = with_token_count(odd_docs, json_path).select("doc_id", "n_tokens")
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=5)
        | st.sampled_from(["<|endoftext|>", "<A>", "<a>", "x", " ", "'s"])
    )
)
def test_per_word_token_counts_sum_to_hugging_face_count(with_added_tokens, parts):
    (hf_tokenizer, model), text = with_added_tokens, "".join(parts)
    words = model.cut([text.encode()])
    lengths = model.merged_lengths(words.distinct.take(words.index).to_pylist())
    assert sum(lengths) == len(hf_tokenizer.encode(text, add_special_tokens=False))


def test_rejects_added_tokens_that_strip_whitespace(json_path):
    tokenizer_config = json.loads(Path(json_path).read_bytes())
    tokenizer_config["added_tokens"][0]["lstrip"] = True
    with pytest.raises(ValueError, match="each word by itself"):
        find_single_token_strings(json.dumps(tokenizer_config).encode())


def test_token_report(spark, small_dir, sample_rows, tokenizer):
    counts = [
        (i, len(text.encode()), len(tokenizer.encode(text))) for i, text in sample_rows
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert sort_rows(queries.token_counts(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_single_token_strings_exclude_unreachable_bpe_pieces(spark, tmp_path):
    scores = {
        "bc": -1,
        "▁a": -2,
        "▁ab": -3,
        "cd": -4,
        "▁abcd": -5,
        **dict.fromkeys("▁abcd", -9),
    }
    path = tmp_path / "handmade.model"
    path.write_bytes(handmade_model(BPE, scores))
    single_token_strings = find_single_token_strings(path.read_bytes())
    assert "▁ab" in single_token_strings and "▁abcd" not in single_token_strings
    assert (
        with_token_count(create_documents_df(spark, [(1, "abcd  ab")]), str(path))
        .first()
        .n_tokens
        == 4
    )


def test_rejects_pieces_spanning_word_boundaries():
    model = SentencePieceProcessor(
        model_proto=handmade_model(UNIGRAM, {"a▁b": -1, "a": -2})
    )
    with pytest.raises(ValueError, match="span words"):
        get_text_piece_ids(model)


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(" \n\r▁theinrsaé.;=-0😀", max_size=60))
def test_trie_matches_sentencepiece_bpe_encoding(tokenizer, cutter, viterbi, text):
    assert encode_by_trie(cutter, viterbi, text) == tokenizer.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.text("abc z", max_size=25))
def test_trie_matches_sentencepiece_unigram_encoding(text):
    pieces = ["▁", "a", "b", "c", "▁a", "ab", "bc", "abc", "▁ab", "ca", "aa", "cab"]
    scores = {piece: -3 - 2**-n for n, piece in enumerate(pieces)}
    model = SentencePieceProcessor(model_proto=handmade_model(UNIGRAM, scores))
    assert encode_by_trie(
        PreTokenizer(model), TrieViterbi(model), text
    ) == model.encode(text)


def test_shared_prefix_is_scored_once(viterbi, monkeypatch):
    visited_chars, original_child = [], viterbi._child
    monkeypatch.setattr(
        viterbi,
        "_child",
        lambda path, c: visited_chars.append(c) or original_child(path, c),
    )
    list(viterbi.segment(["▁there", "▁then", "▁the"]))
    assert "".join(visited_chars) == "▁thenre"


def test_encoded_words_are_cached_until_byte_limit(viterbi, tokenizer, monkeypatch):
    segmented_words = []
    original_segment = viterbi.segment

    def segment_spy(words):
        for word, ids in original_segment(words):
            segmented_words.append(word)
            yield word, ids

    monkeypatch.setattr(viterbi, "segment", segment_spy)
    encoder = WordEncoder(viterbi, max_id_bytes=100)
    long_word = "日本語" * 20
    for text in ("the", "the", long_word, "the"):
        ids = tokenizer.encode(text)
        assert encoder([f"▁{text}"]) == [struct.pack(f"{len(ids)}i", *ids)]
    assert segmented_words == ["▁the", f"▁{long_word}", "▁the"]


def test_encoding_matches_sentencepiece_and_round_trips_on_edge_cases(
    odd_docs, tokenizer
):
    conflicting_df = odd_docs.withColumns(
        {"token_ids": F.lit("replaced"), "decoded": F.lit(0)}
    )
    expected = [
        (doc_id, text, *CLASHING_NAMES, tokenizer.encode(text or ""), text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        with_decoded_text(with_token_ids(conflicting_df)).collect()
    ) == sort_rows(expected)


def test_decoding_handles_null_special_and_invalid_ids(spark, tokenizer):
    hello_ids = tokenizer.encode("hello")
    unk_text = tokenizer.decode([tokenizer.unk_id()])
    cases = [
        (None, ""),
        ([], ""),
        ([tokenizer.bos_id(), *hello_ids, tokenizer.eos_id()], "hello"),
        ([None, -1, 32_000], unk_text * 3),
        ([*hello_ids, tokenizer.piece_to_id("<0xFF>")], "hello\ufffd"),
    ]
    rows = with_decoded_text(
        create_documents_df(spark, cases, "token_ids array<int>, text string")
    ).collect()
    assert [row.decoded for row in rows] == [text for _, text in cases]


def test_encoding_report(spark, small_dir, sample_rows, tokenizer):
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text in sample_rows]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert sort_rows(
        queries.encoded_documents(spark, small_dir).collect()
    ) == sort_rows(expected)


def test_empty_table(no_docs):
    assert with_token_count(with_decoded_text(with_token_ids(no_docs))).collect() == []
