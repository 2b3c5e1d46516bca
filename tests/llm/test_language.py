import zlib

import pytest
from pyspark.sql import functions as F

from lapledger.llm import queries
from lapledger.llm.language import fit_language_model, with_language
from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows

EXAMPLE_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("the weather is nice and the children are playing outside", "en"),
    ("das Wetter ist schön und die Kinder spielen draußen", "de"),
    ("今日は天気が良くて子供たちは外で遊んでいます", "ja"),
    ("a text without a language", None),
    (None, "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_documents_df(spark, EXAMPLES, EXAMPLE_SCHEMA))


def predict_languages(spark, model, *texts):
    return [
        row[2:]
        for row in with_language(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    ]


def test_held_out_accuracy(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predicted_languages(spark, medium_dir).join(labels, "doc_id").collect()
    )
    assert len(rows) == labels.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_classifies_unseen_texts_in_any_case_and_script(spark, model):
    assert model.languages == ["de", "en", "ja"]
    predictions = predict_languages(
        spark, model, "THE NICE CHILD", "die schöne Kinderwelt", "天気", "1 + 2 😀"
    )
    assert [lang for lang, _ in predictions] == ["en", "de", "ja", "und"]


def test_long_text_is_not_truncated(spark, model):
    text = "the children are playing " * 10_000 + "die Kinder spielen draußen " * 30_000
    assert predict_languages(spark, model, text) == [("de", 1.0)]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_documents_df(spark, [("same", "zz"), ("same", "aa")], EXAMPLE_SCHEMA)
    )
    assert predict_languages(spark, tied_model, "same") == [("aa", 0.5)]


def test_edge_case_rows(odd_docs, model):
    result_df = with_language(odd_docs.withColumn("score", F.lit("replaced")), model)
    assert result_df.columns == [*odd_docs.columns, "lang_pred", "score"]
    rows = result_df.collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(make_edge_case_rows())
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_empty_tables(spark, no_docs, model):
    assert with_language(no_docs, model).collect() == []
    empty_model = fit_language_model(create_documents_df(spark, [], EXAMPLE_SCHEMA))
    assert predict_languages(spark, empty_model, "words") == [("und", 0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="cells"):
        fit_language_model(
            create_documents_df(spark, EXAMPLES, EXAMPLE_SCHEMA), bits=23
        )
