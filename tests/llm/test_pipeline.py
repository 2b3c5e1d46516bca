import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from lapledger.runtime.scratch import materialize
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents_df,
    sort_rows,
    generate_text,
)

# A synthetic benchmark item.
QUESTION = generate_text(50, 14)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Create a source directory with a benchmark and labels marking the first 20 ids as trusted."""
    path = tmp_path_factory.mktemp("corpus")
    labels = create_documents_df(
        spark, [(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    benchmark = create_documents_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_its_target_defect_and_preserves_clean_documents(
    spark, folder, tokenizer
):
    clean_texts = {
        i: generate_text(100 + i, 300, line_words=12 if i else 300) for i in range(20)
    }
    unique_prefix = generate_text(60, 120)
    dirty_texts = {
        20: "too short",
        21: " $$$ ".join(generate_text(61, 200).split()),
        22: clean_texts[1],
        23: f"{unique_prefix}\n{clean_texts[2]}",
        24: clean_texts[0].replace(" ", "  ", 5),
        25: f"{generate_text(62, 120)} {QUESTION}",
    }
    docs = create_documents_df(spark, (clean_texts | dirty_texts).items())
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )

    encoded = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    texts = {doc_id: tokenizer.decode(row.token_ids) for doc_id, row in encoded.items()}
    assert all(row.n_chars == len(texts[doc_id]) for doc_id, row in encoded.items())
    deduplicated_text = texts.pop(23)
    assert (
        deduplicated_text.startswith(unique_prefix)
        and len(deduplicated_text) < len(unique_prefix) + len(clean_texts[2]) / 2
    )
    assert texts == clean_texts


def test_cli_writes_and_counts_each_stage_without_overwriting(
    spark, tmp_path, capsys, monkeypatch
):
    def drop_first(spark, docs, sf_dir):
        return materialize(docs).where("doc_id > 1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), corpus_pipeline.STAGES[-1]]
    )
    create_documents_df(spark, [(1, "a"), (2, "b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [str(tmp_path), f"{tmp_path}/out"]
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out == "drop 1\nsentencepiece_encoding 1\n"
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.main(argv)
    assert sort_rows(spark.read.parquet(f"{tmp_path}/out/drop").collect()) == [(2, "b")]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stages_preserve_columns_and_handle_edge_case_and_empty_tables(
    spark, folder, odd_docs, no_docs, stage
):
    assert stage(spark, no_docs, folder).collect() == []
    docs = odd_docs.withColumns(
        dict.fromkeys(["kept", "n_words", "n_lines", "fingerprint"], F.lit("own"))
    )
    filtered_df = materialize(stage(spark, docs, folder))
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert {row[2:] for row in rows} == {(*CLASHING_NAMES, "own", "own", "own", "own")}
    blank_count = sum(not (row.text or "").encode().strip() for row in rows)
    expected = {
        corpus_pipeline.filter_quality: 0,
        corpus_pipeline.deduplicate_documents: 1,
    }
    assert blank_count == expected.get(stage, 6)


def test_encode_stage_handles_edge_case_and_empty_tables(
    spark, folder, odd_docs, no_docs, tokenizer
):
    assert corpus_pipeline.encode(spark, no_docs, folder).collect() == []
    encoded = corpus_pipeline.encode(spark, odd_docs, folder).collect()
    expected = [
        (row.doc_id, len(tokenizer.encode(row.text or "")))
        for row in odd_docs.collect()
    ]
    assert sort_rows((row.doc_id, row.n_tokens) for row in encoded) == sort_rows(
        expected
    )
