"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output at every stage.

Run with ``python corpus_pipeline.py SOURCE OUTPUT`` or the equivalent ``spark-submit`` command.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.decontamination import drop_contaminated
from lapledger.llm.documents import (
    read_documents,
    read_table,
    pack_columns,
    unpack_columns,
)
from lapledger.llm.encoding import with_token_ids
from lapledger.llm.line_chunks import deduplicate_line_chunks
from lapledger.llm.quality import (
    fit_log_ratios,
    select_trusted_documents,
    with_quality_metrics,
)
from lapledger.llm.simhash import drop_near_duplicates
from lapledger.runtime.scratch import scratch_dir, scratch_scope
from lapledger.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and atypical documents. Null and empty texts count as too short."""
    trusted_docs = select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    scored_docs = with_quality_metrics(
        pack_columns(docs), fit_log_ratios(trusted_docs, docs)
    )
    return unpack_columns(scored_docs.where("kept"), text=F.col("text"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` and drop documents left blank as a result.

    Documents with no lines removed, including null and empty ones, are returned unchanged.
    """
    deduped = deduplicate_line_chunks(pack_columns(docs, "doc_id"))
    is_modified = F.col("n_lines_removed") > 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_modified, length).otherwise(F.col("row.n_chars"))
    return unpack_columns(
        deduped.where(~is_modified | F.col("text").rlike(r"\S")), **updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document (lowest id) per near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens."""
    encoded = with_token_ids(docs).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is written as Parquet to ``<output>/<stage name>``, which must not already exist.
    ``output`` defaults to shared scratch space. Intermediate tables are released after each stage.
    """
    output = output or scratch_dir(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage_output = stage(spark, docs, data_dir)
            stage_output.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(stage_output.schema).parquet(f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    run(spark, args.source, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
