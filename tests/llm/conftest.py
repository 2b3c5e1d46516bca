import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lapledger.llm.pieces import read_model
from tests.llm.corpus import CLASHING_NAMES, create_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with a column per CLASHING_NAMES entry, set to its own name."""
    path = str(tmp_path_factory.mktemp("odd-documents") / "documents.parquet")
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_NAMES]
    create_documents_df(spark, make_edge_case_rows()).select(
        "*", *extra_columns
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_rows(small_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_model())
