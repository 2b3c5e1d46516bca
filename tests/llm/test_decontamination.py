import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapledger.llm import queries
from lapledger.llm.arrays import TokenizedTexts
from lapledger.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"

# Synthetic benchmark items.
EDGE_CASE_ITEMS = [
    (10, generate_text(2, 30).upper()),
    (9, generate_text(2, 12)),
    (9, generate_text(2, 12)),
    (3, "a, b"),
    (4, "ÉLAN élan"),
    (5, "b 12"),
    (None, "one two three four"),
    (6, None),
    (7, "?!"),
]


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        hit_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    hit_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, hit_item_ids - {None})
        )


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(sample_rows, items)
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, small_dir).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)


@pytest.mark.parametrize("max_broadcast_bytes", [1_000, 1_000_000])
def test_edge_case_rows_with_sharded_and_unsharded_benchmark(
    spark, odd_docs, max_broadcast_bytes
):
    benchmark = create_documents_df(spark, EDGE_CASE_ITEMS, ITEM_SCHEMA)
    name_collision_df = odd_docs.withColumn("hit_spans", F.lit("replaced"))
    rows = with_contamination(
        name_collision_df, benchmark, 10, max_broadcast_bytes
    ).collect()
    assert {row[2:-4] for row in rows} == {CLASHING_NAMES}
    actual = [(row.doc_id, row.n_words, row.n_hit, row.hit_items) for row in rows]
    assert sort_rows(actual) == sort_rows(
        brute_force_contamination(make_edge_case_rows(), EDGE_CASE_ITEMS)
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = create_documents_df(
        spark, [(1, "what is two"), (2, "two plus three")], ITEM_SCHEMA
    )
    clean_rows = [(2, "what is", 0), (3, "two plus", 0), (4, None, 0), (5, "", 0)]
    rows = [(1, "Été: What is TWO, plus three? Five. What  is two", 0), *clean_rows]
    docs = create_documents_df(
        spark, rows, "doc_id long, text string, n_hit int"
    ).coalesce(1)
    assert sort_rows(drop_contaminated(docs, benchmark).collect()) == clean_rows
    assert sort_rows(cut_contaminated_spans(docs, benchmark).collect()) == [
        (1, "Été: ? Five. ", 0),
        *clean_rows,
    ]


def test_hash_collision_is_not_flagged_as_contamination(spark):
    """A Thue-Morse word and its complement have the same polynomial hash modulo 2**64."""
    word, complement = (
        "".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")
    )
    assert len(set(TokenizedTexts([word.encode(), complement.encode()]).hashes())) == 1
    docs = create_documents_df(spark, [(1, word), (2, complement)])
    benchmark = create_documents_df(spark, [(1, word)], ITEM_SCHEMA)
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [2]


def test_empty_tables(spark, no_docs, odd_docs):
    assert (
        with_contamination(
            no_docs, create_documents_df(spark, EDGE_CASE_ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    clean_df = drop_contaminated(odd_docs, create_documents_df(spark, [], ITEM_SCHEMA))
    assert sort_rows(clean_df.collect()) == sort_rows(odd_docs.collect())
