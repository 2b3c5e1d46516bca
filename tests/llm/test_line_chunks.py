import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from lapledger.llm import line_chunks, queries
from lapledger.llm.line_chunks import deduplicate_line_chunks
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def split_into_chunks(
    text: str, window: int = 2, min_lines: int = 2
) -> list[list[str]]:
    lines = text.split("\n")
    hashes = [xxh64(line.encode(), seed=42).intdigest() for line in lines]
    rolling_hashes = [0] * len(lines)
    for i in range(len(lines)):
        for lag in range(min(window, i + 1)):
            rolling_hashes[i] = to_signed_int64(
                rolling_hashes[i]
                ^ (hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag)
            )
    boundaries = [
        i
        for i in range(min_lines, len(lines) - min_lines + 1)
        if rolling_hashes[i] < min(rolling_hashes[i - min_lines + 1 : i])
        and rolling_hashes[i] <= min(rolling_hashes[i : i + min_lines])
    ]
    return [
        lines[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def brute_force_deduplicate_chunks(
    rows, window: int = 2, min_lines: int = 2
) -> list[tuple]:
    def sort_key(row):
        return (
            row[0] is None,
            row[0],
            to_signed_int64(xxh64((row[1] or "").encode(), seed=42).intdigest()),
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        retained_lines = []
        n_lines = 0 if text is None else text.count("\n") + 1
        for chunk in split_into_chunks(text, window, min_lines) if n_lines else []:
            chunk_text = "\n".join(chunk)
            if (
                chunk_text not in seen
                or len(chunk) < min_lines
                or not re.search(r"\S", chunk_text, re.ASCII)
            ):
                retained_lines += chunk
            seen.add(chunk_text)
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_lines) if n_lines else None,
            n_lines,
            n_lines - len(retained_lines),
        )
    return [results[row] for row in rows]


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    expected = brute_force_deduplicate_chunks(sample_rows)
    assert any(n_removed for *_, n_removed in expected)
    report = queries.deduplicated_lines(spark, small_dir)
    assert sort_rows(report.collect()) == sort_rows(expected)
    assert not re.search("Python|Pandas|Arrow", report._jdf.queryExecution().toString())


@pytest.mark.parametrize("window, least", [(2, 2), (3, 4)])
def test_edge_case_rows(odd_docs, window, least):
    expected = [
        (*r[:2], *CLASHING_NAMES, *r[2:])
        for r in brute_force_deduplicate_chunks(make_edge_case_rows(), window, least)
    ]
    result_df = deduplicate_line_chunks(
        odd_docs.withColumn("n_lines", F.lit("replaced")), window, least
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_removes_duplicate_passage_at_any_line_offset(spark):
    passage = generate_text(1, 40 * 12)
    shifted_rows = [
        (offset, f"{generate_text(offset + 1, offset * 12)}\n{passage}")
        for offset in (1, 2, 3)
    ]
    rows = [(0, passage), *shifted_rows, (9, passage), (10, generate_text(20, 240))]
    results_by_id = {
        row.doc_id: row
        for row in deduplicate_line_chunks(create_documents_df(spark, rows)).collect()
    }
    assert (
        results_by_id[0].text,
        results_by_id[9].text,
        results_by_id[10].n_lines_removed,
    ) == (passage, "", 0)
    for offset, _ in shifted_rows:
        assert results_by_id[offset].n_lines_removed >= 34
        assert results_by_id[offset].text.startswith(
            generate_text(offset + 1, offset * 12)
        )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda lines: F.lit(0))
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nB"), (4, "c\nd")]
    actual = (
        deduplicate_line_chunks(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(actual) == [*rows[:3], (4, "")]


def test_documents_with_many_lines(spark):
    lines = [f"line {number}" for number in range(150_000)]
    rows = [(1, "\n".join(lines[:100_000])), (2, "\n".join(lines[20_000:]))]
    result_df = deduplicate_line_chunks(create_documents_df(spark, rows))
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_deduplicate_chunks(rows)
    )


def test_empty_table(no_docs):
    assert deduplicate_line_chunks(no_docs).collect() == []
