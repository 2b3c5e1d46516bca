"""Tests for URL filtering. All URLs are synthetic."""

from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from lapledger.llm.queries import SITE_RULES, url_verdicts
from lapledger.llm.urls import with_url_verdict
from tests.llm.corpus import create_documents_df


def collect_url_verdicts(spark, urls, *rules, **vocabulary):
    return with_url_verdict(
        create_documents_df(spark, zip(urls), "url string"), *rules, **vocabulary
    ).collect()


def test_parses_host_and_path_and_applies_site_rules(spark):
    cases = {
        "https://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/casino": ("example.com", "/EN/casino", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/es/a\nb://c": ("net", "/es/a\nb://c", "net/es/", "block"),
        "http://É.example.net/es": ("É.example.net", "/es", None, "allow"),
        "example.net/fr/casino": ("", "", None, "block"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(spark, cases, SITE_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_report_matches_brute_force_rule_search(spark, small_dir):
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url")
    rows = url_verdicts(spark, small_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        _, host, path, *_ = urlsplit(row.url)
        matching_rules = [rule for rule in SITE_RULES if f".{rule}" in f".{host}{path}"]
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        term_verdict = "block" if row.strict_hits or row.soft_weight >= 2 else "allow"
        assert row.verdict == SITE_RULES.get(row.rule, term_verdict)


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://CASINO777.example/": (["casino"], [], "block"),
        "http://example/%63asino": (["casino"], [], "block"),
        "http://specialist.example/essex-freedom": ([], [], "allow"),
        "http://example/free/free-free": ([], ["free"], "allow"),
        "http://adult.example/education": ([], ["adult"], "allow"),
        "http://example/buy-hot-soup": ([], ["buy", "hot"], "allow"),
        "http://cheap-pills.example/": ([], ["cheap", "pills"], "block"),
        "http://example/"
        + "a/" * 100_000
        + "?q=free_bets": ([], ["bets", "free"], "block"),
    }
    rows = collect_url_verdicts(spark, cases)
    assert {
        row.url: (row.strict_hits, row.soft_hits, row.verdict) for row in rows
    } == cases


def test_custom_and_empty_vocabularies(spark):
    vocabulary = {
        "strict_terms": [],
        "soft_terms": {"Red": 3, "red-wine": 0.1},
        "min_soft_weight": 3,
    }
    assert [
        row.verdict
        for row in collect_url_verdicts(spark, ["red", "red-wine"], **vocabulary)
    ] == ["allow", "block"]
    assert (
        collect_url_verdicts(spark, ["casino"], strict_terms=[], soft_terms={})[
            0
        ].verdict
        == "allow"
    )


def test_longer_host_breaks_rule_length_tie(spark):
    (row,) = collect_url_verdicts(
        spark, ["http://a.org/b/c"], {"org/b/": "block", "a.org/": "allow"}
    )
    assert (row.rule, row.verdict) == ("a.org/", "allow")


def test_handles_deeply_nested_subdomains(spark):
    subdomains = "a." * 1_000_000
    urls = [
        f"http://{subdomains}{domain}/en/"
        for domain in ("example.com", "www.example.com", "org")
    ]
    rules = [row.rule for row in collect_url_verdicts(spark, urls, SITE_RULES)]
    assert rules == ["example.com/en/", "www.example.com/en/", None]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages_df = create_documents_df(
        spark,
        [(None, "x://a", 1, 2)] * 2,
        "page_id long, url string, Host int, row int",
    )
    verdicts_df = with_url_verdict(pages_df)
    assert [tuple(row[:4]) for row in verdicts_df.collect()] == [
        (None, "x://a", 2, "a")
    ] * 2
    assert with_url_verdict(pages_df.where(F.lit(False))).collect() == []


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        collect_url_verdicts(spark, [], {"com/": "maybe"})
