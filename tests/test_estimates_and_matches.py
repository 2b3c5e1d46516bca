"""Test sketch estimates against exact aggregates and fuzzy name matching against brute force."""

import unicodedata
from bisect import bisect_left, bisect_right
from itertools import combinations

from lapledger.analytics import queries as analytics
from lapledger.analytics import rollups, sql
from lapledger.plans.extract import RAW_TABLE
from lapledger.quality import feed
from lapledger.quality import queries as quality
from lapledger.sources.tables import SourceFolder
from tests.support import assert_rows, run_sql, to_row_multiset


def test_approx_distinct_drivers_are_within_tolerance(spark, data_dir):
    rows = analytics.approx_distinct_drivers(spark, data_dir).collect()
    estimates = {row[:-1]: row.approx_drivers for row in rows}
    exact_rows = run_sql(data_dir, sql.EXACT_DISTINCT_DRIVERS).to_pylist()
    assert len(estimates) == len(exact_rows)
    for *group_key, exact_count in (row.values() for row in exact_rows):
        assert abs(estimates[tuple(group_key)] - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_merged_batch_sketches_match_single_pass_estimates(spark, awkward_dir):
    raw_df = SourceFolder(spark, awkward_dir)[RAW_TABLE]
    early_df, late_df = (
        rollups.build_driver_sketches(raw_df.where(f"ingest_seq {op} 900"))
        for op in ("<", ">=")
    )
    expected_df = rollups.estimate_distinct_drivers(
        rollups.build_driver_sketches(raw_df)
    )
    assert to_row_multiset(
        rollups.estimate_distinct_drivers(early_df.union(late_df))
    ) == to_row_multiset(expected_df)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    summaries = analytics.approx_constructor_quartiles(spark, data_dir).collect()
    points_by_constructor = dict(
        zip(*run_sql(data_dir, sql.SORTED_CONSTRUCTOR_POINTS).to_pydict().values())
    )
    assert len(summaries) == len(points_by_constructor)
    for constructor, race_count, min_points, *quartiles, max_points in summaries:
        points = points_by_constructor[constructor]
        assert (race_count, min_points, max_points) == (
            len(points),
            points[0],
            points[-1],
        )
        assert quartiles == sorted(quartiles)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            ranks = range(
                bisect_left(points, value) + 1, bisect_right(points, value) + 1
            )
            assert any(
                abs(rank - quantile * race_count) <= 0.01 * race_count + 1
                for rank in ranks
            )


def test_clean_and_quarantine_tables_preserve_all_raw_rows(spark, store, awkward_dir):
    raw_df = SourceFolder(spark, awkward_dir)[RAW_TABLE]
    tables = feed.quarantine_uncastable(store, raw_df)
    combined_df = tables[feed.CLEAN_TABLE].unionByName(
        tables[feed.UNCASTABLE_TABLE].drop("problems")
    )
    assert (
        combined_df.count() == raw_df.count()
        and combined_df.exceptAll(raw_df).isEmpty()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_duplicate_driver_candidates_match_pairwise_comparison(spark, data_dir):
    def normalize_name(driver) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", f"{driver.first_name} {driver.last_name}"
        )
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return " ".join(unaccented.lower().split())

    drivers_df = SourceFolder(spark, data_dir)["drivers"].dropna(subset="last_name")
    expected = []
    for a, b in combinations(drivers_df.orderBy("driver_id").collect(), 2):
        if (distance := edit_distance(normalize_name(a), normalize_name(b))) <= 1:
            country_id = a.nationality_country_id
            same_country = (
                country_id is not None and country_id == b.nationality_country_id
            )
            expected.append((a.driver_id, b.driver_id, distance, same_country))
    assert expected
    assert_rows(quality.duplicate_driver_candidates(spark, data_dir), expected)
