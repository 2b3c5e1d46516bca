"""Tests of the generic operators against plain Python reference implementations."""

import math
from datetime import date
from decimal import Decimal
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.operators import keyed, measures, ordered
from lapledger.operators.asof import as_of_join
from lapledger.operators.components import with_component
from lapledger.operators.fixed_point import solve_fixed_point
from lapledger.operators.joins import member_pairs, prefilter_by_batch_keys
from lapledger.operators.knapsack import best_subset, prune_dominated_items
from lapledger.operators.neighbours import find_nearest_cheaper
from lapledger.operators.statistics import box_stats, linear_trend
from lapledger.runtime.scratch import materialize
from tests.support import assert_rows, to_row_multiset


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(rows, schema))


def test_latest_per_key_treats_null_date_as_latest_and_breaks_ties_by_max_value(table):
    earlier = date(2024, 1, 1)
    later = date(2025, 1, 1)
    rows = [
        (1, earlier, 5),
        (1, None, 3),
        (1, later, 9),
        (2, later, None),
        (2, later, 4),
        (2, earlier, 8),
    ]
    latest_df = keyed.latest_per_key(
        table(rows, "k int, t date, v int"), ["k"], "t", "v"
    )
    assert_rows(latest_df, [(1, None, 3), (2, later, 4)])


def test_first_per_key_preserves_nulls(table):
    df = table(
        [(None, 2, "b"), (None, 1, None), (7, 3, "c")], "k int, seq int, v string"
    )
    assert_rows(keyed.first_per_key(df, ["k"], "seq"), [(None, 1, None), (7, 3, "c")])


def test_prefilter_keeps_rows_matching_batch_keys_including_nulls(spark, table):
    stored_df = spark.createDataFrame(
        [(n, "a") for n in [*range(50), None]], "n int, s string"
    )
    batch_df = table(
        [(3, "a"), (3, "a"), (9, "a"), (20, "b"), (None, "a")], "n int, s string"
    )
    assert_rows(
        prefilter_by_batch_keys(stored_df, batch_df, ["n", "s"]),
        [(3, "a"), (9, "a"), (None, "a")],
    )
    assert prefilter_by_batch_keys(stored_df, batch_df.limit(0), ["n"]).isEmpty()


def test_member_pairs_emits_each_pair_once_for_skewed_groups(table, either_plan):
    groups = {"crowd": range(30), "duo": range(2), "single": range(1)}
    df = table(
        [(k, m) for k, members in groups.items() for m in members], "k string, m int"
    )
    expected = [
        (k, *pair) for k, members in groups.items() for pair in combinations(members, 2)
    ]
    assert_rows(member_pairs(df, ["k"], "m", df.select("k")), expected)


def test_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(3 * keyed.ID_BUCKETS).toDF("k")
    first_df, second_df = (
        keyed.assign_ids(keys_df.repartition(n), ["k"], "id", 100) for n in (2, 7)
    )
    ids = {row.id for row in first_df.collect()}
    assert len(ids) == keys_df.count() and min(ids) > 100
    assert to_row_multiset(first_df) == to_row_multiset(second_df)


@pytest.mark.parametrize(
    "scan",
    [
        lambda df, keys, order_col, **kwargs: ordered.scan(
            df, keys, [order_col], **kwargs
        ),
        ordered.scan_sequence,
    ],
    ids=["any order", "sequence"],
)
def test_window_measures_match_python_reference(table, either_plan, scan):
    rng = Random(3)
    groups = {
        key: [
            (n, rng.choice([None, -2, 1, 5, n]))
            for n in sorted(rng.sample(seq_range, size))
        ]
        for key, size, seq_range in [
            ("hot", 120, range(-100, 100)),
            ("sparse", 20, range(10**6)),
            ("single", 1, range(5)),
            (None, 15, range(40)),
        ]
    }
    rows = [(key, n, value) for key, group in groups.items() for n, value in group]
    actual_df = scan(
        table(rows, "k string, n bigint, v bigint"),
        ["k"],
        "n",
        position=measures.row_number(),
        total=measures.running_total("v"),
        best=measures.running_max("v"),
        before=measures.lag("v"),
        after=measures.lead("v"),
        recent=measures.trailing_total("v", 7, "bigint"),
    )

    expected = []
    for key, group in groups.items():
        values = [value for _, value in group]
        totals = [0, *accumulate(value or 0 for value in values)]
        for i, (n, value) in enumerate(group, 1):
            running_max = max((v for v in values[:i] if v is not None), default=None)
            lag = [None, *values][i - 1]
            lead = [*values, None][i]
            trailing_total = totals[i] - totals[max(i - 7, 0)]
            expected.append(
                (key, n, value, i, totals[i], running_max, lag, lead, trailing_total)
            )
    assert_rows(actual_df, expected)


def test_skewed_group_is_split_into_bounded_chunks(spark, tiny_tasks):
    df = spark.range(300).withColumn("k", F.least("id", F.lit(200)))
    groups = ordered.ordered_groups(df, ["k"], ["id"])
    assert groups.whole.count() == 200
    assert groups.pieces.groupBy("_piece").count().agg(F.max("count")).first()[0] <= 9


def test_global_row_number_is_continuous_across_chunks(table):
    df = table([(n,) for n in range(100)], "n int")
    numbered_df = ordered.scan(df, [], [-F.col("n")], place=measures.row_number())
    assert_rows(numbered_df, [(n, 100 - n) for n in range(100)])


def test_ranks_leave_gaps_after_many_ties(table, either_plan):
    scores = [9, 7, 7, *[0] * 40, -1, *range(20, 35)]
    df = table([(1, s) for s in scores], "k int, s int")
    ranked_df = df.join(ordered.score_ranks(df, ["k"], ["s"], "r"), ["k", "s"])
    assert_rows(
        ranked_df, [(1, s, 1 + sum(other > s for other in scores)) for s in scores]
    )


def test_as_of_join_matches_latest_change_at_or_before_event_time(table, either_plan):
    change_log = [(1, 10, "a"), (1, 20, "b"), (1, 20, "c"), (1, None, "x")]
    changes_df = table(change_log, "k int, t int, v string")
    value_by_time = {None: None, 9: None, 10: "a", 19: "a", 20: "c", 99: "c"}
    events = [(1, ts, n) for ts in value_by_time for n in range(5)] + [
        (2, 50, 0),
        (None, 50, 0),
    ]
    events_df = table(events, "k int, at int, n int")
    joined_df = as_of_join(events_df, changes_df, ["k"], F.col("at"), "t", "c")
    expected = [(k, ts, value_by_time[ts] if k == 1 else None) for k, ts, _ in events]
    assert_rows(joined_df.select("k", "at", "c.v"), expected)


def test_box_plot_uses_tukey_hinges(table):
    values = [("a", Decimal(v)) for v in (1, 2, 3, 4, 5, 40)] + [
        ("b", Decimal(7)),
        ("b", None),
    ]
    stats_df = box_stats(table(values, "k string, v decimal(5,2)"), ["k"], "v")
    stat_cols = [
        "lower_whisker",
        "lower_hinge",
        "median",
        "upper_hinge",
        "upper_whisker",
        "outliers",
    ]
    assert_rows(
        stats_df.select("k", *stat_cols),
        [("a", 1, 2, 3.5, 5, 5, 1), ("b", 7, 7, 7, 7, 7, 0)],
    )


def test_linear_trend_handles_sloped_flat_and_vertical_lines(table):
    points = {
        "sloped": [(10, 100), (20, 250), (30, 340)],
        "flat": [(1, 0.1), (2, 0.1), (4, 0.1)],
        "vertical": [(0.1, 1), (0.1, 2), (0.1, 7)],
    }
    rows = [(k, float(x), float(y)) for k, pairs in points.items() for x, y in pairs]
    trends_df = (
        table(rows, "k string, x double, y double")
        .groupBy("k")
        .agg(linear_trend("x", "y"))
    )
    assert_rows(
        trends_df.toDF("k", "line").select("k", "line.*"),
        [
            ("sloped", 3, 12.0, -10.0, 48 / 49),
            ("flat", 3, 0.0, 0.1, 1.0),
            ("vertical", 3, None, None, None),
        ],
    )


def test_connected_components_handle_long_chains_and_large_groups(table, either_plan):
    chain = [(link, member) for link in range(60) for member in (link, link + 1)]
    large_group = [(100, member) for member in range(100, 160)]
    df = table([*chain, *large_group, (200, 200)], "g int, m int")
    components_df = (
        with_component(df, ["g"], "m").groupBy("component").agg(F.collect_set("m"))
    )
    members = sorted(sorted(row[1]) for row in components_df.collect())
    assert members == [list(range(61)), list(range(100, 160)), [200]]


def test_fixed_point_converges_on_cycle(table):
    def rotate(df):
        return df.select(
            ((F.col("k") + 1) % 3).alias("k"), (F.col("value") / 2).alias("value")
        )

    constants_df = table([(0, 7.0), (1, 0.0), (2, 0.0)], "k int, constant double")
    assert_rows(
        solve_fixed_point(constants_df, "k", rotate), [(0, 8.0), (1, 4.0), (2, 2.0)]
    )


@settings(deadline=None, max_examples=500)
@given(
    items=st.lists(
        st.tuples(st.integers(-3, 6), st.sampled_from([0, 2, 4, 5, 10, 40])), max_size=9
    ),
    size=st.integers(1, 4),
    budget=st.integers(0, 30),
)
def test_best_subset_matches_brute_force(items, size, budget):
    values, costs = np.array(items, dtype=int).reshape(-1, 2).T
    subsets = map(list, combinations(range(len(items)), size))
    feasible = [subset for subset in subsets if costs[subset].sum() <= budget]
    expected = min(
        feasible, key=lambda s: (-values[s].sum(), costs[s].sum(), s), default=None
    )
    assert best_subset(values, costs, size, budget) == expected


@pytest.mark.parametrize("size", [1, 3])
def test_pruning_keeps_items_with_fewer_dominators_than_subset_size(table, size):
    rng = Random(11)
    items = [(n % 3, n, rng.randrange(-4, 9), rng.randrange(12)) for n in range(150)]
    items += [(None, n, 5, 5) for n in range(6)]

    def count_dominators(key, item_id, value, cost) -> int:
        candidates = ((c, -v, i) for k, i, v, c in items if k == key and v >= value)
        return sum(candidate < (cost, -value, item_id) for candidate in candidates)

    df = table(items, "k int, id int, value int, cost int")
    expected = [row for row in items if count_dominators(*row) < size]
    assert_rows(prune_dominated_items(df, ["k"], "id", "value", "cost", size), expected)


def test_nearest_neighbours_are_within_tolerance_of_exact_search(table):
    rng, tolerance = Random(5), 0.01
    vectors = [(0.0, 0.0)] * 80 + [(40.0, -3.0), (-7.5, 0.2)]
    vectors += [
        (rng.gauss(0, scale), rng.gauss(0, scale)) for scale in [0.01, 0.1, 1] * 60
    ]
    points = [
        (n % 2, n, rng.randrange(40), *vector) for n, vector in enumerate(vectors)
    ]
    df = table(points, "k int, id int, cost int, x double, y double")
    neighbours = find_nearest_cheaper(
        df, ["k"], "id", "cost", ["x", "y"], 3, tolerance
    ).collect()

    for key, item_id, cost, *vector in points:
        distances = {
            p[1]: math.dist(vector, p[3:])
            for p in points
            if p[0] == key and p[2] < cost
        }
        matches = sorted(
            (row for row in neighbours if row.id == item_id),
            key=lambda row: row.match_rank,
        )
        assert (
            len({row.match_item for row in matches})
            == len(matches)
            == min(3, len(distances))
        )
        for row, true_distance in zip(matches, sorted(distances.values())):
            assert row.distance == pytest.approx(distances[row.match_item])
            assert row.distance <= true_distance + tolerance
