"""Edge-case tests for column expressions, with ANSI mode enabled and disabled."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapledger.functions import dates, numbers, racing, text
from lapledger.runtime.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that checks a column expression against ``(*inputs, expected)`` cases."""

    def assert_expression(
        expression, input_types: list[str], cases: list[tuple]
    ) -> None:
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(input_types)
        )
        input_df = spark.createDataFrame(
            [case[:-1] for case in cases], schema
        ).coalesce(1)
        results = input_df.select(expression(*map(F.col, input_df.columns))).collect()
        assert [row[0] for row in results] == [case[-1] for case in cases]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_parse_smallint_accepts_only_in_range_ascii_integers(check):
    valid_cases = [
        ("44", 44),
        (" 7 ", 7),
        ("007", 7),
        ("+8", 8),
        ("-32768", -32768),
        ("0" * 40 + "5", 5),
    ]
    invalid_inputs = [
        "",
        "nan",
        "4.0",
        "70000",
        "9" * 30,
        "7\n",
        "\t7",
        "٧",
        "- 7",
        None,
    ]
    check(
        numbers.parse_smallint,
        ["string"],
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_positions_are_rounded_half_to_even(check):
    valid_cases = [(2.5, 2), (3.5, 4), (-32768.5, -32768), (32767.49, 32767)]
    invalid_inputs = [32767.5, math.nan, math.inf, -math.inf, None]
    check(
        numbers.round_to_smallint,
        ["double"],
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_points_are_rounded_half_away_from_zero(check):
    valid_cases = [
        (0.125, Decimal("0.13")),
        (-0.125, Decimal("-0.13")),
        (999.994, Decimal("999.99")),
    ]
    invalid_inputs = [999.995, -1000.0, math.nan, math.inf, None]
    check(
        numbers.round_to_points,
        ["double"],
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_durations_preserve_nanosecond_precision(check):
    cases = [
        (5504742000001, Decimal("5504.742000001")),
        (2**63 - 1, Decimal("9223372036.854775807")),
        (-(2**63), None),
        (None, None),
    ]
    check(numbers.nanos_to_seconds, ["bigint"], cases)


def test_statuses_map_to_four_outcomes(check):
    statuses_by_outcome = {
        None: [None, ""],
        "dns": ["Did not start", "DNS"],
        "dsq": ["Disqualified", "DSQ", "Excluded"],
        "finished": ["Finished", "+1 Lap", "+2 Laps", "+\nLap"],
        "dnf": ["Engine", "Lapped", "finished", "Finished ", "nan", " +1 Lap"],
    }
    cases = [
        (status, outcome)
        for outcome, statuses in statuses_by_outcome.items()
        for status in statuses
    ]
    check(racing.classify_status, ["string"], cases)


def test_status_rules_can_be_extended(check):
    rules = racing.StatusRules(finished=("Finished", "Lapped"))
    cases = [("Lapped", "finished")]
    check(lambda status: racing.classify_status(status, rules), ["string"], cases)


def test_value_tiers_use_unrounded_ratio(check):
    def compute_ratio_and_tier(points, price):
        points = points.cast("decimal(15,2)")
        price = price.cast("decimal(5,2)")
        ratio = racing.points_per_million(points, price).cast("string")
        return F.struct(ratio, racing.value_tier(points, price))

    cases = [
        ("200.04", "10", ("20.00", "Undervalued")),
        ("200", "10", ("20.00", "Fair value")),
        ("100", "10", ("10.00", "Overvalued")),
        ("-10.05", "10", ("-1.01", "Overvalued")),
        ("300", "0.01", (None, "Undervalued")),
        ("100", "0", (None, "No price")),
        ("100", None, (None, "No price")),
    ]
    check(compute_ratio_and_tier, ["string", "string"], cases)


def test_calendar_attributes(check):
    def get_calendar_attributes(day):
        names = dates.calendar_names(day).values()
        return F.struct(dates.date_key(day), *names, dates.is_weekend(day))

    cases = [
        (date(2024, 5, 5), (20240505, "Sunday   ", "May      ", True)),
        (date(2025, 9, 5), (20250905, "Friday   ", "September", False)),
        (None, (None, None, None, None)),
    ]
    check(get_calendar_attributes, ["date"], cases)


def test_periods_are_epoch_aligned_before_and_after_1970(check):
    cases = [
        ("1970-01-28 23:59:59.999999", "1970-01-01 00:00:00"),
        ("1970-01-29 00:00:00", "1970-01-29 00:00:00"),
        ("1969-12-31 23:59:59", "1969-12-04 00:00:00"),
    ]

    def get_period_start(timestamp):
        return dates.period_start(timestamp.cast("timestamp_ntz"), 28).cast("string")

    check(get_period_start, ["string"], cases)


def test_match_name_normalizes_case_accents_and_whitespace(check):
    cases = [(" Åna \t VÉLO ", "ana velo"), ("Åna ﬁn", "ana fin"), (None, None)]
    check(text.match_name, ["string"], cases)
