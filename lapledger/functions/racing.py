"""Column expressions for race outcomes, session types, positions and value for money."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapledger.domain import OUTCOMES, SESSION_TYPES
from lapledger.functions.numbers import exact_ratio, rounded_ratio


@dataclass(frozen=True)
class StatusRules:
    """The feed's status values for each outcome. Any other value is a retirement."""

    did_not_start: tuple[str, ...] = ("Did not start", "DNS")
    disqualified: tuple[str, ...] = ("Disqualified", "DSQ", "Excluded")
    finished: tuple[str, ...] = ("Finished",)
    lapped_pattern: str = "+%Lap%"


@dataclass(frozen=True)
class ValueTiers:
    """Points-per-million thresholds above which a driver is undervalued or fairly priced."""

    undervalued_above: int = 20
    fair_above: int = 10


def classify_status(status: Column, rules: StatusRules = StatusRules()) -> Column:
    """Classify a free-text status as ``finished``, ``dnf``, ``dsq`` or ``dns``; null if missing."""
    return (
        F.when(
            status.isin(*rules.finished) | status.like(rules.lapped_pattern), "finished"
        )
        .when(status.isin(*rules.did_not_start), "dns")
        .when(status.isin(*rules.disqualified), "dsq")
        .when(status != "", "dnf")
    )


def encode_outcome(outcome: Column) -> Column:
    """Encode an outcome as an int so Spark can use hash aggregation; strings force a sort."""
    return F.array_position(F.lit(OUTCOMES), outcome).cast("int")


def decode_outcome(outcome_code: Column) -> Column:
    """Convert a code from ``encode_outcome`` back to its outcome."""
    return F.try_element_at(F.lit(OUTCOMES), outcome_code)


def finished() -> Column:
    """Check whether a result is a finish; null if the status is missing."""
    return F.col("outcome_status") == "finished"


def is_retirement() -> Column:
    """Check whether a result is a retirement; null if the status is missing."""
    return F.col("outcome_status") == "dnf"


def disqualified() -> Column:
    """Check whether a result is a disqualification; null if the status is missing."""
    return F.col("outcome_status") == "dsq"


def map_session_type(column: str, from_field: str, to_field: str) -> Column:
    """Map one field of a session type to another; null for an unknown type."""
    pairs = [
        F.lit(getattr(session_type, field))
        for session_type in SESSION_TYPES
        for field in (from_field, to_field)
    ]
    return F.try_element_at(F.create_map(*pairs), F.col(column))


def position_difference(later_col: str, earlier_col: str) -> Column:
    """Subtract the earlier position from the later one, casting to int to avoid overflow."""
    return F.col(later_col).cast("int") - F.col(earlier_col).cast("int")


def position_delta() -> Column:
    """Return finish position minus start position; negative means places gained."""
    return position_difference("finish_position", "start_position")


def points_per_million(
    points: Column, price: Column, result_type: DecimalType = DecimalType(6, 2)
) -> Column:
    """Compute points per million of price; null if the price is null or zero."""
    return rounded_ratio(points, price, result_type)


def value_tier(
    points: Column, price: Column, tiers: ValueTiers = ValueTiers()
) -> Column:
    """Assign a tier from the unrounded points per million. A zero price is treated as missing."""
    ratio = exact_ratio(points, price)
    return (
        F.when(ratio > tiers.undervalued_above, "Undervalued")
        .when(ratio > tiers.fair_above, "Fair value")
        .when(price != 0, "Overvalued")
        .otherwise("No price")
    )
