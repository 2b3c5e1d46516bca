"""Exact box plot statistics and least-squares linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero

# Distance from the hinges to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = Decimal("1.5")


def box_stats(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute Tukey box plot statistics of a decimal column for each key.

    Returns ``size``, ``total``, ``median``, ``outliers`` and the lower and upper ``_hinge``,
    ``_fence`` and ``_whisker``. Rows are pre-aggregated by distinct value, so the windows run over
    a histogram instead of every row of a hot key.
    """
    value = F.col(value_col)
    frequency = F.col("copies")
    size = F.col("size")
    key_window = Window.partitionBy(*key)
    histogram = (
        df.where(value.isNotNull())
        .groupBy(*key, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "size": F.sum(frequency).over(key_window),
                "up_to": F.sum(frequency).over(key_window.orderBy(value_col)),
            }
        )
    )

    def median_between(start: Column, end: Column) -> Column:
        """Return the median of the sorted values at positions ``start`` through ``end``."""
        midpoint = (start + end) / 2
        lower, upper = (
            F.min(F.when(F.col("up_to") >= position, value)).over(key_window)
            for position in (F.floor(midpoint), F.ceil(midpoint))
        )
        return (lower + upper) * F.lit(Decimal("0.5"))

    half_size = F.ceil(size / 2)
    fence_offset = (F.col("upper_hinge") - F.col("lower_hinge")) * F.lit(IQR_MULTIPLIER)
    quartiles = {
        "lower_hinge": median_between(F.lit(1), half_size),
        "median": median_between(F.lit(1), size),
        "upper_hinge": median_between(size - half_size + 1, size),
    }
    fences = {
        "lower_fence": F.col("lower_hinge") - fence_offset,
        "upper_fence": F.col("upper_hinge") + fence_offset,
    }
    inlier_value = F.when(~is_outlier(value_col), value)
    return (
        histogram.withColumns(quartiles)
        .withColumns(fences)
        .groupBy(*key, "size", *quartiles, *fences)
        .agg(
            F.sum(value * frequency).alias("total"),
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            coalesce_zero(F.sum(F.when(is_outlier(value_col), frequency))).alias(
                "outliers"
            ),
        )
    )


def is_outlier(value_col: str) -> Column:
    """Check whether a value is strictly outside the fence columns computed by ``box_stats``."""
    return ~F.col(value_col).between(F.col("lower_fence"), F.col("upper_fence"))


def linear_trend(x: str, y: str) -> Column:
    """Aggregate into a struct of ``n_points``, ``slope``, ``intercept`` and ``r_squared``.

    The last three are null with fewer than two distinct x values. Constant columns are detected by
    comparing min and max, because their floating-point variance may not be exactly zero.
    """
    both_non_null = F.col(x).isNotNull() & F.col(y).isNotNull()
    x_varies, y_varies = (
        F.min(F.when(both_non_null, F.col(column)))
        < F.max(F.when(both_non_null, F.col(column)))
        for column in (x, y)
    )
    sxy = F.regr_sxy(y, x)
    slope = F.when(x_varies, F.try_divide(sxy, F.regr_sxx(y, x)))
    r_squared = F.when(y_varies, F.try_divide(slope * sxy, F.regr_syy(y, x))).otherwise(
        1.0
    )
    return F.struct(
        F.regr_count(y, x).alias("n_points"),
        slope.alias("slope"),
        (F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)).alias("intercept"),
        F.when(x_varies, r_squared).alias("r_squared"),
    )


def integer_correlation(x: str, y: str, among: Column) -> Column:
    """Aggregate two integer columns into their Pearson correlation, or null if either is constant.

    The sums are exact, so the result doesn't depend on row order.
    """
    is_included = among & F.col(x).isNotNull() & F.col(y).isNotNull()
    x_value, y_value = (
        F.when(is_included, F.col(column).cast("bigint")) for column in (x, y)
    )

    def co_moment(a: Column, b: Column) -> Column:
        sum_a, sum_b, sum_ab = (
            F.sum(term).cast("decimal(19,0)") for term in (a, b, a * b)
        )
        return (F.count(a) * sum_ab - sum_a * sum_b).cast("double")

    denominator = F.sqrt(co_moment(x_value, x_value) * co_moment(y_value, y_value))
    return F.try_divide(co_moment(x_value, y_value), denominator)
