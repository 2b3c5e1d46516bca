"""Star schema rollups and low-cost approximate aggregates based on sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, RACE
from lapledger.functions.text import has_driver_name
from lapledger.plans.results import sessions_with_weekends
from lapledger.sources.tables import TableProvider

SKETCH_TABLE = "driver_sketches"

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
_SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _rollup_depth(levels: list[str]) -> Column:
    """Return the number of levels a rollup row is grouped by."""
    return (len(levels) - F.bit_count(F.grouping_id())).alias("depth")


def points_rollup(tables: TableProvider) -> DataFrame:
    """Roll up results, distinct drivers, points and DNFs by year, host country and nationality.

    Facts are pre-aggregated by driver, year and host country. Flagging each driver's first row per
    year and overall makes the distinct counts additive, so the rollup runs on a small table.
    """
    years = tables["dim_date"].select("date_key", "year")
    host_countries = tables["dim_circuit"].select("circuit_id_natural", "country")
    nationalities = tables["dim_driver"].select("driver_id_natural", "nationality")
    driver_totals = (
        tables["fact_session_result"]
        .join(years, "date_key")
        .join(host_countries.toDF("circuit_key", "host_country"), "circuit_key")
        .groupBy("year", "host_country", "driver_key")
        .agg(
            F.count("*").alias("results"),
            F.sum("points_scored").alias("points"),
            F.count_if("did_not_finish_flag").alias("dnfs"),
        )
        .join(nationalities.toDF("driver_key", "nationality"), "driver_key")
    )
    levels = ["year", "host_country", "nationality"]
    prev_year = F.lag("year").over(Window.partitionBy("driver_key").orderBy(*levels))
    pre_aggregated = (
        driver_totals.withColumn("year_before", prev_year)
        .groupBy(*levels)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("results", "points", "dnfs")
            ),
            F.count("*").alias("drivers"),
            F.count_if(~F.col("year_before").eqNullSafe(F.col("year"))).alias(
                "new_this_year"
            ),
            F.count_if(F.col("year_before").isNull()).alias("newcomers"),
        )
    )
    distinct_driver_count = (
        F.when(F.grouping("year") == 1, F.sum("newcomers"))
        .when(F.grouping("host_country") == 1, F.sum("new_this_year"))
        .otherwise(F.sum("drivers"))
    )
    totals = pre_aggregated.rollup(*levels).agg(
        _rollup_depth(levels),
        F.sum("results").alias("results"),
        distinct_driver_count.alias("drivers"),
        F.sum("points").cast("decimal(18,2)").alias("total_points"),
        F.sum("dnfs").alias("dnfs"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def build_driver_sketches(raw_results: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of valid driver names per season and event."""
    driver_hash = F.xxhash64(F.length("first_name"), *DRIVER_NAME)
    return (
        raw_results.where(has_driver_name())
        .groupBy("season_year", "event_name")
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(driver_hash, _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_drivers(sketches: DataFrame) -> DataFrame:
    """Merge sketches across loads to estimate distinct drivers per event, season and overall."""
    levels = ["season_year", "event_name"]
    estimates = sketches.rollup(*levels).agg(
        _rollup_depth(levels),
        F.sum("raw_rows").alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_drivers"),
    )
    return estimates.select("depth", *levels, "raw_rows", "approx_drivers")


def estimate_constructor_quartiles(tables: TableProvider) -> DataFrame:
    """Return each constructor's all-time min, max and approximate quartiles of points per race."""
    race_points = (
        tables["session_results"]
        .groupBy("constructor_id", "session_id")
        .agg(F.sum("points_scored").alias("points"))
        .join(sessions_with_weekends(tables, RACE), "session_id", "left_semi")
    )
    quartiles = F.percentile_approx("points", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return race_points.groupBy("constructor_id").agg(
        F.count("*").alias("races"),
        F.min("points").alias("min_points"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        F.max("points").alias("max_points"),
    )
