"""Driver Elo ratings, computed from head-to-head race results.

Ratings are updated at the end of each calendar month. In a race of n drivers, a driver gains
``K_FACTOR / (n - 1)`` times the difference between the number of opponents beaten (a tie counts as
half) and the number expected from the ratings at the start of the month.

Each month runs as one job. Updated ratings are partitioned by the month of the driver's next race,
so each job reads and writes only the ratings of drivers who race that month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.models.fields import with_field_counts
from lapledger.operators.joins import join_aggregate
from lapledger.runtime.scratch import materialize, scratch_dir
from lapledger.runtime.sizing import MAX_TASKS, bounded_tasks, max_paired_rows

START_RATING = 1500.0
K_FACTOR = 32
# A lead of this many rating points makes a win ten times as likely as a loss.
RATING_SCALE = 400

# Sentinel partition value for the ratings of drivers with no further races.
_NO_MONTH = -(2**31)
_RATINGS_SCHEMA = "driver_id bigint, races bigint, rating double, peak_rating double"


def driver_elo_ratings(results: DataFrame) -> DataFrame:
    """Compute each driver's rated ``races``, final ``rating`` and month-end ``peak_rating``."""
    with bounded_tasks(results):
        return _update_ratings_by_month(_prepare_monthly_entries(results))


def _update_ratings_by_month(entries: DataFrame) -> DataFrame:
    spark = entries.sparkSession
    ratings_dir = scratch_dir(spark, "ratings")

    def write_ratings(ratings: DataFrame) -> None:
        ratings.write.parquet(ratings_dir, mode="append", partitionBy="due")

    def read_ratings(month: int) -> DataFrame:
        return spark.read.schema(_RATINGS_SCHEMA).parquet(f"{ratings_dir}/due={month}")

    months = sorted(entries.groupBy("month").agg(F.max("field")).collect())
    if not months:
        return spark.createDataFrame([], _RATINGS_SCHEMA)
    initial = F.lit(START_RATING)
    debuts = entries.groupBy("driver_id").agg(F.min("month").alias("due"))
    write_ratings(
        debuts.withColumns(
            {
                "races": F.lit(0).cast("bigint"),
                "rating": initial,
                "peak_rating": initial,
            }
        )
    )
    new_rating = F.first("rating") + F.sum("gain")
    month_end_aggs = [
        (F.first("races") + F.count_if(F.col("rival_block") == F.col("block"))).alias(
            "races"
        ),
        new_rating.alias("rating"),
        F.greatest(F.first("peak_rating"), new_rating).alias("peak_rating"),
    ]
    for month, max_field_size in months:
        rated = entries.where(F.col("month") == month).join(
            read_ratings(month), "driver_id"
        )
        write_ratings(
            compute_rating_gains(rated, max_field_size)
            .groupBy("driver_id", "due")
            .agg(*month_end_aggs)
        )
    return read_ratings(_NO_MONTH)


def compute_rating_gains(rated_entries: DataFrame, max_field_size: int) -> DataFrame:
    """Return one row per entry and opponent block, with the rating ``gain`` against that block.

    A typical race fits in one block. In larger races, each pair of blocks gets its own partition
    key to distribute the comparisons across tasks. Both the actual and the expected score include
    a self-comparison, which counts as a tie.
    """
    block_size = max_paired_rows(rated_entries.sparkSession)
    field_size = F.col("field")
    num_blocks = F.ceil(field_size / block_size)
    block_columns = ["block", "rival_block"]
    entries = (
        rated_entries.withColumn("block", F.pmod(F.hash("driver_id"), num_blocks))
        .withColumn("rival_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least(*block_columns), "high": F.greatest(*block_columns)}
        )
    )
    partition_key = ["session_id", "low", "high"]
    if max_field_size > block_size:
        entries = entries.repartition(
            min((max_field_size // block_size + 1) ** 2, MAX_TASKS), *partition_key
        )

    def collect_ratings(side: str) -> Column:
        block_rating = F.when(F.col("block") == F.col(side), F.col("rating"))
        return F.collect_list(block_rating).over(Window.partitionBy(*partition_key))

    def add_win_probability(acc: Column, rival_rating: Column) -> Column:
        return acc + 1 / (
            1 + F.pow(10, (rival_rating - F.col("rating")) / RATING_SCALE)
        )

    rivals = F.when(
        F.col("rival_block") == F.col("low"), collect_ratings("low")
    ).otherwise(collect_ratings("high"))
    expected_score = F.aggregate("rivals", F.lit(0.0), add_win_probability)
    actual_score = (field_size + F.col("beat") - F.col("lost_to")) / 2
    gain = (
        K_FACTOR
        * (actual_score * F.size("rivals") / field_size - expected_score)
        / (field_size - 1)
    )
    return entries.withColumn("rivals", rivals).withColumn("gain", gain)


def _prepare_monthly_entries(results: DataFrame) -> DataFrame:
    """Partition the results to rate by ``month``, adding each driver's next race month as ``due``."""
    start_time = F.col("start_datetime")
    valid_results = results.dropna(subset=["finish_position", "start_datetime"]).select(
        "session_id",
        "driver_id",
        "finish_position",
        (F.year(start_time) * 12 + F.month(start_time)).alias("month"),
    )
    entries = materialize(with_field_counts(valid_results).where(F.col("field") > 1))
    next_month = F.lead("month", 1, _NO_MONTH).over(
        Window.partitionBy("driver_id").orderBy("month")
    )
    driver_months = (
        entries.select("driver_id", "month").distinct().withColumn("due", next_month)
    )
    joined = join_aggregate(entries, driver_months, ["driver_id", "month"])
    return materialize(joined.hint("rebalance", "month"), partition_by="month")
