"""Physical plan properties that affect performance on large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapledger.analytics import queries as analytics
from lapledger.fantasy import queries as fantasy
from lapledger.operators.joins import join_aggregate
from lapledger.operators.measures import row_number
from lapledger.operators.ordered import scan_sequence
from lapledger.plans import queries as plans
from lapledger.quality import queries as quality
from lapledger.runtime.session import session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        plans.driver_value,
        plans.driver_recent_form,
        plans.constructor_consistency,
        quality.duplicate_driver_candidates,
        analytics.value_at_race_time,
        fantasy.value_frontier,
        fantasy.similar_cheaper_drivers,
    ],
)
def test_no_forced_broadcast_cross_join_python_udf_or_single_partition(
    spark, small_dir, plan_of, query
):
    with session_settings(spark, NO_BROADCASTS):
        plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "Broadcast|Cartesian|BatchEvalPython|Exchange SinglePartition", plan
    )


def test_recent_form_pushes_down_filters_and_prunes_columns(
    spark, small_dir, either_plan, plan_of
):
    plan = plan_of(
        plans.driver_recent_form(spark, small_dir).where("season_year = 2025")
    )
    assert "EqualTo(season_year,2025)" in plan
    assert "total_laps_completed" not in plan


def test_top_picks_are_limited_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(fantasy.top_value_picks(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_join_aggregate_supports_aqe_skew_join(spark, tiny_tasks, plan_of):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "id"
    )
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCASTS | skew_join_config):
        joined_df = join_aggregate(df, df.groupBy("k").count(), ["k"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_scan_sequence_spreads_skewed_key_across_partitions(spark, tiny_tasks):
    df = spark.range(400).selectExpr("id div 1000 AS k", "id").repartition(4, "k")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = scan_sequence(df, ["k"], "id", place=row_number())
        rows = numbered_df.select(
            "place", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.place for row in rows) == list(range(1, 401))
    assert max(Counter(row.task for row in rows).values()) < 200
