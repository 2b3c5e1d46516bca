"""Deduplicate drivers that were loaded under different spellings of the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME
from lapledger.functions.numbers import coalesce_zero
from lapledger.functions.text import driver_name, match_name, one_edit_patterns
from lapledger.operators.components import with_component
from lapledger.operators.joins import join_aggregate
from lapledger.operators.keyed import union_all
from lapledger.operators.sieves import (
    left_join_sparse,
    split_by_keys,
    split_candidate_duplicates,
)
from lapledger.plans.filing import RESULTS_TABLE, replace_results
from lapledger.runtime.scratch import materialize, scratch_scope
from lapledger.runtime.session import run_concurrently
from lapledger.runtime.sizing import bounded_tasks
from lapledger.sources.store import Snapshot, Store

MERGE_MAP_TABLE = "merged_drivers"
DISCARDED_RESULTS_TABLE = "results_set_aside"
PRICES_TABLE = "driver_price_changes"

_PATTERNS_PER_NAME = 30


def merge_duplicate_drivers(
    store: Store, established_drivers: DataFrame | None = None
) -> Snapshot:
    """Merge drivers of the same nationality whose names fuzzy-match transitively, in one commit.

    Within a group, ``established_drivers`` (all drivers by default) rank first, by id. The rest
    rank by descending result count, then by name. The top-ranked driver survives, and the group's
    results and prices are reassigned to it. If several members have a result in the same session,
    the highest-ranked member's result is kept and the rest move to ``DISCARDED_RESULTS_TABLE``.
    ``MERGE_MAP_TABLE`` maps each merged id to its survivor.

    The merge is idempotent, but loading a merged spelling again creates a new driver.
    """
    txn = store.begin()
    drivers = txn["drivers"]
    results = txn[RESULTS_TABLE]
    prices = txn[PRICES_TABLE]
    with scratch_scope(store.spark), bounded_tasks(results):
        members = _find_duplicate_members(
            drivers,
            results,
            drivers if established_drivers is None else established_drivers,
        )
        merge_map = members.where(F.col("driver_id") != F.col("survivor_id")).drop(
            "rank"
        )
        dedup_key = ["session_id", "survivor_id"]
        candidates, unaffected = split_by_keys(results, members, ["driver_id"])
        member_results = materialize(candidates.join(members, "driver_id"))
        best_ranks = member_results.groupBy(*dedup_key).agg(
            F.min("rank").alias("first")
        )
        member_results, is_top_ranked = join_aggregate(
            member_results, best_ranks, dedup_key
        ), F.col("rank") == F.col("first")

        def remap_driver_ids(df: DataFrame, target_df: DataFrame) -> DataFrame:
            survivor_id = F.coalesce("survivor_id", "driver_id")
            return df.withColumn("driver_id", survivor_id).select(target_df.columns)

        unchanged_results = candidates.join(
            members, "driver_id", "left_anti"
        ).unionByName(unaffected)
        retained_results = remap_driver_ids(
            member_results.where(is_top_ranked), results
        ).unionByName(unchanged_results)
        discarded_results = member_results.where(~is_top_ranked).select(
            *results.columns, "survivor_id"
        )
        writes = [
            lambda: txn.replace(
                "drivers", drivers.join(merge_map, "driver_id", "left_anti")
            ),
            lambda: replace_results(txn, retained_results),
            lambda: txn.replace(
                PRICES_TABLE,
                remap_driver_ids(
                    left_join_sparse(prices, merge_map, ["driver_id"]), prices
                ),
            ),
            lambda: txn.append(DISCARDED_RESULTS_TABLE, discarded_results),
            lambda: txn.append(MERGE_MAP_TABLE, merge_map),
        ]
        run_concurrently(store.spark, lambda write: write(), writes)
    return txn.commit()


def merge_summary(snapshot: Snapshot, established_drivers: DataFrame) -> DataFrame:
    """Return the group size and post-merge totals for each surviving driver."""
    one = F.lit(1)
    survivor_id = F.col("survivor_id").alias("driver_id")
    labeled_dfs = [
        snapshot[MERGE_MAP_TABLE].select(survivor_id, F.lit("folded").alias("kind")),
        snapshot[DISCARDED_RESULTS_TABLE].select(
            survivor_id, F.lit("set_aside").alias("kind")
        ),
        snapshot[PRICES_TABLE].select("driver_id", F.lit("price").alias("kind")),
    ]
    pivoted = (
        union_all(labeled_dfs)
        .groupBy("driver_id")
        .pivot("kind", ["folded", "set_aside", "price"])
    )
    results = snapshot[RESULTS_TABLE].groupBy("driver_id")
    results = results.agg(
        F.count(one).alias("results"), F.sum("points_scored").alias("points")
    )
    stored_ids = established_drivers.select(
        "driver_id", F.col("driver_id").alias("stored_driver_id")
    )
    return (
        snapshot["drivers"]
        .join(stored_ids, "driver_id", "left")
        .join(pivoted.count(), "driver_id", "left")
        .join(results, "driver_id", "left")
        .select(
            "stored_driver_id",
            *DRIVER_NAME,
            (coalesce_zero(F.col("folded")) + 1).alias("members"),
            coalesce_zero(F.col("results")).alias("results"),
            coalesce_zero(F.col("points")).cast("decimal(15,2)").alias("total_points"),
            coalesce_zero(F.col("set_aside")).alias("results_set_aside"),
            coalesce_zero(F.col("price")).alias("price_changes"),
        )
    )


def _find_duplicate_members(
    drivers: DataFrame, results: DataFrame, established_drivers: DataFrame
) -> DataFrame:
    """Return ``driver_id``, ``rank`` and ``survivor_id`` for each driver in a duplicate group.

    Names that share a wildcard pattern are all within one edit of each other, which avoids a
    pairwise join however many names match. Patterns unique to one name are filtered out early.
    """
    match_key = ["nationality_country_id", "pattern"]
    named_drivers = drivers.dropna(subset=["last_name", "nationality_country_id"])
    named_drivers = named_drivers.withColumn("name", match_name(driver_name()))
    patterns = named_drivers.withColumn(
        "pattern", F.explode(one_edit_patterns(F.col("name")))
    )
    with bounded_tasks(drivers, _PATTERNS_PER_NAME):
        candidates = materialize(
            split_candidate_duplicates(
                materialize(patterns.select("driver_id", *match_key)), match_key
            )[0]
        )
    components = with_component(candidates, match_key, "driver_id")
    seniority = established_drivers.select(
        "driver_id", F.col("driver_id").alias("seniority")
    )
    rank_columns = [
        F.col("seniority").isNull(),
        "seniority",
        -coalesce_zero(F.col("count")),
        *DRIVER_NAME,
    ]
    ranked = materialize(
        drivers.join(
            components.select("driver_id", "component").distinct(), "driver_id"
        )
        .join(seniority, "driver_id", "left")
        .join(results.groupBy("driver_id").count(), "driver_id", "left")
        .select(
            "driver_id", "component", F.struct(*rank_columns, "driver_id").alias("rank")
        )
    )
    survivors = (
        ranked.groupBy("component")
        .agg(
            F.min("rank")["driver_id"].alias("survivor_id"), F.count("*").alias("size")
        )
        .where(F.col("size") > 1)
    )
    return materialize(
        join_aggregate(ranked, survivors, ["component"]).drop("component", "size")
    )
