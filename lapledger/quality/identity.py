"""Entity resolution audits. The load creates a new driver per spelling and a new team per name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, WEEKEND_KEY
from lapledger.functions.text import (
    driver_name,
    has_no_missing_values,
    match_name,
    one_edit_patterns,
)
from lapledger.operators.components import with_component
from lapledger.operators.joins import (
    join_many_to_many,
    join_aggregate,
    member_pairs,
    resolve_id,
)
from lapledger.operators.measures import lag, row_number
from lapledger.operators.ordered import scan
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import task_count


def duplicate_driver_candidates(drivers: DataFrame) -> DataFrame:
    """Return all driver pairs whose names are within edit distance 1, ignoring case and accents.

    Distinct names are joined on wildcard patterns that only true matches share, so the cost scales
    with the number of matching pairs. Common prefixes and repeated names add no candidates.
    """
    named_drivers = materialize(
        drivers.where(F.col("last_name").isNotNull()).select(
            match_name(driver_name()).alias("name"),
            F.struct("driver_id", "nationality_country_id").alias("driver"),
        )
    )
    names = named_drivers.select("name").distinct()
    hashes = F.transform(
        one_edit_patterns(F.col("name")), lambda pattern: F.xxhash64(pattern)
    )
    patterns = names.repartition(task_count(named_drivers), "name").select(
        F.explode(hashes), "name"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would pick a broadcast.
    fuzzy_matches = materialize(
        patterns.toDF("pattern", "name")
        .join(patterns.toDF("pattern", "other_name").hint("merge"), "pattern")
        .where(F.col("name") != F.col("other_name"))
        .where(F.levenshtein("name", "other_name", 1) == 1)
        .select("name", "other_name")
        .distinct()
        .join(named_drivers.toDF("name", "a"), "name")
    )
    fuzzy_pairs = (
        join_many_to_many(
            fuzzy_matches, named_drivers.toDF("other_name", "b"), ["other_name"]
        )
        .where(F.col("a") < F.col("b"))
        .select("a", "b", F.lit(1).alias("edit_distance"))
    )
    exact_pairs = member_pairs(
        named_drivers, ["name"], "driver", bound=named_drivers.select("name")
    )
    same_nationality = F.col("a.nationality_country_id") == F.col(
        "b.nationality_country_id"
    )
    return fuzzy_pairs.union(exact_pairs.select("a", "b", F.lit(0))).select(
        F.col("a.driver_id").alias("driver_id_a"),
        F.col("b.driver_id").alias("driver_id_b"),
        "edit_distance",
        F.coalesce(same_nationality, F.lit(False)).alias("same_nationality"),
    )


def driver_identity_clusters(raw: DataFrame) -> DataFrame:
    """Cluster feed aliases that share a driver ref or name, and pick a spelling for each cluster.

    The preferred spelling is the most frequently ingested one, with ties broken by first occurrence.
    """
    alias_key = ["driver_ref", *DRIVER_NAME]
    aliases = materialize(
        raw.where(has_no_missing_values(*alias_key))
        .groupBy(*alias_key)
        .agg(
            F.count_distinct("ingest_seq").alias("alias_rows"),
            F.min("ingest_seq").alias("first_seen"),
        )
    )
    clustered = materialize(with_component(aliases, DRIVER_NAME, "driver_ref"))
    preferred = F.min(F.struct(-F.col("alias_rows"), "first_seen", *DRIVER_NAME))
    identities = clustered.groupBy("component").agg(
        F.min("driver_ref").alias("identity_ref"),
        F.count("*").alias("aliases"),
        *(preferred[part].alias(f"preferred_{part}") for part in DRIVER_NAME),
    )
    return join_aggregate(clustered, identities, ["component"]).drop(
        "component", "first_seen"
    )


def team_name_lineage(raw: DataFrame, constructors: DataFrame) -> DataFrame:
    """Return each feed team's name history, numbered chronologically, with stored constructor IDs."""
    weekend = F.struct(*WEEKEND_KEY)
    names = (
        raw.where(has_no_missing_values("team_ref", "team_name"))
        .select("team_ref", "team_name", *WEEKEND_KEY)
        .distinct()
        .groupBy("team_ref", "team_name")
        .agg(
            F.min(weekend).alias("debut"),
            F.max("season_year").alias("last_season"),
            F.count("*").alias("weekends"),
        )
    )
    lineage = scan(
        names,
        ["team_ref"],
        ["debut", "team_name"],
        name_order=row_number(),
        previous_name=lag("team_name"),
    )
    lookup = constructors.withColumnRenamed("constructor_name", "team_name")
    return resolve_id(
        lineage, lookup, ["team_name"], "constructor_id", required=False
    ).select(
        "team_ref",
        "team_name",
        "name_order",
        "previous_name",
        F.col("debut.season_year").alias("first_season"),
        "last_season",
        "weekends",
        "constructor_id",
    )
