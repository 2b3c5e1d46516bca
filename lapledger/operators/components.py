"""Connected components of the graph formed by shared group membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import join_aggregate
from lapledger.runtime.scratch import materialize


def with_component(
    df: DataFrame, group_key: Sequence[str], member_column: str
) -> DataFrame:
    """Add a ``component`` label shared by members that are transitively connected through groups.

    Each member gets an edge only to its group's minimum member, which avoids generating all pairs
    in a large group. Keys must not be null, and ``df`` should be cheap to rescan.
    """
    hubs = df.groupBy(*group_key).agg(F.min(member_column).alias("_hub"))
    labels = component_labels(
        join_aggregate(df, hubs, group_key).select(member_column, "_hub")
    )
    labelled = df.join(
        materialize(labels).toDF(member_column, "component"), member_column, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", member_column))


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its component ``label``, given a two-column edge list.

    Applies randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020) until no edges remain. This takes a logarithmic number of iterations regardless
    of graph diameter, each with one aggregation and two joins over a shrinking table.
    """
    contractions: list[DataFrame] = []
    edges = materialize(_distinct_links(edges, *edges.columns))
    while not contractions or not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(contractions)))
        contracted = edges.join(leaders.toDF("low", "one"), "low")
        contracted = contracted.join(leaders.toDF("high", "other"), "high")
        edges = materialize(_distinct_links(contracted, "one", "other"))
        contractions.append(leaders)
    labels = contractions.pop().toDF("node", "label")
    for leaders in reversed(contractions):
        joined = leaders.join(labels.toDF("leader", "label"), "leader", "left")
        labels = joined.select("node", F.coalesce("label", "leader").alias("label"))
    return labels


def _distinct_links(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = [F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")]
    return edges.where(F.col(src) != F.col(dst)).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each ``node``'s ``leader`` from itself and its neighbours by lowest seeded hash."""
    priorities = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("low", "high")
    ]
    endpoints = F.explode(F.array("low", "high")).alias("node")
    candidates = edges.select(endpoints, F.least(*priorities).alias("ticket"))
    return candidates.groupBy("node").agg(F.min("ticket")["node"].alias("leader"))
