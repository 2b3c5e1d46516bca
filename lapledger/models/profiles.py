"""Clustering of driver seasons by points scored, positions gained and DNF rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import safe_divide
from lapledger.models.artifacts import PARAMETER_PLACES, ModelRun
from lapledger.runtime.scratch import materialize

FEATURES = ["avg_points_per_race", "avg_position_change", "dnf_rate"]
MIN_RACES = 5

_SEED = 7
_POINTS_PER_TASK = 250_000


def driver_profile_clusters(
    seasons: DataFrame, run: ModelRun, num_clusters: int = 4
) -> DataFrame:
    """Cluster driver seasons by k-means on standardized features.

    Cluster 0 has the highest average points. Each cluster's feature means are saved as ``centres``.
    """
    profiles = materialize(
        seasons.where(
            (F.col("races_run") >= MIN_RACES) & F.col("avg_position_change").isNotNull()
        )
        .withColumn("dnf_rate", safe_divide(F.col("dnfs"), F.col("races_run")))
        .select("driver_id", "season_year", *FEATURES)
    )
    clustered = profiles.withColumn("nearest", _nearest_centre(profiles, num_clusters))
    centres = (
        clustered.groupBy("nearest")
        .agg(
            F.count("*").alias("rows"),
            *(F.avg(f).cast("double").alias(f) for f in FEATURES),
        )
        .orderBy(F.desc(FEATURES[0]), "nearest")
        .take(num_clusters)
    )
    run.save(
        "centres",
        [
            {
                "cluster_id": cluster_id,
                **{name: centre[name] for name in ("rows", *FEATURES)},
            }
            for cluster_id, centre in enumerate(centres)
        ],
    )
    ranking = F.lit([centre.nearest for centre in centres]).cast("array<bigint>")
    cluster_id = F.array_position(ranking, F.col("nearest")) - 1
    return clustered.select(
        *profiles.columns, cluster_id.cast("int").alias("cluster_id")
    )


def _nearest_centre(profiles: DataFrame, num_clusters: int) -> Column:
    """Fit the cluster centres and return the 1-based index of the nearest one for each row."""
    moments = (
        F.array(F.avg(name).cast("double"), F.stddev_pop(name)) for name in FEATURES
    )
    num_rows, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    scaled_features = [
        (F.col(name).cast("double") - round(mean, PARAMETER_PLACES)) / scale
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if (scale := round(stddev or 0, PARAMETER_PLACES))
    ]
    if not scaled_features:
        return F.lit(1)
    distances = F.array(
        *(
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(scaled_features, centre)
            )
            for centre in _fit_centres(
                profiles, scaled_features, num_rows, num_clusters
            )
        )
    )
    return F.array_position(distances, F.array_min(distances))


def _fit_centres(
    profiles: DataFrame, features: list[Column], num_rows: int, num_clusters: int
) -> list[list]:
    """Fit k-means on deduplicated points, weighted by their counts.

    Partitioning and sort order are fixed because the seeded initialization depends on them.
    """
    points = (
        profiles.groupBy(F.array(*features).alias("point"))
        .count()
        .repartition(1 + num_rows // _POINTS_PER_TASK, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(F.col("point")).alias("features"), "count")
    )
    model = KMeans(
        k=num_clusters, seed=_SEED, weightCol="count", maxIter=100, tol=0.005
    ).fit(points)
    return [
        centre.round(PARAMETER_PLACES).tolist() for centre in model.clusterCenters()
    ]
