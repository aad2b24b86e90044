"""Clustering of marker trajectories around diagnosis."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import translate
from cohortloom.learning.features import mean_log_value
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.threads import map_concurrently

# Inclusive day range of each phase, relative to diagnosis.
PHASES = {"level_before": (-180, 0), "level_early": (1, 180), "level_late": (181, 730)}
_N_KMEANS_RUNS = 3


def cluster_courses(
    marker_results: DataFrame, marker: str, seed: int, n_clusters: int = 3
) -> DataFrame:
    """Cluster patients with results in all `PHASES` using k-means on their mean log levels.

    Keeps the lowest-cost model from several initializations, since a single run may converge on outliers.
    ``cluster_id`` starts at 0 and increases with the cluster's overall level.
    """
    days = F.col("days_from_index")
    phase_levels = materialize(
        marker_results.filter(F.col("marker") == marker)
        .groupBy("patient")
        .agg(
            *(
                mean_log_value(days.between(*day_range)).alias(name)
                for name, day_range in PHASES.items()
            )
        )
        .dropna()
    )
    if phase_levels.isEmpty():
        return phase_levels.withColumn("cluster_id", F.lit(0))
    features_df = phase_levels.withColumn("features", array_to_vector(F.array(*PHASES)))
    estimators = (
        KMeans(k=n_clusters, seed=seed + run, maxIter=100, tol=1e-3)
        for run in range(_N_KMEANS_RUNS)
    )
    models = map_concurrently(
        phase_levels.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_sums = [centroid.sum() for centroid in best_model.clusterCenters()]
    ranks = {
        cluster: rank
        for rank, cluster in enumerate(
            sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
        )
    }
    cluster_id = translate(F.col("prediction"), ranks, "int")
    return best_model.transform(features_df).select(
        "patient", *PHASES, cluster_id.alias("cluster_id")
    )
