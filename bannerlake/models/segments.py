"""Behavioural segmentation of users."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.functions.measures import totals
from bannerlake.operators.activity import ACTIVITY_COUNTS, build_activity_events
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

NUM_RESTARTS = 4


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, ACTIVITY_COUNTS)))
    )


def user_behaviour_clusters(
    spark: SparkSession, source: Source, clusters: int = 6
) -> DataFrame:
    """Cluster users with k-means on their log-transformed impression, click, install and session counts.

    Most users share the same few small counts, so the model is fitted on distinct points weighted by
    user count. This solves the same problem on far fewer rows, making several random restarts affordable.
    """
    loaded = Loaded(spark, source)
    events = build_activity_events(
        loaded.impressions(), loaded.installs(), loaded.actions()
    )
    counts = events.groupBy("user_id").agg(*totals(*ACTIVITY_COUNTS))
    users, metrics = checkpoint_with_metrics(counts, users=F.count("*"))
    if not metrics["users"]:
        return users.withColumn("cluster_id", F.lit(0))
    points = checkpoint(
        _with_feature_vector(
            users.groupBy(*ACTIVITY_COUNTS)
            .count()
            .sortWithinPartitions(*ACTIVITY_COUNTS)
        )
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters,
            seed=seed,
            weightCol="count",
            predictionCol="cluster_id",
            tol=0.01,
        ).fit(points)

    best_model = min(
        run_concurrently(spark, fit, range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(_with_feature_vector(users)).drop("features")
