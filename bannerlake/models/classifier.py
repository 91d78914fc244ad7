"""Logistic regression shared by the click, install and churn models."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.operators.joins import union_all
from bannerlake.workspace import checkpoint_with_metrics, create_local_df

NUM_HASHED_FEATURES = 4096
# The inverse variance of the Gaussian prior on every weight.
PRIOR_PRECISION = 8.0
MIN_PROBABILITY = 1e-6
# Each optimiser iteration is a Spark job, so coalesce small training sets to reduce task overhead.
MIN_EXAMPLES_PER_TASK = 40_000


def fit_classifier(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str], path: str
) -> PipelineModel:
    """Fit a classifier for the boolean `label_col` on numeric and string features, save it to `path` and return it.

    Feature hashing gives a fixed-size model that needs no vocabulary and accepts null or unseen values.
    One null-feature example per class acts as a prior and allows fitting when the data lacks a class.
    """
    prior_df = create_local_df(
        train_df.sparkSession, [(0.0,), (1.0,)], "label double"
    ).coalesce(1)
    labelled_df = union_all(
        [
            train_df.select(
                F.col(label_col).cast("double").alias("label"), *feature_cols
            ),
            prior_df,
        ]
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    hashed_df = hasher.transform(labelled_df).select("label", "features")
    hashed_df, metrics = checkpoint_with_metrics(hashed_df, examples=F.count("*"))
    reg_param = PRIOR_PRECISION / metrics["examples"]
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-5
    )
    num_partitions = math.ceil(metrics["examples"] / MIN_EXAMPLES_PER_TASK)
    PipelineModel([hasher, regression.fit(hashed_df.coalesce(num_partitions))]).save(
        path
    )
    # Reload the model to drop its reference to the training session, which cannot be serialised to executors.
    return PipelineModel.load(path)


def with_probability(df: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add the positive-class `probability`, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return classifier.transform(df).select(*df.columns, clipped.alias("probability"))
