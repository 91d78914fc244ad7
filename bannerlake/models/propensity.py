"""Install propensity and churn risk models with a one-month prediction horizon.

Each model trains on user snapshots from a month before the cutoff, labelled with that month's outcomes,
then scores the snapshots at the cutoff. No data from the cutoff onwards leaks into the predictions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import MODEL_CUTOFF
from bannerlake.functions.measures import total
from bannerlake.functions.times import timestamp_literal
from bannerlake.models.classifier import fit_classifier, with_probability
from bannerlake.operators.activity import build_activity_events
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.workspace import checkpoint, new_folder

LOOK_BACK_DAYS = (3, 30)


def _with_as_of_dates(df: DataFrame, cutoff: date) -> DataFrame:
    """Explode each row into two `as_of` dates: one month before `cutoff` for training, and `cutoff` for scoring."""
    return df.withColumn(
        "as_of", F.explode(F.array(F.add_months(F.lit(cutoff), -1), F.lit(cutoff)))
    )


def _is_within_next_month(day: Column) -> Column:
    return F.coalesce(day < F.add_months("as_of", 1), F.lit(False))


def _build_activity_features(
    events: DataFrame, count_cols: Sequence[str], cutoff: date
) -> tuple[DataFrame, list[str]]:
    """Return log1p counts per lookback window for users with an event before `as_of`, and the feature column names."""
    age_days = F.datediff("as_of", F.col("time").cast("date"))
    features = {
        f"{name}_{days}d": F.log1p(total(F.when(age_days <= days, F.col(name))))
        for name in count_cols
        for days in LOOK_BACK_DAYS
    }
    history = _with_as_of_dates(
        events.filter(F.col("time") < timestamp_literal(cutoff)), cutoff
    ).filter(age_days > 0)
    activity = history.groupBy("user_id", "as_of").agg(
        *(expr.alias(name) for name, expr in features.items())
    )
    return activity, list(features)


def _train_and_score(
    df: DataFrame,
    label_col: str,
    feature_cols: list[str],
    cutoff: date,
    path: str | None,
) -> DataFrame:
    path = path or new_folder(df.sparkSession, f"{label_col}-model")
    df = checkpoint(df.select("user_id", "as_of", label_col, *feature_cols))
    classifier = fit_classifier(
        df.filter(F.col("as_of") < cutoff), label_col, feature_cols, path
    )
    return with_probability(df.filter(F.col("as_of") == cutoff), classifier).select(
        "user_id", label_col, "probability"
    )


def install_propensity_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = MODEL_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return the one-month install probability and actual outcome for each viewer with no install before `cutoff`."""
    loaded = Loaded(spark, source)
    install_date = F.col("install_timestamp").cast("date")
    activity, feature_cols = _build_activity_features(
        build_activity_events(loaded.impressions()), ["impressions", "clicked"], cutoff
    )
    viewers = (
        activity.join(loaded.first_installs(), "user_id", "left")
        .filter(install_date.isNull() | (install_date >= F.col("as_of")))
        .join(loaded.profiles(), "user_id", "left")
        .withColumn("installed", _is_within_next_month(install_date))
    )
    return _train_and_score(
        viewers, "installed", ["segment", "tariff", *feature_cols], cutoff, model_path
    )


def churn_risk_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = MODEL_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return the one-month churn (contract end) probability and actual outcome for each subscriber at `cutoff`."""
    loaded = Loaded(spark, source)
    as_of = F.col("as_of")
    end_date = F.col("date_end")
    events = build_activity_events(
        impressions=loaded.impressions(), actions=loaded.actions()
    )
    activity, feature_cols = _build_activity_features(
        events, ["impressions", "clicked", "sessions"], cutoff
    )
    tenure_days = F.datediff(as_of, "date_create")
    tenure = {
        "tenure": F.log(tenure_days / 365),
        "tenure_band": F.floor(F.log2(tenure_days)).cast("string"),
    }
    subscribers = (
        _with_as_of_dates(loaded.profiles(), cutoff)
        .filter((tenure_days > 0) & (end_date.isNull() | (end_date >= as_of)))
        .join(activity, ["user_id", "as_of"], "left")
        .withColumns({"churned": _is_within_next_month(end_date), **tenure})
    )
    return _train_and_score(
        subscribers,
        "churned",
        ["segment", "tariff", *tenure, *feature_cols],
        cutoff,
        model_path,
    )
