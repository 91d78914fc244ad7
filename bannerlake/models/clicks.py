"""Click probability prediction for impressions."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import MODEL_CUTOFF
from bannerlake.functions.measures import is_click
from bannerlake.functions.times import timestamp_literal
from bannerlake.models.classifier import fit_classifier, with_probability
from bannerlake.operators.dedup import keep_best
from bannerlake.operators.joins import LookupTable
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.tables import IMPRESSIONS
from bannerlake.workspace import run_concurrently, new_folder, save

NUM_FOLDS = 5
# Prior strength: observed click history outweighs the prior once expected clicks exceed this value.
PRIOR_CLICKS = {"campaign_id": 20.0, "banner_id": 8.0, "user_id": 3.0}

_CONTEXT_FEATURES = (
    "placement",
    "device_type",
    "creative_type",
    "size",
    "segment",
    "tariff",
    "on_target",
)
_FEATURES = (*_CONTEXT_FEATURES, *(f"{key}_lift" for key in PRIOR_CLICKS))


def get_labelled_impressions(loaded: Loaded) -> DataFrame:
    """Return deduplicated, timestamped impressions with the label `clicked`.

    Context features come from the duplicate that sorts first, regardless of its click flag. Preferring
    the clicked duplicate, as ingestion does, would leak the label into the features.
    """
    columns = (
        *IMPRESSIONS.repeat_key,
        "campaign_id",
        "placement",
        "device_type",
        "is_clicked",
    )
    records = loaded.records(IMPRESSIONS, timed=True).select(*columns)
    return keep_best(
        records, IMPRESSIONS.repeat_key, clicked=F.bool_or(is_click())
    ).drop("is_clicked")


def _fold_id() -> Column:
    return F.pmod(F.xxhash64(*IMPRESSIONS.repeat_key), F.lit(NUM_FOLDS)).cast("int")


def _compute_click_lifts(impressions: DataFrame) -> dict[str, DataFrame]:
    """Compute the log ratio of observed to expected clicks per campaign, banner and user, shrunk towards 0.

    Each entity gets an array with one out-of-fold lift per fold, followed by the lift over all folds.
    """
    fold_masks = [
        F.col("fold") != held_out_fold for held_out_fold in range(NUM_FOLDS + 1)
    ]
    counts = [
        (F.count_if(mask & F.col("clicked")), F.count_if(mask)) for mask in fold_masks
    ]
    folds_df = impressions.withColumn("fold", _fold_id())
    rates = folds_df.agg(
        *((clicks + 1) / (views + 2) for clicks, views in counts)
    ).first()

    def build_lift_array(key: str) -> Column:
        prior = PRIOR_CLICKS[key]
        lifts = (
            F.log((clicks + prior) / (views * rate + prior))
            for (clicks, views), rate in zip(counts, rates)
        )
        return F.array(*lifts).alias(f"{key}_lifts")

    return {
        key: folds_df.groupBy(key).agg(build_lift_array(key)) for key in PRIOR_CLICKS
    }


def _with_features(
    impressions: DataFrame, lookups: list[LookupTable], held_out_fold: Column
) -> DataFrame:
    # Join broadcastable lookups last to keep their columns out of the shuffles.
    for lookup in sorted(lookups, key=lambda lookup: lookup.fits_in_memory):
        impressions = lookup.attach(impressions, "left")
    features_df = impressions.withColumns(
        {f"{key}_lift": F.get(f"{key}_lifts", held_out_fold) for key in PRIOR_CLICKS}
    )
    return features_df.withColumn(
        "on_target", F.col("segment") == F.col("target_audience_segment")
    )


@dataclass(frozen=True)
class ClickModel:
    """A Spark ML classifier with feature lookup tables (attributes and click lifts) by campaign, banner and user."""

    classifier: PipelineModel
    knowledge: list[LookupTable]

    @classmethod
    def train(
        cls,
        impressions: DataFrame,
        banners: DataFrame,
        profiles: DataFrame,
        cutoff: date,
        path: str,
    ) -> "ClickModel":
        """Train on the rows from `get_labelled_impressions` before `cutoff`, and save the model to `path`.

        Weights are fitted on all training rows using out-of-fold click lifts. A lift that included the
        row's own label would cause target leakage and appear more predictive than it is.
        """
        history = impressions.filter(
            F.col("event_timestamp") < timestamp_literal(cutoff)
        )
        tables = _compute_click_lifts(history)
        attributes = {
            "banner_id": banners.select(
                "banner_id", "creative_type", "size", "target_audience_segment"
            ),
            "user_id": profiles.select("user_id", "segment", "tariff"),
        }
        tables |= {
            key: tables[key].join(attributes_df, key, "full")
            for key, attributes_df in attributes.items()
        }

        def save_lookup(key: str) -> LookupTable:
            return LookupTable(save(tables[key], f"{path}/by_{key}"), key)

        lookups = run_concurrently(impressions.sparkSession, save_lookup, tables)
        train_df = _with_features(history, lookups, _fold_id())
        return cls(
            fit_classifier(train_df, "clicked", _FEATURES, f"{path}/classifier"),
            lookups,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        """Load the model saved at `path`."""
        lookups = [
            LookupTable(spark.read.parquet(f"{path}/by_{key}"), key)
            for key in PRIOR_CLICKS
        ]
        return cls(PipelineModel.load(f"{path}/classifier"), lookups)

    def score(self, impressions: DataFrame) -> DataFrame:
        """Add the predicted click `probability` to each impression."""
        features_df = _with_features(impressions, self.knowledge, F.lit(NUM_FOLDS))
        return with_probability(features_df, self.classifier).select(
            *impressions.columns, "probability"
        )


def click_probability_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = MODEL_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a click model on impressions before `cutoff`; return predictions and labels for the rest."""
    loaded = Loaded(spark, source)
    impressions = save(
        get_labelled_impressions(loaded), new_folder(spark, "served-impressions")
    )
    model_path = model_path or new_folder(spark, "click-model")
    model = ClickModel.train(
        impressions, loaded.banners(), loaded.profiles(), cutoff, model_path
    )
    predictions = model.score(
        impressions.filter(F.col("event_timestamp") >= timestamp_literal(cutoff))
    )
    return predictions.select(
        "banner_id", "user_id", "event_timestamp", "clicked", "probability"
    )
