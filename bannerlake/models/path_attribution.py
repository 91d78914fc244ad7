"""Markov chain install attribution using removal effects (Anderl, Becker, von Wangenheim and Schumann, 2016)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.functions.measures import total
from bannerlake.operators.joins import LookupTable, union_all
from bannerlake.operators.markov import removal_effects
from bannerlake.operators.timeline import with_lag
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.workspace import checkpoint_with_metrics

# Campaign states are prefixed so that campaign ids cannot collide with the start and installed states.
_START = "start"
_INSTALLED = "installed"
_CAMPAIGN = "campaign "
NEGLIGIBLE_EFFECT = 1e-9


def _build_path_events(loaded: Loaded) -> DataFrame:
    """Return each user's campaign impressions up to their first install, plus that install, as `target` states."""
    installs = LookupTable(loaded.first_installs(), "user_id")
    shown_at = F.col("event_timestamp")
    installed_at = F.col("install_timestamp")

    def filter_pre_install(df: DataFrame) -> DataFrame:
        is_pre_install = installed_at.isNull() | (shown_at <= installed_at)
        return installs.attach(df, "left").filter(is_pre_install).select(*df.columns)

    touches = loaded.campaign_impressions(timed=True, only=filter_pre_install)
    return union_all(
        [
            touches.select(
                "user_id",
                shown_at,
                "banner_id",
                F.concat(F.lit(_CAMPAIGN), "campaign_id").alias("target"),
            ),
            installs.table.select(
                "user_id",
                installed_at.alias("event_timestamp"),
                F.lit(_INSTALLED).alias("target"),
            ),
        ]
    )


def _count_transitions_and_paths(events: DataFrame) -> DataFrame:
    """Count transitions (`steps`) per `source` and `target`. Null-source rows count the `paths` containing the target.

    Installs with no preceding impression are excluded.
    """
    flagged_events = events.withColumn("is_install", F.col("target") == _INSTALLED)
    order_by = ["event_timestamp", "is_install", F.asc_nulls_last("banner_id")]
    return (
        with_lag(flagged_events, ["user_id"], order_by, "target", "source")
        .filter(F.col("source").isNotNull() | ~F.col("is_install"))
        .fillna({"source": _START})
        .groupingSets(
            [["target", "source"], ["target", "user_id"]], "target", "source", "user_id"
        )
        .count()
        .groupBy("source", "target")
        .agg(F.sum("count").alias("steps"), F.count("user_id").alias("paths"))
    )


def _compute_transition_probabilities(
    transitions: DataFrame, num_paths: int
) -> DataFrame:
    # A campaign's outgoing count equals its incoming count, including the implicit exits of non-converting paths.
    outgoing_counts = transitions.groupBy(F.col("target").alias("source")).agg(
        F.sum("steps").alias("departures")
    )
    probability = F.col("steps") / F.coalesce("departures", F.lit(num_paths))
    return transitions.join(outgoing_counts, "source", "left").select(
        "source", "target", probability.alias("chance")
    )


def markov_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute installs to campaigns by removal effect: the drop in install probability when a campaign is removed.

    User paths are aggregated into transition counts between campaigns, which define a first-order Markov chain.
    """
    source_state = F.col("source")
    target_state = F.col("target")
    steps = F.col("steps")
    counts, path_metrics = checkpoint_with_metrics(
        _count_transitions_and_paths(_build_path_events(Loaded(spark, source))),
        started=total(F.when(source_state == _START, steps)),
        installed=total(
            F.when(source_state.isNotNull() & (target_state == _INSTALLED), steps)
        ),
    )
    state_effects = removal_effects(
        _compute_transition_probabilities(
            counts.filter(source_state.isNotNull()), path_metrics["started"]
        ),
        _START,
        _INSTALLED,
    )
    campaign_effects, effect_metrics = checkpoint_with_metrics(
        counts.filter(source_state.isNull() & (target_state != _INSTALLED))
        .join(state_effects.withColumnRenamed("state", "target"), "target", "left")
        .select(
            F.substr(target_state, F.lit(len(_CAMPAIGN) + 1)).alias("campaign_id"),
            "paths",
            F.when(F.col("share") >= NEGLIGIBLE_EFFECT, F.col("share"))
            .otherwise(0.0)
            .alias("removal_effect"),
        ),
        effect=F.sum("removal_effect"),
    )
    installs_per_effect = path_metrics["installed"] / (effect_metrics["effect"] or 1.0)
    return campaign_effects.withColumn(
        "attributed_installs", F.col("removal_effect") * installs_per_effect
    )
