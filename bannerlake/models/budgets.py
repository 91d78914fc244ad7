"""Allocate the total daily budget to equalise marginal returns across campaigns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import ATTRIBUTION_PERIOD, RUN_DATE
from bannerlake.functions import measures
from bannerlake.functions.money import round_to_cents
from bannerlake.operators.attribution import with_last_click
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.workspace import checkpoint, checkpoint_with_metrics

ELASTICITIES = [step / 20 for step in range(2, 20)]
# Standard deviation of the prior on a campaign's elasticity, centred on the pooled estimate.
ELASTICITY_PRIOR_STDDEV = 0.15
# Prior strength: the expected installs above which a campaign's own install rate outweighs the pooled rate.
PRIOR_INSTALLS = 5.0

_SEARCH_POINTS = 200
_SEARCH_PASSES = 2


def fit_response_curves(daily_metrics: DataFrame) -> DataFrame:
    """Fit installs = scale * spend ^ `elasticity` to each campaign's daily `impressions` and `installs`.

    The feeds have no daily spend, so spend is assumed proportional to daily impressions. The model
    is a Poisson regression with both parameters shrunk towards the pooled estimates across all
    campaigns. `current_installs` is the fitted install count for an average day.
    """
    elasticity = F.col("elasticity")
    impressions = F.col("impressions")
    installs = F.col("installs")
    # Profile log-likelihood of the elasticity, maximised over the scale.
    log_likelihood = F.sum(installs * elasticity * F.log(impressions)) - F.sum(
        installs
    ) * F.log(F.sum(F.pow(impressions, elasticity)))
    candidates = checkpoint(
        daily_metrics.withColumn("elasticity", F.explode(F.lit(ELASTICITIES)))
        .groupBy("campaign_id", "elasticity")
        .agg(
            F.count("*").alias("days"),
            *measures.totals("impressions", "installs"),
            log_likelihood.alias("fit")
        )
    )
    pooled_elasticity, pooled_install_rate = (
        candidates.groupBy("elasticity")
        .agg(*measures.totals("fit", "impressions", "installs"))
        .agg(
            F.max_by(elasticity, F.struct("fit", -elasticity)),
            F.max((installs + 1) / impressions),
        )
        .first()
    )
    log_posterior = (
        F.col("fit")
        - F.pow((elasticity - pooled_elasticity) / ELASTICITY_PRIOR_STDDEV, 2) / 2
    )
    expected = impressions * pooled_install_rate
    daily_installs = (
        expected
        * (installs + PRIOR_INSTALLS)
        / (expected + PRIOR_INSTALLS)
        / F.col("days")
    )
    return candidates.groupBy("campaign_id").agg(
        F.max_by(elasticity, log_posterior).alias("elasticity"),
        F.max(daily_installs).alias("current_installs"),
    )


def allocate_budgets(curves: DataFrame, largest_change: float) -> DataFrame:
    """Add the `proposed_budget` that maximises installs for the same total as `current_budget`.

    At the optimum all campaigns that are not at a bound have the same marginal return, and total spend
    falls as that return rises. Each pass runs a grid search over marginal returns and narrows the interval.
    """
    budget = F.col("current_budget")
    elasticity = F.col("elasticity")
    log_marginal = F.log(elasticity * F.col("current_installs") / budget)
    log_bound = F.log(F.lit(largest_change))

    def compute_budget(log_return: Column | float) -> Column:
        return budget * F.exp(
            F.least(
                F.greatest((log_marginal - log_return) / (1 - elasticity), -log_bound),
                log_bound,
            )
        )

    curves, metrics = checkpoint_with_metrics(
        curves,
        total=F.sum(budget),
        low=F.min(log_marginal - log_bound),
        high=F.max(log_marginal + log_bound),
    )
    if not metrics["total"] or largest_change <= 1:
        return curves.withColumn("proposed_budget", budget)
    low = metrics["low"]
    high = metrics["high"]
    for _ in range(_SEARCH_PASSES):
        grid = curves.withColumn(
            "point", F.explode(F.sequence(F.lit(-1), F.lit(_SEARCH_POINTS + 1)))
        )
        log_return = low + (high - low) * F.col("point") / _SEARCH_POINTS
        residuals = (
            grid.groupBy(log_return)
            .agg(F.sum(compute_budget(log_return)) - metrics["total"])
            .collect()
        )
        low, overspend = max(row for row in residuals if row[1] >= 0)
        high, underspend = min(row for row in residuals if row[1] < 0)
    # Interpolate between the two bracketing allocations to match the total budget exactly.
    weight = overspend / (overspend - underspend)
    return curves.withColumn(
        "proposed_budget",
        (1 - weight) * compute_budget(low) + weight * compute_budget(high),
    )


def _aggregate_campaign_days(loaded: Loaded, campaigns: DataFrame) -> DataFrame:
    """Return daily `impressions` per campaign and the `installs` attributed to that day's clicks."""
    day = F.col("event_day")
    start = F.col("start_date")
    end = F.col("end_date")
    attributed_installs = (
        with_last_click(
            loaded.distinct_installs(), loaded.clicks("campaign_id"), ATTRIBUTION_PERIOD
        )
        .groupBy("campaign_id", measures.event_day("click_timestamp"))
        .agg(F.count("*").alias("installs"))
    )
    # If the flight dates are valid, exclude impressions outside them, which the budget did not pay for.
    is_paid = F.when(start <= end, day.between(start, end)).otherwise(True)
    return (
        loaded.campaign_impressions(timed=True)
        .groupBy("campaign_id", measures.event_day())
        .agg(measures.impressions())
        .join(campaigns, "campaign_id")
        .filter(is_paid)
        .join(attributed_installs, ["campaign_id", "event_day"], "left")
        .fillna(0, ["installs"])
    )


def budget_reallocation(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    largest_change: float = 2.0,
) -> DataFrame:
    """Reallocate the daily budget across campaigns active on `run_date` to maximise last-click installs.

    Curves are fitted on the full history. Return one row per delivered campaign with a positive budget whose flight
    includes `run_date` (null dates are open-ended), with `elasticity`, `current_budget`, `proposed_budget`, and daily
    `current_installs` and `expected_installs`. Curves are only reliable near the observed spend, so budget changes
    are capped at a factor of `largest_change`; `at_bound` flags the campaigns that hit the cap.
    """
    loaded = Loaded(spark, source)
    current_budget = F.col("current_budget")
    budgets = loaded.campaigns().withColumn(
        "current_budget", round_to_cents(F.col("daily_budget")).cast("double")
    )
    campaigns = checkpoint(budgets.filter(current_budget > 0))
    as_of = F.lit(run_date)
    active_campaigns = campaigns.filter(
        as_of.between(F.coalesce("start_date", as_of), F.coalesce("end_date", as_of))
    )
    curves = fit_response_curves(_aggregate_campaign_days(loaded, campaigns)).join(
        active_campaigns, "campaign_id"
    )
    budget_ratio = F.col("proposed_budget") / current_budget
    return allocate_budgets(curves, largest_change).select(
        "campaign_id",
        "elasticity",
        current_budget,
        "proposed_budget",
        "current_installs",
        (F.col("current_installs") * F.pow(budget_ratio, "elasticity")).alias(
            "expected_installs"
        ),
        (F.abs(F.log(budget_ratio)) > F.log(F.lit(largest_change)) - 1e-9).alias(
            "at_bound"
        ),
    )
