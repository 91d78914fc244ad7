"""Campaign metrics: impressions, clicks, cost per thousand impressions (CPM) and cost per click (CPC)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.functions import measures
from bannerlake.functions.money import unit_cost

TOTALS_SCHEMA = "campaign_id string, impressions long, clicks long"

# Maps each stored ratio to (denominator column, number of units priced).
_RATIOS = {"calculated_cpm": ("impressions", 1000), "calculated_cpc": ("clicks", 1)}


def campaign_totals(impressions: DataFrame) -> DataFrame:
    """Count impressions and clicks per campaign id. Partial aggregation handles skew from a dominant campaign."""
    return impressions.groupBy("campaign_id").agg(
        measures.impressions(), measures.clicks()
    )


def apply_changes_to_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Update campaign totals with inserted (`sign` 1) and retracted (`sign` -1) impressions."""
    sign = F.col("sign").cast("long")
    deltas = changes.select(
        "campaign_id",
        sign.alias("impressions"),
        (sign * F.col("is_clicked")).alias("clicks"),
    )
    sums = measures.totals("impressions", "clicks")
    return (
        totals.select(*deltas.columns)
        .unionByName(deltas)
        .groupBy("campaign_id")
        .agg(*sums)
    )


def with_metrics(campaigns: DataFrame, totals: DataFrame) -> DataFrame:
    """Add totals, CPM and CPC to every campaign. Totals are 0 for campaigns with no impressions.

    The ratios divide the daily budget by all-time counts, which is what consumers of the campaign
    table expect; see `reports.costs` for per-day and per-flight costs.
    """
    count_cols = [name for name in totals.columns if name != "campaign_id"]
    ratios = {
        name: unit_cost(F.col("daily_budget"), F.col(count_col), units)
        for name, (count_col, units) in _RATIOS.items()
    }
    return (
        campaigns.join(totals, "campaign_id", "left")
        .fillna(0, count_cols)
        .withColumns(ratios)
    )


def ratio_overflow_conditions() -> dict[str, Column]:
    """Return named conditions that flag ratios too large to store."""
    return {
        f"{name} out of range": F.col("daily_budget").isNotNull() & F.col(name).isNull()
        for name in _RATIOS
    }
