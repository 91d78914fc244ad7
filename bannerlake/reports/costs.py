"""Campaign cost reports per day and per flight, comparing each budget with delivery over the same period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.defaults import RUN_DATE
from bannerlake.functions import measures
from bannerlake.functions.money import multiply_amount, unrounded_unit_cost
from bannerlake.plans.loaded import Loaded, Source


def campaign_daily_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily impressions, clicks, reach, CPM, CPC and an in-flight flag for each known campaign."""
    loaded = Loaded(spark, source)
    budget = multiply_amount("daily_budget")
    start = F.col("start_date")
    end = F.col("end_date")
    return (
        loaded.campaign_impressions(timed=True)
        .groupBy("campaign_id", measures.event_day())
        .agg(measures.impressions(), measures.clicks(), measures.reach())
        .join(loaded.campaigns(), "campaign_id")
        .select(
            "campaign_id",
            "event_day",
            "impressions",
            "clicks",
            "reach",
            unrounded_unit_cost(budget, F.col("impressions"), 1000).alias("cpm"),
            unrounded_unit_cost(budget, F.col("clicks")).alias("cpc"),
            F.when(
                start.isNotNull() & end.isNotNull(),
                F.col("event_day").between(start, end),
            ).alias("in_flight"),
        )
    )


def campaign_flight_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flight budget, CPM, CPC and out-of-flight impressions for each campaign with a valid date range."""
    loaded = Loaded(spark, source)
    day = F.col("event_day")
    start = F.col("start_date")
    end = F.col("end_date")
    daily_totals = (
        loaded.campaign_impressions(timed=True)
        .groupBy("campaign_id", measures.event_day())
        .agg(measures.impressions(), measures.clicks())
    )
    return (
        loaded.campaigns()
        .filter(start <= end)
        .withColumn("flight_days", F.datediff(end, start) + 1)
        .withColumn(
            "total_budget", multiply_amount("daily_budget", F.col("flight_days"))
        )
        .join(daily_totals, "campaign_id", "left")
        .groupBy("campaign_id", "flight_days", "total_budget")
        .agg(
            measures.total(F.when(day < start, F.col("impressions"))).alias(
                "before_flight"
            ),
            measures.total(F.when(day.between(start, end), F.col("impressions"))).alias(
                "in_flight"
            ),
            measures.total(F.when(day > end, F.col("impressions"))).alias(
                "after_flight"
            ),
            measures.total(F.when(day.between(start, end), F.col("clicks"))).alias(
                "flight_clicks"
            ),
        )
        .withColumn(
            "flight_cpm",
            unrounded_unit_cost(F.col("total_budget"), F.col("in_flight"), 1000),
        )
        .withColumn(
            "flight_cpc",
            unrounded_unit_cost(F.col("total_budget"), F.col("flight_clicks")),
        )
    )


def campaign_delivery_gaps(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each campaign's ranges of flight days with no impressions before `run_date`, and their unspent budget."""
    loaded = Loaded(spark, source)
    day = F.col("event_day")
    flights = (
        loaded.campaigns()
        .filter(F.col("start_date") <= F.col("end_date"))
        .withColumn("day_after", F.least(F.date_add("end_date", 1), F.lit(run_date)))
    )
    delivery_days = (
        loaded.campaign_impressions(timed=True)
        .select("campaign_id", measures.event_day())
        .distinct()
        .join(flights, "campaign_id")
        .filter((day >= F.col("start_date")) & (day < F.col("day_after")))
    )
    # A sentinel row for the day after the flight closes any trailing gap without generating every flight date.
    gap_start = F.date_add(
        F.lag(day).over(Window.partitionBy("campaign_id").orderBy(day)), 1
    )
    return (
        delivery_days.unionByName(flights.withColumn("event_day", F.col("day_after")))
        .withColumn("first_day", F.coalesce(gap_start, "start_date"))
        .filter(F.col("first_day") < day)
        .withColumns(
            {"last_day": F.date_sub(day, 1), "idle_days": F.datediff(day, "first_day")}
        )
        .withColumn("idle_budget", multiply_amount("daily_budget", F.col("idle_days")))
        .select("campaign_id", "first_day", "last_day", "idle_days", "idle_budget")
    )
