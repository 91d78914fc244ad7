"""Week-ahead forecast of hourly traffic."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.functions.times import timestamp_literal, seconds_between
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.workspace import checkpoint

HOURS_PER_WEEK = 168
# Minimum weighted variance of week numbers to fit a trend. Below this, nearly all weight falls in a single week.
_MIN_SPREAD = 0.01


def _weighted_mean(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("weight") * value), F.sum("weight"))


def _extrapolate_trend(daily_df: DataFrame) -> float:
    """Fit a weighted linear regression of `level` on `week_no` and return its prediction for week 0, floored at 0."""
    week, level = F.col("week_no"), F.col("level")
    mean_week, mean_level, mean_week_squared, mean_product = (
        mean or 0.0
        for mean in daily_df.agg(
            *map(_weighted_mean, (week, level, week * week, week * level))
        ).first()
    )
    variance = mean_week_squared - mean_week**2
    slope = (
        (mean_product - mean_week * mean_level) / variance
        if variance > _MIN_SPREAD
        else 0.0
    )
    return max(mean_level - slope * mean_week, 0.0)


def hourly_traffic_forecast(
    spark: SparkSession,
    source: Source,
    week_start: date = date(2024, 5, 25),
    half_life_weeks: float = 8.0,
) -> DataFrame:
    """Forecast hourly impressions for the week from `week_start` using all prior history, alongside the actuals.

    The forecast is the product of a day-of-week baseline, a linear trend in the actual-to-baseline ratio on days
    with traffic, and an hour-of-day share. All three use exponentially decaying weights with a half-life of
    `half_life_weeks`, which also suppresses outlier timestamps in the distant past.
    """
    time = F.col("event_timestamp")
    hour = F.col("hour_no")
    seasonal_cols = {
        "weekday": F.floor(F.pmod(hour, HOURS_PER_WEEK) / 24),
        "clock_hour": F.pmod(hour, 24),
    }
    hourly_df = checkpoint(
        Loaded(spark, source)
        .impressions(
            only=lambda df: df.filter(
                time < timestamp_literal(week_start + timedelta(weeks=1))
            )
        )
        .groupBy(
            F.floor(seconds_between(timestamp_literal(week_start), time) / 3600).alias(
                "hour_no"
            )
        )
        .agg(F.count("*").alias("actual"))
    )
    week_no = F.floor(hour / HOURS_PER_WEEK)
    decay_cols = {"week_no": week_no, "weight": F.pow(2, week_no / half_life_weeks)}
    history = hourly_df.filter(hour < 0).withColumns(decay_cols | seasonal_cols)
    daily_df = history.groupBy("week_no", "weekday", "weight").agg(
        F.sum("actual").alias("actual")
    )
    baselines = daily_df.groupBy("weekday").agg(
        _weighted_mean(F.col("actual")).alias("usual")
    )
    trend = _extrapolate_trend(
        daily_df.join(baselines, "weekday").withColumn(
            "level", F.try_divide("actual", "usual")
        )
    )
    totals_by_hour = dict(
        history.groupBy("clock_hour")
        .agg(F.sum(F.col("weight") * F.col("actual")))
        .collect()
    )
    hour_shares = F.lit(
        [
            totals_by_hour.get(h, 0) / (sum(totals_by_hour.values()) or 1)
            for h in range(24)
        ]
    )

    horizon = spark.range(HOURS_PER_WEEK).toDF("hour_no").withColumns(seasonal_cols)
    forecast_inputs = (
        horizon.join(hourly_df, "hour_no", "left")
        .join(baselines, "weekday", "left")
        .fillna(0)
    )
    return forecast_inputs.select(
        (
            timestamp_literal(week_start) + F.make_dt_interval(hours=hour.cast("int"))
        ).alias("hour_start"),
        "actual",
        (
            trend * F.col("usual") * F.get(hour_shares, F.col("clock_hour").cast("int"))
        ).alias("forecast"),
    )
