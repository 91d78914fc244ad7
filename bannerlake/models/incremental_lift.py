"""Estimate incremental conversions per campaign by indirect standardisation of user-days.

Comparing ever-exposed with never-exposed users would be biased: heavy users see more banners, users
exposed late cannot have converted earlier (immortal time bias), and overlapping campaigns would each
be credited with the others' effect. The unit of analysis is therefore an at-risk user-day, on which
the user had not yet converted. Exposed days are compared with unexposed days matched on week, user
segment, activity level and number of other concurrent campaigns.

This is an observational estimate and cannot adjust for confounders that the feeds do not record.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.defaults import ATTRIBUTION_PERIOD, FIRST_ORDER, RUN_DATE
from bannerlake.functions.measures import total, totals
from bannerlake.functions.text import has_label
from bannerlake.operators.joins import union_all
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.sizing import get_shuffle_partitions
from bannerlake.workspace import checkpoint

_OUTCOMES = ["install", "first_order"]
_STRATUM_KEY = ["outcome", "segment", "activity", "week_no"]
_COUNT_COLUMNS = ("days", "conversions")


def _day_offset(run_date: date, timestamp_col: str) -> Column:
    """Return the offset in days from `run_date`. Day and week offsets in the analysis period are negative."""
    return F.datediff(F.col(timestamp_col).cast("date"), F.lit(run_date))


def _build_user_outcomes(loaded: Loaded, views: DataFrame, run_date: date) -> DataFrame:
    """Return each user's segment, activity level and earliest day offset for each outcome."""
    order_day = F.when(
        has_label(F.col("actions"), FIRST_ORDER), _day_offset(run_date, "session_start")
    )
    user_dfs = [
        views.select("user_id", "day_no"),
        loaded.profiles().select("user_id", "segment"),
        loaded.installs().select(
            "user_id", _day_offset(run_date, "install_timestamp").alias("install")
        ),
        loaded.actions().select("user_id", order_day.alias("first_order")),
    ]
    return (
        union_all(user_dfs)
        .groupBy("user_id")
        .agg(
            F.coalesce(F.min("segment"), F.lit("")).alias("segment"),
            F.floor(F.log2(1 + F.count("day_no"))).alias("activity"),
            *(F.min(outcome).alias(outcome) for outcome in _OUTCOMES),
        )
    )


def _unpivot_outcomes(df: DataFrame) -> DataFrame:
    return df.unpivot(
        [name for name in df.columns if name not in _OUTCOMES],
        _OUTCOMES,
        "outcome",
        "converted_on",
    )


def _count_exposed_days(
    views: DataFrame, users: DataFrame, period: timedelta
) -> DataFrame:
    """Count each campaign's exposed user-days and conversions by stratum and number of concurrent `campaigns`.

    A user has at most one row per campaign and day, which bounds the window size. The partition count is explicit
    because Spark would derive it from the size of `views`, before each view is exploded into one row per exposed day.
    """
    day = F.col("day_no")
    converted_on = F.col("converted_on")
    next_view_day = F.lead(day).over(
        Window.partitionBy("user_id", "campaign_id").orderBy(day)
    )
    exposures = (
        views.repartition(get_shuffle_partitions(views.sparkSession), "user_id")
        .withColumn(
            "acts_until", F.least(next_view_day - 1, day + period.days, F.lit(-1))
        )
        .select(
            "user_id",
            "campaign_id",
            F.explode(F.sequence(day, "acts_until")).alias("day_no"),
        )
        .withColumn(
            "campaigns", F.count("*").over(Window.partitionBy("user_id", "day_no"))
        )
        .withColumn("week_no", F.floor(day / 7))
    )
    # Use a sort-merge join: the exposures are already sorted by user, and Spark greatly underestimates their size.
    return (
        _unpivot_outcomes(exposures.join(users.hint("merge"), "user_id"))
        .filter(converted_on.isNull() | (day <= converted_on))
        .groupBy("campaign_id", *_STRATUM_KEY, "campaigns")
        .agg(
            F.count("*").alias("days"),
            F.count_if(day == converted_on).alias("conversions"),
        )
    )


def _count_all_days(users: DataFrame, exposed_counts: DataFrame) -> DataFrame:
    """Count each at-risk user-day once, by stratum and number of `campaigns`. Unexposed days are the remainder.

    Only weeks with exposure in a stratum are included, so an old outlier timestamp adds one week rather than years.
    """
    week = F.col("week_no")
    converted_on = F.col("converted_on")
    days_at_risk = F.least(converted_on - 7 * week + 1, F.lit(7))
    converted_users = F.when(F.floor(converted_on / 7) == week, F.col("users"))
    at_risk = (
        _unpivot_outcomes(users)
        .groupBy("outcome", "segment", "activity", "converted_on")
        .agg(F.count("*").alias("users"))
        .join(
            exposed_counts.select(*_STRATUM_KEY).distinct(),
            ["outcome", "segment", "activity"],
        )
        .filter(days_at_risk > 0)
        .groupBy(*_STRATUM_KEY)
        .agg(
            F.sum(F.col("users") * days_at_risk).alias("days"),
            total(converted_users).alias("conversions"),
        )
    )
    deduplicated_counts = [
        (F.sum(name) / F.col("campaigns")).alias(name) for name in _COUNT_COLUMNS
    ]
    exposed_totals = exposed_counts.groupBy(*_STRATUM_KEY, "campaigns").agg(
        *deduplicated_counts
    )
    remainder = union_all(
        [
            at_risk,
            exposed_totals.withColumns({name: -F.col(name) for name in _COUNT_COLUMNS}),
        ]
    )
    return union_all(
        [
            exposed_totals,
            remainder.groupBy(*_STRATUM_KEY).agg(
                F.lit(0).alias("campaigns"), *totals(*_COUNT_COLUMNS)
            ),
        ]
    )


def _standardise_conversions(
    exposed_counts: DataFrame, all_counts: DataFrame
) -> DataFrame:
    """Compare each campaign's observed conversions with those expected from as many matched control days."""

    def align_control_counts(counts: DataFrame, prefix: str) -> DataFrame:
        renamed = counts.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in _COUNT_COLUMNS}
        )
        return renamed.withColumn("campaigns", F.col("campaigns") + 1)

    control_days, control_conversions = (
        F.col(f"all_{name}") - F.zeroifnull(f"own_{name}") for name in _COUNT_COLUMNS
    )
    weight = F.try_divide("days", control_days)
    return (
        exposed_counts.join(
            align_control_counts(all_counts, "all"),
            [*_STRATUM_KEY, "campaigns"],
            "left",
        )
        .join(
            align_control_counts(exposed_counts, "own"),
            ["campaign_id", *_STRATUM_KEY, "campaigns"],
            "left",
        )
        .groupBy("campaign_id", "outcome")
        .agg(
            F.sum("days").alias("exposed_days"),
            F.sum("conversions").alias("observed"),
            F.sum(F.coalesce(control_conversions * weight, "conversions")).alias(
                "expected"
            ),
            total(control_conversions * weight * weight).alias("variance"),
        )
        .withColumn("incremental", F.col("observed") - F.col("expected"))
        .withColumn(
            "standard_error",
            F.sqrt(F.greatest("observed", "expected") + F.col("variance")),
        )
        .drop("variance")
    )


def campaign_incremental_lift(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    weeks: int | None = None,
    period: timedelta = ATTRIBUTION_PERIOD,
) -> DataFrame:
    """Estimate each campaign's incremental first installs and first orders before `run_date`.

    Return one row per `campaign_id` and `outcome` with `exposed_days` (user-days within `period` of an
    impression), conversions `observed` on those days, conversions `expected` without the campaign, the
    `incremental` difference and its `standard_error`. Exposed days with no matched controls add zero lift.
    Use only the last `weeks` weeks if set, otherwise the full history.
    """
    loaded = Loaded(spark, source)
    day = F.col("day_no")
    views = checkpoint(
        loaded.campaign_impressions()
        .select(
            "user_id",
            "campaign_id",
            _day_offset(run_date, "event_timestamp").alias("day_no"),
        )
        .filter(day < 0 if weeks is None else day.between(-7 * weeks, -1))
        .distinct()
    )
    users = checkpoint(_build_user_outcomes(loaded, views, run_date))
    exposed_counts = checkpoint(_count_exposed_days(views, users, period))
    return _standardise_conversions(
        exposed_counts, _count_all_days(users, exposed_counts)
    )
