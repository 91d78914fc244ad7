"""App usage reports: user actions, active users, retention and time to first order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.defaults import FIRST_ORDER, RUN_DATE
from bannerlake.functions import measures
from bannerlake.functions.text import action_labels
from bannerlake.operators.dedup import keep_best
from bannerlake.operators.joins import LookupTable, union_all
from bannerlake.plans.loaded import Loaded, Source

_ACTIVITY_PERIODS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def _explode_action_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each session's `labels` into one row per `label`, with its zero-based `position`."""
    sessions = (
        Loaded(spark, source)
        .actions()
        .withColumn("labels", action_labels(F.col("actions")))
    )
    # Use an outer explode: for an inner one, Spark would add a filter that evaluates the split two more times.
    exploded_df = sessions.select(
        "*", F.posexplode_outer("labels").alias("position", "label")
    )
    return exploded_df.filter(F.col("label").isNotNull())


def daily_action_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences, sessions and distinct users per action and day."""
    is_first_occurrence = (
        F.array_position("labels", F.col("label")) == F.col("position") + 1
    )
    return (
        _explode_action_labels(spark, source)
        .groupBy(measures.event_day("session_start"), "label")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_occurrence).alias("sessions"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
    )


def action_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between consecutive actions in a session; a null `to_label` marks the end of the session."""
    return (
        _explode_action_labels(spark, source)
        .groupBy(
            F.col("label").alias("from_label"),
            F.get("labels", F.col("position") + 1).alias("to_label"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", measures.share_of_group_total("transitions", "from_label"))
    )


def active_app_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for every day with a session.

    Each active day remains a user's most recent until their next one. Aggregating by day and the length of
    that gap lets the counts be exploded over the following days, avoiding 30 copies of every user row.
    """
    max_period_days = max(_ACTIVITY_PERIODS.values())
    next_active_day = F.lead("event_day").over(
        Window.partitionBy("user_id").orderBy("event_day")
    )
    active_user_counts = [
        measures.total(F.when(F.col("days_ago") < days, F.col("count"))).alias(name)
        for name, days in _ACTIVITY_PERIODS.items()
    ]
    return (
        Loaded(spark, source)
        .actions(timed=True)
        .select("user_id", measures.event_day("session_start"))
        .distinct()
        .withColumn(
            "lasts",
            F.least(F.datediff(next_active_day, "event_day"), F.lit(max_period_days)),
        )
        .groupBy("event_day", "lasts")
        .count()
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("event_day", "days_ago").alias("event_day"))
        .agg(*active_user_counts)
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def _first_installs(loaded: Loaded) -> DataFrame:
    """Return each user's first install and its declared source, breaking ties by the smallest source."""
    return keep_best(
        loaded.installs(timed=True).select("user_id", "install_timestamp", "source"),
        ["user_id"],
    )


def install_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention by install week and declared source: the share of users active in each week since install."""
    loaded = Loaded(spark, source)
    cohort_keys = ("cohort_week", "source")
    install_date = F.col("install_timestamp").cast("date")
    users = LookupTable(
        _first_installs(loaded).withColumn(
            "cohort_week", F.trunc(install_date, "week")
        ),
        "user_id",
    )
    week_no = F.floor(
        F.datediff(F.col("session_start").cast("date"), install_date) / 7
    ).cast("int")
    active_counts = (
        users.attach(loaded.actions(timed=True).drop("actions"))
        .filter(F.col("session_start") >= F.col("install_timestamp"))
        .groupBy(*cohort_keys, week_no.alias("week_no"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    cohort_sizes = users.table.groupBy(*cohort_keys).agg(
        F.lit(0).alias("week_no"), F.count("*").alias("joined")
    )
    return (
        union_all([active_counts, cohort_sizes])
        .groupBy(*cohort_keys, "week_no")
        .agg(
            F.sum("joined").alias("cohort_users"),
            measures.total("active_users").alias("active_users"),
        )
        .withColumn(
            "cohort_users", F.sum("cohort_users").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def time_to_first_order(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the cumulative first-order conversion rate by declared install source and days since install.

    Recent users have had less time to order, so a simple ratio would understate conversion. This uses the
    Kaplan-Meier estimator: a user is at risk (`waiting`) through the day of their order, or is censored on the
    day before `run_date`. Returns one row per source and zero-based `day_no` with at least one order.
    """
    loaded = Loaded(spark, source)
    install_date = F.col("install_timestamp").cast("date")
    order_date = F.col("session_start").cast("date")
    users = LookupTable(
        _first_installs(loaded).filter(install_date < run_date), "user_id"
    )
    first_orders = (
        users.attach(loaded.sessions_with(FIRST_ORDER))
        .filter(
            (F.col("session_start") >= F.col("install_timestamp"))
            & (order_date < run_date)
        )
        .groupBy("user_id")
        .agg(F.min(order_date).alias("order_day"))
    )
    last_observed_date = F.coalesce("order_day", F.date_sub(F.lit(run_date), 1))
    source_window = Window.partitionBy("source")
    hazard = F.col("ordered") / F.col("waiting")
    return (
        users.table.join(first_orders, "user_id", "left")
        .groupBy("source", F.datediff(last_observed_date, install_date).alias("day_no"))
        .agg(F.count("*").alias("waiting"), F.count("order_day").alias("ordered"))
        .withColumn(
            "waiting", F.sum("waiting").over(source_window.orderBy(F.desc("day_no")))
        )
        .filter(F.col("ordered") > 0)
        .withColumn(
            "ordered_share",
            1 - F.product(1 - hazard).over(source_window.orderBy("day_no")),
        )
    )
