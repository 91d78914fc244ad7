"""Streaming jobs that track user conversions from banner impressions to in-app actions across multiple feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import FIRST_ORDER, SIGN_UP
from bannerlake.functions.measures import is_click
from bannerlake.functions.text import has_label
from bannerlake.functions.times import time_bucket, seconds_between
from bannerlake.operators.cleaning import usable_records
from bannerlake.operators.joins import sifted, union_all
from bannerlake.sinks.day_tables import EVENT_DAY, collect_days, with_event_day
from bannerlake.streaming.inputs import BATCH_BYTES
from bannerlake.streaming.job import StatefulJob
from bannerlake.tables import ACTIONS, FACTS, IMPRESSIONS, INSTALLS, Table

MATCH_PERIOD = timedelta(hours=24)
MILESTONES = (
    "first_impression",
    "first_click",
    "first_install",
    "first_sign_up",
    "first_order",
)


def _timestamped_records(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return a feed's typed records that have a user and an event timestamp, renamed to `time`."""
    return (
        usable_records(raw_df, table)
        .withColumnRenamed(table.time_column, "time")
        .filter(F.col("time").isNotNull())
    )


def _join_installs_to_clicks(
    install_side: DataFrame, click_side: DataFrame
) -> DataFrame:
    """Join installs in `install_side` to the same user's clicks in `click_side` within the preceding `MATCH_PERIOD`.

    The join key includes a time bucket as well as the user ID, which reduces skew from highly
    active users and limits the number of candidate pairs that the range filter discards.
    """
    bucket_width = MATCH_PERIOD / 8
    install_time = F.col("install_timestamp")
    click_time = F.col("click_timestamp")
    window_start = install_time - F.lit(MATCH_PERIOD)
    installs = install_side.filter("is_install").select(
        "user_id", F.col("time").alias("install_timestamp")
    )
    clicks = click_side.filter("NOT is_install").select(
        "user_id", "banner_id", F.col("time").alias("click_timestamp")
    )
    return (
        installs.withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    time_bucket(window_start, bucket_width),
                    time_bucket(install_time, bucket_width),
                )
            ),
        )
        .join(
            clicks.withColumn("stretch", time_bucket(click_time, bucket_width)),
            ["user_id", "stretch"],
        )
        .filter(click_time.between(window_start, install_time))
        .withColumn("delay_seconds", seconds_between(click_time, install_time))
    )


class ClickInstallMatches(StatefulJob):
    """Matches installs to clicks from the preceding 24 hours, appending each pair once both events have arrived.

    Either event can arrive arbitrarily late, so both are stored in a log partitioned by day rather than in
    stream-stream join state. Each batch is joined only to its own users' events on the same or adjacent days.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        event_ddl = (
            "time timestamp_ntz, user_id string, banner_id string, is_install boolean"
        )
        install_ddl = "user_id string, install_timestamp timestamp_ntz"
        click_ddl = "banner_id string, click_timestamp timestamp_ntz"
        self._events = self._log("events", f"{event_ddl}, {EVENT_DAY} date")
        self.matches = self._log(
            "matches", f"{install_ddl}, {click_ddl}, delay_seconds long"
        )

    def prepare(self, raw_impressions: DataFrame, raw_installs: DataFrame) -> DataFrame:
        clicks = (
            _timestamped_records(raw_impressions, IMPRESSIONS)
            .filter(is_click())
            .withColumn("is_install", F.lit(False))
        )
        installs = _timestamped_records(raw_installs, INSTALLS).withColumn(
            "is_install", F.lit(True)
        )
        return (
            with_event_day(union_all([clicks, installs]), "time")
            .select(*self._events.columns)
            .dropDuplicates()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df, _ = sifted(
            self._events.before(batch_id, collect_days(batch_df, margin=1)),
            batch_df,
            ["user_id"],
        )
        self.matches.append(
            batch_id,
            _join_installs_to_clicks(
                batch_df, history_df.unionByName(batch_df)
            ).unionByName(_join_installs_to_clicks(history_df, batch_df)),
        )
        self._events.append(batch_id, batch_df)

    def compact(self, batch_id: int) -> None:
        self._events.compact(batch_id)


def _earliest_milestones(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in MILESTONES)
    )


class UserMilestones(StatefulJob):
    """Tracks each user's earliest impression, click, install, sign-up and order.

    The state store holds five timestamps per user rather than individual events, so no watermark
    is needed. Each batch upserts the rows for the users it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        columns = ["user_id string", *(f"{name} timestamp_ntz" for name in MILESTONES)]
        self._upserts = self._log("milestones", ", ".join(columns))

    def prepare(
        self,
        raw_impressions: DataFrame,
        raw_installs: DataFrame,
        raw_actions: DataFrame,
    ) -> DataFrame:
        event_time = F.col("time")
        actions = F.col("actions")
        impression_milestones = {
            "first_impression": event_time,
            "first_click": F.when(is_click(), event_time),
        }
        action_milestones = {
            "first_sign_up": F.when(has_label(actions, SIGN_UP), event_time),
            "first_order": F.when(has_label(actions, FIRST_ORDER), event_time),
        }
        events = [
            _timestamped_records(raw_impressions, IMPRESSIONS).withColumns(
                impression_milestones
            ),
            _timestamped_records(raw_installs, INSTALLS).withColumn(
                "first_install", event_time
            ),
            _timestamped_records(raw_actions, ACTIONS).withColumns(action_milestones),
        ]
        return _earliest_milestones(union_all(events))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._upserts.append(batch_id, batch_df)

    def compact(self, batch_id: int) -> None:
        self._upserts.compact(batch_id, _earliest_milestones)

    def current(self) -> DataFrame:
        """Return one row per user. Updates only move a timestamp earlier, so the minimum is its current value."""
        return _earliest_milestones(self._upserts.finished())


def stream_click_install_matches(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream impressions and installs, and return each install paired with its clicks from the preceding 24 hours."""
    job = ClickInstallMatches(spark, location)
    job.catch_up(*job.feeds(folder, IMPRESSIONS, INSTALLS, batch_bytes=batch_bytes))
    return job.matches.finished()


def stream_user_milestones(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the three fact feeds, and return each user's first impression, click, install, sign-up and order."""
    job = UserMilestones(spark, location)
    job.catch_up(*job.feeds(folder, *FACTS, batch_bytes=batch_bytes))
    return job.current()
