"""Streaming jobs for the impression feed, where duplicates and corrections can arrive arbitrarily late."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bannerlake.defaults import RUN_DATE, SESSION_GAP
from bannerlake.functions.measures import is_click, totals
from bannerlake.functions.times import truncate_to_hour
from bannerlake.operators.campaign_metrics import (
    TOTALS_SCHEMA,
    apply_changes_to_totals,
    with_metrics,
)
from bannerlake.operators.cleaning import usable_records
from bannerlake.operators.dedup import net_changes, stream_dedup_changes
from bannerlake.operators.joins import sifted
from bannerlake.operators.sessions import session_changes
from bannerlake.plans.loaded import Loaded
from bannerlake.plans.staging import to_stored_schema
from bannerlake.sinks.day_tables import EVENT_DAY, collect_days, with_event_day
from bannerlake.streaming.inputs import BATCH_BYTES
from bannerlake.streaming.job import StatefulJob
from bannerlake.tables import CAMPAIGNS, IMPRESSIONS
from bannerlake.workspace import checkpoint

_DEDUP_KEY = list(IMPRESSIONS.repeat_key)
_COUNT_COLUMNS = ("impressions", "clicked")


class ImpressionLoad(StatefulJob):
    """Appends deduplicated impressions to the fact table, keeping the record from the first batch that contains it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        run_date: date = RUN_DATE,
    ):
        super().__init__(spark, location)
        self.run_date = run_date
        self.facts = self._log(
            IMPRESSIONS.name, IMPRESSIONS.stored_schema.add(EVENT_DAY, "date")
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return usable_records(raw_df, IMPRESSIONS).dropDuplicates(_DEDUP_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.facts.append(
            batch_id,
            with_event_day(
                to_stored_schema(batch_df, IMPRESSIONS, self.run_date),
                IMPRESSIONS.time_column,
            ),
        )

    def compact(self, batch_id: int) -> None:
        self.facts.compact(batch_id)

    def current(self) -> DataFrame:
        """Return the current fact table."""
        return self.facts.finished().drop(EVENT_DAY)


class CampaignMetrics(StatefulJob):
    """Writes a snapshot of all campaign totals, and of the metrics for the given `campaigns`, after each batch."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, campaigns: DataFrame, location: str | None = None
    ):
        super().__init__(spark, location)
        self.campaigns = campaigns
        self.totals = self._log("totals", TOTALS_SCHEMA)
        self.metrics = self._log(
            "metrics",
            StructType([CAMPAIGNS.stored_schema["campaign_id"], *CAMPAIGNS.measures]),
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        impressions = usable_records(raw_df, IMPRESSIONS).select(
            *_DEDUP_KEY, "is_clicked", "campaign_id"
        )
        return stream_dedup_changes(
            impressions, _DEDUP_KEY, IMPRESSIONS.highest_wins
        ).drop(*_DEDUP_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.append(
            batch_id, apply_changes_to_totals(self.totals.batch(batch_id - 1), batch_df)
        )
        self.metrics.append(
            batch_id, with_metrics(self.campaigns, self.totals.batch(batch_id))
        )

    def current(self) -> DataFrame:
        """Return the metrics as of the last committed batch, or for zero impressions if there is none yet."""
        last_batch_id = self.metrics.last_batch()
        if last_batch_id < 0:
            return with_metrics(
                self.campaigns, self.totals.batch(last_batch_id)
            ).select(*self.metrics.columns)
        return self.metrics.batch(last_batch_id)


def _deduplicated_increments(raw_df: DataFrame) -> DataFrame:
    """Emit one count increment when a timestamped impression is first seen, and one when it is first seen clicked."""
    impressions = usable_records(raw_df, IMPRESSIONS).filter(
        F.col("event_timestamp").isNotNull()
    )
    click_flags = (
        F.when(is_click(), F.lit([0, 1])).otherwise(F.lit([0])).cast("array<long>")
    )
    increments = impressions.select(
        *_DEDUP_KEY, F.explode(click_flags).alias("clicked")
    ).dropDuplicates()
    return with_event_day(
        increments.withColumn("impressions", 1 - F.col("clicked")), "event_timestamp"
    )


class HourlyBannerDelivery(StatefulJob):
    """Maintains impression and click counts per banner and event-time hour. Each batch writes only its increments."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        counts_ddl = (
            "hour_start timestamp_ntz, banner_id string, impressions long, clicked long"
        )
        self.hours = self._log("hours", f"{counts_ddl}, {EVENT_DAY} date")

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "banner_id", EVENT_DAY).agg(
            *totals(*_COUNT_COLUMNS)
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return _deduplicated_increments(raw_df).withColumn(
            "hour_start", truncate_to_hour(F.col("event_timestamp"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.append(batch_id, self._summed(batch_df))

    def compact(self, batch_id: int) -> None:
        self.hours.compact(batch_id, self._summed)

    def current(self) -> DataFrame:
        """Return the current counts, one row per hour and banner."""
        return self._summed(self.hours.finished()).drop(EVENT_DAY)


class ImpressionSessions(StatefulJob):
    """Sessionizes impressions by user. Stored sessions that a late row extends or merges are retracted and rewritten.

    A session is logged in every day partition it spans. Each batch therefore finds all affected sessions
    on the same or adjacent days, shuffles only those of its own users, and writes only the changes.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        session_ddl = "user_id string, first_time timestamp_ntz, last_time timestamp_ntz, impressions long, clicked long"
        self.visits = self._log("visits", f"{session_ddl}, sign int, {EVENT_DAY} date")

    @staticmethod
    def _standing(changelog: DataFrame) -> DataFrame:
        return net_changes(changelog.drop(EVENT_DAY)).drop("sign")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        event_time = F.col("event_timestamp")
        return _deduplicated_increments(raw_df).withColumns(
            {"first_time": event_time, "last_time": event_time}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df, _ = sifted(
            self.visits.before(batch_id, collect_days(batch_df, margin=1)),
            batch_df,
            ["user_id"],
        )
        changes = session_changes(
            self._standing(history_df),
            batch_df,
            ["user_id"],
            SESSION_GAP,
            *_COUNT_COLUMNS,
        )
        session_days = F.sequence(
            F.col("first_time").cast("date"), F.col("last_time").cast("date")
        )
        self.visits.append(
            batch_id, changes.withColumn(EVENT_DAY, F.explode(session_days))
        )

    def compact(self, batch_id: int) -> None:
        self.visits.compact(batch_id, net_changes)

    def current(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self._standing(self.visits.finished())


def stream_load_impressions(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the impression feed into a deduplicated fact table, and return the table."""
    job = ImpressionLoad(spark, location, run_date)
    job.catch_up(*job.feeds(folder, IMPRESSIONS, batch_bytes=batch_bytes))
    return job.current()


def stream_campaign_metrics(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the impression feed and return campaign metrics, which always match those of a full reload."""
    job = CampaignMetrics(
        spark, checkpoint(Loaded(spark, folder).campaigns()), location
    )
    job.catch_up(*job.feeds(folder, IMPRESSIONS, batch_bytes=batch_bytes))
    return job.current()


def stream_hourly_banner_delivery(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the impression feed and return hourly counts per banner. Late rows count toward their event-time hour."""
    job = HourlyBannerDelivery(spark, location)
    job.catch_up(*job.feeds(folder, IMPRESSIONS, batch_bytes=batch_bytes))
    return job.current()


def stream_impression_sessions(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize the impression stream and return all sessions, including open ones."""
    job = ImpressionSessions(spark, location)
    job.catch_up(*job.feeds(folder, IMPRESSIONS, batch_bytes=batch_bytes))
    return job.current()
