"""A common interface to the loaded tables, whether they are prepared from raw feeds or read from a store."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.functions.money import double_column_name
from bannerlake.functions.text import has_label
from bannerlake.operators.cleaning import resolve_repeats, usable_records
from bannerlake.operators.dedup import keep_best
from bannerlake.sinks.store import Store
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    IMPRESSIONS,
    INSTALLS,
    USERS,
    Table,
)

Source = str | os.PathLike | Store
RowFilter = Callable[[DataFrame], DataFrame]


def deduplicate_profiles(users: DataFrame) -> DataFrame:
    """Deduplicate typed user rows by `user_id`, keeping the row that sorts first by the remaining columns."""
    return keep_best(users, ["user_id"])


class Loaded:
    """Lazy views of the six tables.

    `source` is an input folder, whose feeds are cleaned on the fly, or a store populated by a
    refresh. A store is cheaper to read because it is already deduplicated.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
        self._is_raw = isinstance(source, (str, os.PathLike))
        self._records: dict[str, DataFrame] = {}

    def records(self, table: Table, timed: bool = False) -> DataFrame:
        """Return typed rows without deduplicating, which avoids a shuffle when duplicates cannot affect the result."""
        if table.name not in self._records:
            double_columns = (
                F.col(name).cast("double").alias(double_column_name(name))
                for name in table.money_names
            )
            self._records[table.name] = (
                usable_records(read_feed(self.spark, self.source, table.feed), table)
                if self._is_raw
                else self.source.read(table).select(*table.field_names, *double_columns)
            )
        df = self._records[table.name]
        return df.filter(F.col(table.time_column).isNotNull()) if timed else df

    def _resolved(self, records: DataFrame, table: Table) -> DataFrame:
        return resolve_repeats(records, table) if self._is_raw else records

    def rows(self, table: Table) -> DataFrame:
        """Return the table's cleaned rows with all columns, deduplicated where the table requires it."""
        return self._resolved(self.records(table), table)

    def impressions(
        self, *columns: str, timed: bool = False, only: RowFilter | None = None
    ) -> DataFrame:
        """Return deduplicated impressions with banner, user, timestamp, click flag and any additional `columns`.

        `only` filters rows before the deduplication shuffle. If it keeps any duplicate of an impression,
        it must keep the one that deduplication would select.
        """
        # Ties are broken in schema order, so columns after the last requested one cannot affect the result and are pruned.
        required_columns = (*IMPRESSIONS.repeat_key, IMPRESSIONS.highest_wins)
        tiebreakers = [
            name for name in IMPRESSIONS.field_names if name not in required_columns
        ]
        needed_tiebreakers = tiebreakers[
            : max((tiebreakers.index(name) + 1 for name in columns), default=0)
        ]
        df = self.records(IMPRESSIONS, timed).select(
            *required_columns, *needed_tiebreakers
        )
        return self._resolved(only(df) if only else df, IMPRESSIONS).select(
            *required_columns, *columns
        )

    def campaign_impressions(
        self, timed: bool = False, only: RowFilter | None = None
    ) -> DataFrame:
        """Return impressions with a non-null `campaign_id`, whether or not it exists in the campaign table."""
        return self.impressions("campaign_id", timed=timed, only=only).filter(
            F.col("campaign_id").isNotNull()
        )

    def clicks(self, *columns: str) -> DataFrame:
        """Return timestamped clicks. Deduplication keeps the highest flag, so non-clicks are dropped before the shuffle."""
        return self.impressions(
            *columns, timed=True, only=lambda df: df.filter(F.col("is_clicked") > 0)
        )

    def installs(self, timed: bool = False) -> DataFrame:
        """Return all installs with a user ID, including duplicates."""
        return self.records(INSTALLS, timed)

    def distinct_installs(self) -> DataFrame:
        """Return one row per user and install timestamp."""
        return (
            self.installs(timed=True).select("user_id", "install_timestamp").distinct()
        )

    def first_installs(self) -> DataFrame:
        """Return each user's earliest `install_timestamp`."""
        return (
            self.installs(timed=True)
            .groupBy("user_id")
            .agg(F.min("install_timestamp").alias("install_timestamp"))
        )

    def actions(self, timed: bool = False) -> DataFrame:
        """Return all app sessions with a user ID, including duplicates."""
        return self.records(ACTIONS, timed)

    def sessions_with(self, label: str, timed: bool = False) -> DataFrame:
        """Return the user ID and start time of each app session whose actions include `label`."""
        return (
            self.actions(timed)
            .filter(has_label(F.col("actions"), label))
            .select("user_id", "session_start")
        )

    def banners(self) -> DataFrame:
        """Return one row per non-null banner ID."""
        return self._resolved(
            self.records(BANNERS).filter(F.col("banner_id").isNotNull()), BANNERS
        )

    def campaigns(self) -> DataFrame:
        """Return one row per non-null campaign ID. Budgets are unrounded from a feed and rounded to cents from a store."""
        return self._resolved(
            self.records(CAMPAIGNS).filter(F.col("campaign_id").isNotNull()), CAMPAIGNS
        )

    def profiles(self) -> DataFrame:
        """Return one row per user."""
        return (
            deduplicate_profiles(self.records(USERS))
            if self._is_raw
            else self.records(USERS)
        )
