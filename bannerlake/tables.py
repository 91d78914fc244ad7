"""Declarative definitions of the six tables in the operational data store (ODS).

Readers, loads, checks and sinks all use these definitions, so a new column or length limit
only needs to be added here.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bannerlake.functions import parsing
from bannerlake.functions.money import STORED_MONEY

SCHEMA = "ods"
PROCESSING_DATE = "processing_date"


@dataclass(frozen=True)
class FieldFormat:
    """The format of an exported value: its parser and its stored data type."""

    parse: Callable[[Column], Column]
    stored_type: DataType


TEXT = FieldFormat(lambda text: text, StringType())
TIME = FieldFormat(parsing.parse_time, TimestampNTZType())
DAY = FieldFormat(parsing.parse_day, DateType())
DOTTED_DATE = FieldFormat(parsing.parse_dotted_date, DateType())
FLAG = FieldFormat(parsing.parse_flag, IntegerType())
MONEY = FieldFormat(parsing.parse_money, STORED_MONEY)


@dataclass(frozen=True)
class Field:
    """An exported column. `export_name` is its normalized CSV header, if different from `name`."""

    name: str
    form: FieldFormat = TEXT
    limit: int | None = None
    required: bool = False
    export_name: str | None = None


@dataclass(frozen=True)
class Table:
    """A stored table and its source feed.

    Loads deduplicate on `repeat_key`, keeping the row with the highest value in the `highest_wins` column.
    Ties are broken by the remaining fields in table order, ascending with nulls last.
    """

    name: str
    feed: str
    file_name: str
    fields: tuple[Field, ...]
    measures: tuple[StructField, ...] = ()
    needs_user: bool = False
    repeat_key: tuple[str, ...] = ()
    highest_wins: str | None = None
    primary_key: str | None = None
    time_column: str | None = None
    lookup_columns: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        """The stored names of the exported columns."""
        return [field.name for field in self.fields]

    @property
    def required_names(self) -> list[str]:
        """The names of the columns required in the feed."""
        return [field.name for field in self.fields if field.required]

    @property
    def limited_fields(self) -> list[Field]:
        """The text columns that have a length limit."""
        return [field for field in self.fields if field.limit]

    @property
    def money_names(self) -> list[str]:
        """The names of the exported monetary columns."""
        return [field.name for field in self.fields if field.form is MONEY]

    @property
    def header_names(self) -> dict[str, str]:
        """A mapping from each accepted header, normalized and lowercased, to its stored column name."""
        return {
            header: field.name
            for field in self.fields
            for header in (field.name, field.export_name)
            if header
        }

    @property
    def raw_schema(self) -> StructType:
        """The schema of the raw feed, with every column as a string."""
        return StructType(
            [StructField(name, StringType()) for name in self.field_names]
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema of the stored table: typed fields, computed measures and the processing date."""
        typed_fields = [
            StructField(field.name, field.form.stored_type) for field in self.fields
        ]
        return StructType(
            [*typed_fields, *self.measures, StructField(PROCESSING_DATE, DateType())]
        )


# File names, headers and length limits are dictated by the source systems and downstream consumers.
IMPRESSIONS = Table(
    name="fct_banners",
    feed="raw_impressions",
    file_name="Fct_banners_show.csv",
    fields=(
        Field("banner_id", limit=50, required=True),
        Field("campaign_id", limit=50, required=True),
        Field("user_id", limit=50, required=True),
        Field("event_timestamp", TIME, required=True, export_name="timestamp"),
        Field("placement", limit=100, export_name="placement_сайт_приложение_соцсеть"),
        Field("device_type", limit=50),
        Field("os", limit=50),
        Field("geo", limit=50),
        Field("is_clicked", FLAG, required=True, export_name="is_clicked_0_1"),
    ),
    needs_user=True,
    # The timestamp comes first because Spark sorts fastest when the leading sort key has high cardinality.
    repeat_key=("event_timestamp", "user_id", "banner_id"),
    highest_wins="is_clicked",
    time_column="event_timestamp",
    lookup_columns=("campaign_id", "user_id"),
)

INSTALLS = Table(
    name="installs",
    feed="raw_installs",
    file_name="Installs.csv",
    fields=(
        Field("user_id", limit=50, required=True),
        Field("install_timestamp", TIME, required=True),
        Field("source", limit=100, export_name="source_баннер_органика_другое"),
    ),
    needs_user=True,
    time_column="install_timestamp",
    lookup_columns=("user_id",),
)

ACTIONS = Table(
    name="fct_actions",
    feed="raw_actions",
    file_name="Fct_actions.csv",
    fields=(
        Field("user_id", limit=50, required=True),
        Field("session_start", TIME, required=True),
        Field("actions", export_name="actions_регистрация_первый_заказ_и_т_д"),
    ),
    needs_user=True,
    time_column="session_start",
    lookup_columns=("user_id",),
)

BANNERS = Table(
    name="cd_banner",
    feed="raw_banners",
    file_name="CD_banner.csv",
    fields=(
        Field("banner_id", limit=50, required=True),
        Field(
            "creative_type",
            limit=50,
            export_name="creative_type_статика_видео_анимация",
        ),
        Field("message", export_name="message_сообщение_на_баннере"),
        Field("size", limit=50),
        Field("target_audience_segment", limit=100),
    ),
    repeat_key=("banner_id",),
    primary_key="banner_id",
)

CAMPAIGNS = Table(
    name="cd_campaign",
    feed="raw_campaigns",
    file_name="CD_campaign.csv",
    fields=(
        Field("campaign_id", limit=50, required=True),
        Field("daily_budget", MONEY, required=True),
        Field("start_date", DOTTED_DATE, required=True),
        Field("end_date", DOTTED_DATE, required=True),
    ),
    measures=(
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("calculated_cpm", STORED_MONEY),
        StructField("calculated_cpc", STORED_MONEY),
    ),
    repeat_key=("campaign_id",),
    primary_key="campaign_id",
)

USERS = Table(
    name="cd_user",
    feed="raw_users",
    file_name="CD_user.csv",
    fields=(
        Field("user_id", limit=50, required=True),
        Field("segment", limit=50),
        Field("tariff", limit=50),
        Field("date_create", DAY, required=True),
        Field("date_end", DAY, required=True),
    ),
    needs_user=True,
    primary_key="user_id",
)

FACTS = (IMPRESSIONS, INSTALLS, ACTIONS)
DIMENSIONS = (BANNERS, CAMPAIGNS, USERS)
TABLES = (*FACTS, *DIMENSIONS)

# Feeds for a follow-up load: late-arriving impressions and new full snapshots of two dimensions.
LATE_IMPRESSIONS_FEED = "raw_impressions_late"
NEXT_USERS_FEED = "raw_users_next"
NEXT_CAMPAIGNS_FEED = "raw_campaigns_next"

FEEDS = {table.feed: table for table in TABLES} | {
    LATE_IMPRESSIONS_FEED: IMPRESSIONS,
    NEXT_USERS_FEED: USERS,
    NEXT_CAMPAIGNS_FEED: CAMPAIGNS,
}
