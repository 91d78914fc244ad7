"""The denormalized reporting table: impressions enriched with banner, campaign and subscriber attributes."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from bannerlake.defaults import RUN_DATE
from bannerlake.functions.measures import event_day
from bannerlake.operators.joins import LookupTable
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.plans.staging import to_stored_schema, overwrite_table_prepartitioned
from bannerlake.sinks.catalog import CatalogStore
from bannerlake.sinks.snapshots import get_table_layout, with_layout_columns
from bannerlake.tables import BANNERS, CAMPAIGNS, IMPRESSIONS, PROCESSING_DATE, USERS
from bannerlake.workspace import run_concurrently

_DIMENSION_COLUMNS = {
    BANNERS: ("creative_type", "size", "target_audience_segment"),
    CAMPAIGNS: ("daily_budget",),
    USERS: ("segment", "tariff"),
}

MART = replace(
    IMPRESSIONS,
    name="impression_mart",
    measures=(
        *(
            table.stored_schema[name]
            for table, names in _DIMENSION_COLUMNS.items()
            for name in names
        ),
        StructField("in_flight", BooleanType()),
        StructField("had_app", BooleanType()),
    ),
)


def impression_mart(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Overwrite `impression_mart` using the fact table layout, and return its rows, one per impression.

    `in_flight` flags impressions within the campaign's dates, and `had_app` those whose user had installed by then.
    Each is null if a required timestamp or date is missing. Unmatched banners, campaigns and users yield nulls.
    """
    store = store or CatalogStore.empty(spark)
    loaded = Loaded(spark, source)
    # Pre-join profiles and first installs so the impressions are joined on user_id only once.
    users = (
        loaded.profiles()
        .select("user_id", *_DIMENSION_COLUMNS[USERS])
        .join(loaded.first_installs(), "user_id", "full")
    )
    dimensions = {
        "banner_id": loaded.banners().select("banner_id", *_DIMENSION_COLUMNS[BANNERS]),
        "campaign_id": loaded.campaigns().select(*CAMPAIGNS.field_names),
        "user_id": users,
    }
    lookups = run_concurrently(
        spark, lambda join_key: LookupTable(dimensions[join_key], join_key), dimensions
    )
    layout = get_table_layout(MART)
    # Apply broadcast joins after the last shuffle to avoid shuffling their columns.
    df = loaded.rows(IMPRESSIONS)
    for large_lookup in (lookup for lookup in lookups if not lookup.fits_in_memory):
        df = large_lookup.attach(df, "left", keys_like=loaded.records(IMPRESSIONS))
    df = layout.spread(with_layout_columns(df, MART))
    for broadcast_lookup in (lookup for lookup in lookups if lookup.fits_in_memory):
        df = broadcast_lookup.attach(df, "left")

    event_time = F.col("event_timestamp")
    start_date = F.col("start_date")
    end_date = F.col("end_date")
    flags = {
        "in_flight": F.when(
            start_date.isNotNull() & end_date.isNotNull(),
            event_day().between(start_date, end_date),
        ),
        "had_app": F.when(
            event_time.isNotNull(),
            F.coalesce(F.col("install_timestamp") <= event_time, F.lit(False)),
        ),
    }
    overwrite_table_prepartitioned(
        store,
        MART,
        to_stored_schema(df.withColumns(flags), MART, run_date, *layout.place_columns),
    )
    return store.read(MART).drop(PROCESSING_DATE)
