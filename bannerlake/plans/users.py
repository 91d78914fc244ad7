"""Load strategies for user exports: all-or-nothing reload, quarantine, upsert and SCD Type 2 history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from bannerlake.defaults import NEXT_RUN_DATE, RUN_DATE
from bannerlake.operators.activity import ACTIVITY_COUNTS
from bannerlake.operators.cleaning import parse_fields, usable_records
from bannerlake.operators.joins import LookupTable
from bannerlake.operators.rules import any_of, key_faults, limit_faults
from bannerlake.plans.loaded import deduplicate_profiles
from bannerlake.plans.loads import reload_table
from bannerlake.plans.staging import to_stored_schema, overwrite_table
from bannerlake.sinks.catalog import CatalogStore
from bannerlake.sinks.store import Store
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import NEXT_USERS_FEED, PROCESSING_DATE, USERS, Field

USER_HISTORY = replace(
    USERS,
    name="cd_user_history",
    measures=(
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ),
    primary_key=None,
)
QUARANTINE = replace(
    USERS,
    name="cd_user_quarantine",
    fields=tuple(Field(name) for name in USERS.field_names),
    measures=(StructField("verdict", StringType()),),
    primary_key=None,
)
ACTIVITY_SUMMARY = replace(
    USERS,
    name="user_activity_summary",
    fields=(Field("user_id"),),
    measures=(
        StructField("has_profile", BooleanType()),
        *(StructField(name, StringType()) for name in ("segment", "tariff")),
        *(StructField(name, LongType()) for name in ACTIVITY_COUNTS),
        StructField("top_placement", StringType()),
        *(
            StructField(name, TimestampNTZType())
            for name in ("first_install", "last_seen")
        ),
    ),
)

# (user feed, run date) pairs, in load order.
Exports = Sequence[tuple[str, date]]
BOTH_EXPORTS: Exports = ((USERS.feed, RUN_DATE), (NEXT_USERS_FEED, NEXT_RUN_DATE))


def _read_exported_profiles(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return deduplicate_profiles(usable_records(read_feed(spark, folder, feed), USERS))


def compare_profiles(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each user's `old` and `new` row (null if absent), with the `change_type` and `changed_columns`.

    Both sides have one row per user, so the join cannot be skewed. `change_type` is null for unchanged users.
    """
    old, new = F.col("old"), F.col("new")
    attributes = [name for name in USERS.field_names if name != USERS.primary_key]
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in attributes)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        old_df.select("user_id", F.struct("*").alias("old"))
        .join(new_df.select("user_id", F.struct("*").alias("new")), "user_id", "full")
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns",
            F.when(F.col("change_type") == "changed", changed_columns),
        )
    )


def upsert_profiles(store: Store, profiles: DataFrame, run_date: date) -> None:
    """Insert new users and update changed ones. All other rows keep their values and processing date."""
    store.create_tables(USERS)
    diff_df = compare_profiles(
        store.read(USERS), to_stored_schema(profiles, USERS, run_date)
    )
    merged_row = F.when(
        F.col("change_type").isin("added", "changed"), F.col("new")
    ).otherwise(F.col("old"))
    overwrite_table(
        store, USERS, diff_df.select(merged_row.alias("row")).select("row.*")
    )


def record_history(store: Store, profiles: DataFrame, run_date: date) -> None:
    """Idempotently merge a full export into the SCD Type 2 history, closing outdated versions and opening new ones."""
    store.create_tables(USER_HISTORY)
    history = store.read(USER_HISTORY)
    is_current = F.col("valid_to").isNull()
    incoming_df = profiles.withColumns(
        {"valid_from": F.lit(run_date), "valid_to": F.lit(None)}
    )
    has_changed = F.col("change_type").isNotNull()
    old_version = F.col("old").withField(
        "valid_to", F.when(has_changed, F.lit(run_date))
    )
    new_version = F.when(has_changed, F.col("new"))
    merged_df = (
        compare_profiles(
            history.filter(is_current),
            to_stored_schema(incoming_df, USER_HISTORY, run_date),
        )
        .select(F.explode(F.array(old_version, new_version)).alias("version"))
        .filter(F.col("version").isNotNull())
        .select("version.*")
    )
    overwrite_table(
        store, USER_HISTORY, history.filter(~is_current).unionByName(merged_df)
    )


def with_validation_status(raw_df: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first validation rule each raw user row violates, or `ok`."""
    duplicate_ids = LookupTable(key_faults(raw_df, "user_id"), "user_id")
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(any_of(limit_faults(USERS).values()), "too_long")
        .when(F.col("row_count").isNotNull(), "repeated_key")
        .otherwise("ok")
    )
    return duplicate_ids.attach(raw_df, "left").select(
        *raw_df.columns, status.alias("verdict")
    )


def guarded_reload(
    spark: SparkSession,
    folder: str,
    exports: Exports = BOTH_EXPORTS,
    store: Store | None = None,
) -> DataFrame:
    """Reload the user table from each export in order and return its final contents.

    An export that violates the primary key or a column limit is rejected entirely: the reason is
    logged and the existing rows are kept. The default store starts empty.
    """
    store = store or CatalogStore.empty(spark)
    for feed, run_date in exports:
        reload_table(store, USERS, read_feed(spark, folder, feed), run_date)
    return store.read(USERS)


def quarantine_user_rows(
    spark: SparkSession,
    folder: str,
    feed: str = NEXT_USERS_FEED,
    run_date: date = NEXT_RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Load an export's valid rows, quarantine the rest as raw text, and return all with their validation status."""
    store = store or CatalogStore.empty(spark)
    status_df = with_validation_status(read_feed(spark, folder, feed))
    is_valid = F.col("verdict") == "ok"
    overwrite_table(
        store,
        QUARANTINE,
        to_stored_schema(status_df.filter(~is_valid), QUARANTINE, run_date),
    )
    overwrite_table(
        store,
        USERS,
        to_stored_schema(
            parse_fields(status_df.filter(is_valid), USERS), USERS, run_date
        ),
    )
    valid_df = store.read(USERS).select(
        *USERS.field_names, F.lit("ok").alias("verdict")
    )
    return valid_df.unionByName(
        parse_fields(store.read(QUARANTINE).drop(PROCESSING_DATE), USERS)
    )


def diff_user_exports(
    spark: SparkSession,
    folder: str,
    old_feed: str = USERS.feed,
    new_feed: str = NEXT_USERS_FEED,
) -> DataFrame:
    """Return the users a reload from the new export would add, remove or change, ignoring date format differences."""
    diff_df = compare_profiles(
        *(_read_exported_profiles(spark, folder, feed) for feed in (old_feed, new_feed))
    )
    return diff_df.filter(F.col("change_type").isNotNull()).select(
        "user_id", "change_type", "changed_columns"
    )


def upsert_users(
    spark: SparkSession,
    folder: str,
    exports: Exports = BOTH_EXPORTS,
    store: Store | None = None,
) -> DataFrame:
    """Upsert each export in order and return the user table. Users missing from a later export are retained."""
    store = store or CatalogStore.empty(spark)
    for feed, run_date in exports:
        upsert_profiles(store, _read_exported_profiles(spark, folder, feed), run_date)
    return store.read(USERS)


def user_history(
    spark: SparkSession,
    folder: str,
    exports: Exports = BOTH_EXPORTS,
    store: Store | None = None,
) -> DataFrame:
    """Apply each export in order and return the full SCD Type 2 user history; `valid_to` is exclusive."""
    store = store or CatalogStore.empty(spark)
    for feed, run_date in exports:
        record_history(store, _read_exported_profiles(spark, folder, feed), run_date)
    return (
        store.read(USER_HISTORY)
        .drop(PROCESSING_DATE)
        .withColumn("is_current", F.col("valid_to").isNull())
    )
