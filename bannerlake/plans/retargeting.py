"""Export CSV retargeting lists of subscribers who clicked a campaign's banners but do not have the app."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import RUN_DATE
from bannerlake.files import literally
from bannerlake.functions.times import timestamp_literal
from bannerlake.operators.joins import LookupTable
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.sources.csv_files import DIALECT
from bannerlake.workspace import new_folder

_CSV_WRITE_OPTIONS = DIALECT | {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def retargeting_audiences(loaded: Loaded, run_date: date) -> DataFrame:
    """Return the active subscribers without the app who clicked each active campaign, with their last click."""
    active_campaigns = loaded.campaigns().filter(
        (F.col("start_date") <= run_date) & (F.col("end_date") >= run_date)
    )
    app_users = (
        loaded.installs()
        .select("user_id")
        .union(loaded.actions().select("user_id"))
        .distinct()
    )
    active_subscribers = loaded.profiles().filter(
        F.col("date_end").isNull() | (F.col("date_end") >= run_date)
    )
    eligible_users = active_subscribers.select("user_id", "segment").join(
        app_users, "user_id", "anti"
    )

    event_time = F.col("event_timestamp")
    banner_id = F.col("banner_id")
    last_banner = F.min(
        F.struct(
            timestamp_literal(run_date) - event_time, banner_id.isNull(), banner_id
        )
    )["banner_id"]
    return (
        loaded.clicks("campaign_id")
        .filter(event_time < timestamp_literal(run_date))
        .groupBy("campaign_id", "user_id")
        .agg(
            F.count("*").alias("clicked"),
            F.max(event_time).alias("last_click"),
            last_banner.alias("banner_id"),
        )
        .join(eligible_users, "user_id")
        .transform(
            LookupTable(active_campaigns.select("campaign_id"), "campaign_id").attach,
            "semi",
        )
        .select(
            "campaign_id", "user_id", "segment", "clicked", "last_click", "banner_id"
        )
    )


def export_retargeting_lists(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write each active campaign's retargeting list as semicolon-delimited CSV, and return the rows read back.

    The output is the `lists` table under `location`, partitioned by campaign. Each run overwrites the
    whole table, which removes the lists of ended campaigns. Empty strings are read back as null.
    """
    path = f"{location or new_folder(spark, 'retargeting')}/lists"
    audiences = retargeting_audiences(Loaded(spark, source), run_date)
    # Use a prefix plus a hash: an ID may be too long for a directory name, or differ from another only in case.
    partition_value = F.concat_ws(
        "-",
        F.regexp_extract("campaign_id", r"\w{0,50}", 0),
        F.hex(F.xxhash64("campaign_id")),
    )
    writer = (
        audiences.withColumn("campaign", partition_value)
        .hint("rebalance", "campaign")
        .write.partitionBy("campaign")
    )
    writer.options(partitionOverwriteMode="static", **_CSV_WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )
    return spark.read.options(**_CSV_WRITE_OPTIONS).csv(
        literally(path), audiences.schema, multiLine=True, recursiveFileLookup=True
    )
