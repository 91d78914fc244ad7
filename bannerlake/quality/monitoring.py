"""Audits that compare a feed with its history to detect missing exports, resent files and data drift."""

from collections import deque
from datetime import date

import pandas
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.defaults import RUN_DATE
from bannerlake.functions.measures import event_day, total
from bannerlake.functions.times import seconds_between
from bannerlake.operators.dedup import keep_best
from bannerlake.operators.joins import LookupTable, union_all
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.sources.export_files import read_export_files
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import FACTS, IMPRESSIONS, LATE_IMPRESSIONS_FEED
from bannerlake.workspace import checkpoint, checkpoint_with_metrics

# Impression columns whose value distributions should be stable across deliveries.
DRIFT_COLUMNS = ["placement", "device_type", "os", "geo", "is_clicked"]


def feed_volume_gaps(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    baseline_days: int = 7,
    least_share: float = 0.5,
    least_usual: float = 10.0,
) -> DataFrame:
    """Compare each fact feed's daily volume with a rolling baseline and flag days that may be missing an export.

    A feed starts at its first `baseline_days` consecutive days with records, which skips old outlier timestamps,
    and has one row per day up to but excluding `run_date`. After this warm-up, `usual_records` is the mean of
    the last `baseline_days` unflagged days, so an outage never becomes the baseline. `is_short` flags a day below
    `least_share` of the baseline, provided the baseline is at least `least_usual`. `silent_hours` counts the
    day's clock hours without records.
    """

    def flag_low_volume_days(feed_pdf: pandas.DataFrame) -> pandas.DataFrame:
        """Evaluate days in order, as each result depends on earlier ones. Group size is bounded by the date range."""
        daily = feed_pdf.set_index(pandas.DatetimeIndex(feed_pdf.event_day))[
            ["records", "hours"]
        ]
        daily = daily.reindex(
            pandas.date_range(daily.index.min(), run_date, inclusive="left"),
            fill_value=0,
        )
        baseline_counts = deque(maxlen=baseline_days)
        results = []
        for day, record_count, active_hours in daily.itertuples():
            baseline = (
                sum(baseline_counts) / baseline_days
                if len(baseline_counts) == baseline_days
                else None
            )
            is_low_volume = (
                baseline is not None
                and baseline >= least_usual
                and record_count < least_share * baseline
            )
            if not is_low_volume:
                baseline_counts.append(record_count)
            results.append(
                (
                    feed_pdf.table_name[0],
                    day.date(),
                    record_count,
                    24 - active_hours,
                    baseline,
                    is_low_volume,
                )
            )
        return pandas.DataFrame(results)

    loaded = Loaded(spark, source)
    day = F.col("event_day")
    event_times = union_all(
        loaded.records(table, timed=True)
        .select(F.lit(table.name), table.time_column)
        .toDF("table_name", "time")
        for table in FACTS
    )
    feed_window = Window.partitionBy("table_name").orderBy(day)
    is_streak_start = (
        F.datediff(F.lead(day, baseline_days - 1).over(feed_window), day)
        == baseline_days - 1
    )
    counts_schema = "table_name string, event_day date, records long, silent_hours long"
    return (
        event_times.groupBy("table_name", event_day("time"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(F.hour("time")).alias("hours"),
        )
        .where(day < run_date)
        .withColumn("opens_a_run", is_streak_start)
        .withColumn("has_begun", F.bool_or("opens_a_run").over(feed_window))
        .where("has_begun")
        .groupBy("table_name")
        .applyInPandas(
            flag_low_volume_days,
            f"{counts_schema}, usual_records double, is_short boolean",
        )
    )


def value_drift(old_df: DataFrame, new_df: DataFrame, columns: list[str]) -> DataFrame:
    """Measure each string column's distribution drift from `old_df` to `new_df`, counting null as a value.

    `distance` is the total variation distance between the two distributions, or null if either
    side is empty. `unseen_values` counts values found only in `new_df`, `unseen_rows` counts their
    rows, and `commonest_unseen` is the most frequent non-null one.
    """
    value = F.col("value")
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    value_counts, row_totals = checkpoint_with_metrics(
        union_all(
            [
                old_df.withColumn("is_new", F.lit(False)),
                new_df.withColumn("is_new", F.lit(True)),
            ]
        )
        .unpivot("is_new", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        ),
        old=total(old_rows) / len(columns),
        new=total(new_rows) / len(columns),
    )
    share_diff = F.try_divide(new_rows, F.lit(row_totals["new"])) - F.try_divide(
        old_rows, F.lit(row_totals["old"])
    )
    is_unseen = old_rows == 0
    return value_counts.groupBy("column_name").agg(
        (F.sum(F.abs(share_diff)) / 2).alias("distance"),
        F.count_if(is_unseen).alias("unseen_values"),
        total(F.when(is_unseen, new_rows)).alias("unseen_rows"),
        F.min(F.when(is_unseen & value.isNotNull(), F.struct(-new_rows, value)))[
            "value"
        ].alias("commonest_unseen"),
    )


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in `DRIFT_COLUMNS` between historical and late-arriving impressions before they are merged."""
    history_df, late_df = (
        read_feed(spark, folder, feed)
        for feed in (IMPRESSIONS.feed, LATE_IMPRESSIONS_FEED)
    )
    return value_drift(history_df, late_df, DRIFT_COLUMNS)


def resent_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-empty exports that exactly duplicate an earlier file and would double-count installs and sessions.

    Each row has the `original_file_id`, the `delay_seconds` since it arrived, and the count of duplicate `records`.
    Files are compared by digest, so their contents are never shuffled.
    """
    key = ("file_name", "digest")
    exports = read_export_files(spark, folder)
    files = checkpoint(
        exports.measured(exports.files).select(
            "file_id", "received_at", *key, "records"
        )
    )
    earliest = keep_best(
        files.select(*key, "received_at", "file_id"), key, copies=F.count("*")
    )
    originals = earliest.where(F.col("copies") > 1).toDF(
        *key, "first_received_at", "original_file_id", "copies"
    )
    delay = seconds_between(F.col("first_received_at"), F.col("received_at"))
    return (
        LookupTable(originals, *key)
        .attach(files.where(F.col("records") > 0))
        .where(F.col("file_id") != F.col("original_file_id"))
        .select(
            "file_id",
            "file_name",
            "original_file_id",
            delay.alias("delay_seconds"),
            "records",
        )
    )
