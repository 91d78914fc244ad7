"""Pre-load audits of raw feeds: primary keys, column limits, parse failures and column profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.functions.measures import total
from bannerlake.functions.money import is_out_of_range
from bannerlake.functions.text import stored_length, exceeds_max_length
from bannerlake.operators.joins import union_all
from bannerlake.operators.rules import key_faults
from bannerlake.sources.feeds import read_feeds
from bannerlake.tables import FEEDS, MONEY, TABLES, TEXT, Field, Table
from bannerlake.workspace import create_local_df


def _key_findings(raw_df: DataFrame, feed: str, table: Table) -> DataFrame:
    key = F.col(table.primary_key)
    blocks_load = F.when(key.isNull(), not table.needs_user).otherwise(
        not table.repeat_key
    )
    return key_faults(raw_df, table.primary_key).select(
        F.lit(feed).alias("feed"),
        key.alias("key_value"),
        "row_count",
        blocks_load.alias("blocks_load"),
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate keys in the dimension feeds; `blocks_load` marks those that cleaning does not remove."""
    keyed_feeds = [feed for feed, table in FEEDS.items() if table.primary_key]
    return union_all(
        _key_findings(df, feed, FEEDS[feed])
        for feed, df in read_feeds(spark, folder, keyed_feeds).items()
    )


def _limit_finding(field: Field) -> Column:
    value = F.col(field.name)
    null_int = F.lit(None).cast("int")
    exceeds_limit = (
        exceeds_max_length(value, field.limit)
        if field.limit
        else is_out_of_range(field.form.parse(value))
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.limit).cast("int").alias("max_allowed"),
        (F.max(stored_length(value)) if field.limit else null_int).alias("longest"),
        F.count_if(exceeds_limit).alias("violations"),
    )


def _limit_findings(raw_df: DataFrame, feed: str, table: Table) -> DataFrame:
    findings = F.array(
        *(
            _limit_finding(field)
            for field in table.fields
            if field.limit or field.form is MONEY
        )
    )
    return raw_df.agg(findings.alias("findings")).select(
        F.lit(feed).alias("feed"), F.inline("findings")
    )


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Count length and range violations for each constrained column, scanning each feed once."""
    return union_all(
        _limit_findings(df, feed, FEEDS[feed])
        for feed, df in read_feeds(spark, folder, FEEDS).items()
    )


def _count_column_values(
    spark: SparkSession, folder: str, value_exprs: dict[str, dict[str, Column]]
) -> DataFrame:
    """Count rows by `feed`, `column_name` and the fields of that column's struct expression in `value_exprs`.

    Columns are encoded as integer indexes to reduce shuffle size. Each column also gets a
    zero-count placeholder row, so that it is reported even for an empty feed.
    """
    feeds = read_feeds(spark, folder, value_exprs)
    feed_dfs = []
    columns = []
    for feed, raw_df in feeds.items():
        exploded_df = raw_df.select(
            F.posexplode(F.array(*value_exprs[feed].values())).alias("position", "cell")
        )
        feed_dfs.append(
            exploded_df.select(
                (F.col("position") + len(columns)).alias("column_no"), "cell.*"
            )
        )
        columns += [(feed, name) for name in value_exprs[feed]]
    values_df = union_all(feed_dfs)
    feed_name, column_name = (
        F.lit(list(names))[F.col("column_no")] for names in zip(*columns)
    )
    counts_df = values_df.groupBy(*values_df.columns).agg(F.count("*").alias("rows"))
    zeros_df = create_local_df(
        spark,
        [(*column, 0) for column in columns],
        "feed string, column_name string, rows long",
    )
    return union_all(
        [
            counts_df.withColumns({"feed": feed_name, "column_name": column_name}),
            zeros_df,
        ]
    )


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("rows")))


def _most_frequent_value(value: Column) -> Column:
    """Return the most frequent non-null value from value counts, breaking ties by the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col("rows"), value.alias("value")))
    )["value"]


def _parse_status(field: Field) -> Column:
    text = F.col(field.name)
    return F.struct(
        text.isNull().alias("is_missing"),
        F.when(field.form.parse(text).isNull(), text).alias("bad_text"),
    )


def parse_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count timestamps, flags, dates and budgets that parse to null, and report the most frequent unparseable value.

    Parseable values collapse into one group before the shuffle, so only unparseable text is shuffled.
    """
    status_exprs = {
        table.feed: {
            field.name: _parse_status(field)
            for field in table.fields
            if field.form is not TEXT
        }
        for table in TABLES
    }
    is_missing = F.col("is_missing")
    bad_text = F.col("bad_text")
    return (
        _count_column_values(
            spark,
            folder,
            {feed: columns for feed, columns in status_exprs.items() if columns},
        )
        .groupBy("feed", "column_name")
        .agg(
            _count_rows_where(is_missing).alias("missing"),
            _count_rows_where(bad_text.isNotNull()).alias("unreadable"),
            _count_rows_where(~is_missing & bad_text.isNull()).alias("readable"),
            _most_frequent_value(bad_text).alias("commonest_unreadable"),
        )
    )


def profile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column's nulls, padding, distinct values, lengths and top value from one set of value counts."""
    exprs = {
        table.feed: {
            name: F.struct(F.col(name).alias("value")) for name in table.field_names
        }
        for table in TABLES
    }
    value = F.col("value")
    return (
        _count_column_values(spark, folder, exprs)
        .groupBy("feed", "column_name")
        .agg(
            total("rows").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            _most_frequent_value(value).alias("top_value"),
            F.max(F.when(value.isNotNull(), F.col("rows")).otherwise(0)).alias(
                "top_count"
            ),
        )
    )
