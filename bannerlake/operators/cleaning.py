"""Parse, validate and deduplicate raw feeds according to their table definitions."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.functions.money import double_column_name
from bannerlake.functions.parsing import parse_amount
from bannerlake.operators.dedup import keep_best
from bannerlake.tables import TEXT, Table


@lru_cache(maxsize=32)
def _get_parse_expressions(table: Table, context: SparkContext) -> dict[str, Column]:
    """Return the parse expressions for a table's fields. They are slow to build, so they are cached per Spark context."""
    return {
        field.name: field.form.parse(F.col(field.name))
        for field in table.fields
        if field.form is not TEXT
    }


def parse_fields(raw: DataFrame, table: Table) -> DataFrame:
    """Parse each field to its declared type, passing other columns through unchanged.

    Each money column is followed by its value as a double, in a column named by `double_column_name`.
    """
    for name in table.money_names:
        index = raw.columns.index(name) + 1
        raw = raw.select(
            *raw.columns[:index],
            parse_amount(F.col(name)).alias(double_column_name(name)),
            *raw.columns[index:]
        )
    return raw.withColumns(_get_parse_expressions(table, raw.sparkSession.sparkContext))


def is_valid_row(table: Table) -> Column:
    """Check that `user_id` is not null if the table requires it. A blank id is valid."""
    return F.col("user_id").isNotNull() if table.needs_user else F.lit(True)


def usable_records(raw: DataFrame, table: Table) -> DataFrame:
    """Filter to valid rows and parse them, keeping duplicates."""
    return parse_fields(raw.filter(is_valid_row(table)), table)


def resolve_repeats(records: DataFrame, table: Table) -> DataFrame:
    """Deduplicate the records if the table defines a deduplication key."""
    return (
        keep_best(records, table.repeat_key, table.highest_wins)
        if table.repeat_key
        else records
    )


def clean_feed(raw: DataFrame, table: Table) -> DataFrame:
    """Validate, parse and deduplicate a raw feed for loading."""
    return resolve_repeats(usable_records(raw, table), table)
