"""Match the annotated headers of an export, such as `is_clicked (0/1)`, to a table's columns."""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.tables import Table


class HeaderError(ValueError):
    """Raised when a feed's headers do not match its table's schema."""


def clean_header(name: str) -> str:
    """Join a header's alphanumeric tokens with `_`, preserving case. Return it unchanged if it has none."""
    return "_".join(re.findall(r"[^\W_]+", name)) or name


def clean_header_value(name: Column) -> Column:
    """Normalize a column of header names using the same rules as `clean_header`."""
    cleaned = F.btrim(F.regexp_replace(name, r"[^\p{L}\p{N}]+", "_"), F.lit("_"))
    return F.when(cleaned != "", cleaned).otherwise(name)


def match_headers(headers: list[str], table: Table) -> list[str]:
    """Map each header to its target column name.

    Raises `HeaderError` listing all unknown, duplicate and missing required columns.
    """
    column_names = [
        table.header_names.get(clean_header(header).lower()) for header in headers
    ]
    errors = [
        f"unknown column {header!r}"
        for header, name in zip(headers, column_names)
        if name is None
    ]
    for name, count in Counter(filter(None, column_names)).items():
        if count > 1:
            duplicate_headers = " and ".join(
                repr(header)
                for header, target in zip(headers, column_names)
                if target == name
            )
            errors.append(f"{duplicate_headers} name the same column")
    errors += [
        f"missing column {name}"
        for name in table.required_names
        if name not in column_names
    ]
    if errors:
        raise HeaderError(f"Feed for {table.name} refused: {'; '.join(errors)}")
    return column_names


def align_columns(df: DataFrame, table: Table) -> DataFrame:
    """Rename and reorder columns to match the table, casting to string. Missing optional columns are null."""
    if df.schema == table.raw_schema:
        return df
    column_names = match_headers(df.columns, table)
    column_exprs = {
        name: F.col(name) if name in column_names else F.lit(None)
        for name in table.field_names
    }
    return df.toDF(*column_names).select(
        *(expr.cast("string").alias(name) for name, expr in column_exprs.items())
    )
