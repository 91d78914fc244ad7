"""Parse semicolon-delimited CSV stored in a string column.

Spark's CSV reader assumes one header for all files and does not number records. Use these
expressions when per-file headers or record positions are needed.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching time linear and stack depth constant on long fields.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+)++'
_FIELD_PATTERN = r';((?:[^";]++|"[^"]*+"?+)*+)'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some exporters add."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def records(content: Column) -> Column:
    """Split file content into records at unquoted line breaks, keeping the header and skipping empty lines."""
    return F.regexp_extract_all(
        strip_byte_order_mark(content), F.lit(_RECORD_PATTERN), 0
    )


def extract_first_record(prefix: str) -> tuple[str, bool]:
    """Return the first record in a file prefix and whether it is terminated within that prefix."""
    match = re.search(_RECORD_PATTERN, prefix)
    return (match[0], match.end() < len(prefix)) if match else ("", False)


def count_records(content: Column) -> Column:
    """Count the records in a file, excluding the header."""
    return F.greatest(F.array_size(records(content)) - 1, F.lit(0)).cast("long")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes, so a plain split is the fast path."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ";")
    )


def get_field(record_fields: Column, index: Column) -> Column:
    """Return the field at the zero-based `index`, or null if it is empty or the index is out of bounds."""
    return F.nullif(F.get(record_fields, index), F.lit(""))


def parse_header(content: Column) -> Column:
    """Return the fields of a file's first record, or an empty array for an empty file."""
    header = F.regexp_extract(strip_byte_order_mark(content), _RECORD_PATTERN, 0)
    return F.when(header != "", fields(header)).otherwise(F.array())
