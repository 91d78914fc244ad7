"""String expressions shared by load jobs and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_length(text: Column) -> Column:
    """Return the length in code points, excluding trailing spaces, which do not count towards a column's limit."""
    return F.length(F.rtrim(text))


def exceeds_max_length(text: Column, max_length: int) -> Column:
    """Return whether the stored length of `text` exceeds `max_length`. False for null."""
    return (
        text.isNotNull()
        & (F.octet_length(text) > max_length)
        & (stored_length(text) > max_length)
    )


def action_labels(actions: Column) -> Column:
    """Split an action list on `;` and `,` into trimmed, lowercase, non-empty labels, preserving order."""
    return F.array_remove(F.split(F.trim(F.lower(actions)), " *+[;,] *+"), "")


def has_label(actions: Column, label: str) -> Column:
    """Return whether an action list contains `label`. False for null."""
    return actions.isNotNull() & F.array_contains(action_labels(actions), label)
