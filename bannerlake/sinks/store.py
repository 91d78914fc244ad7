"""The storage backend interface used to load the six tables."""

import logging
from collections.abc import Callable
from typing import Protocol, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from bannerlake.tables import Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class WriteError(RuntimeError):
    """Raised when a write reports success but leaves incorrect data."""


class Store(Protocol):
    """A set of tables that are fully overwritten from validated Parquet snapshots."""

    def create_tables(self, *tables: Table) -> None:
        """Create the schema and any missing tables, leaving existing tables unchanged."""

    def snapshot_folder(self, table: Table, run_id: str) -> str:
        """Return the directory where a run stages the table's next snapshot."""

    def publish(
        self, table: Table, snapshot_path: str, row_count: int | None = None
    ) -> None:
        """Overwrite the table with the Parquet data at `snapshot_path`. Passing `row_count` may save a scan."""

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents."""


def retry_once(target_name: str, write: Callable[[int], Result]) -> Result:
    """Call `write` with attempt number 1; on failure, log the error and retry with attempt number 2."""
    try:
        return write(1)
    except (PySparkException, Py4JJavaError, WriteError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        log.warning(
            "Writing %s failed and is tried once more: %s",
            target_name,
            cause.partition("\n")[0],
        )
    return write(2)
