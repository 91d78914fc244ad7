"""A store backed by Parquet tables in the Spark catalog."""

import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bannerlake.files import HadoopFileSystem
from bannerlake.sinks.day_tables import DayTable
from bannerlake.sinks.snapshots import open_snapshot, schema_with_layout_columns
from bannerlake.sizing import size_tasks_for
from bannerlake.tables import SCHEMA, Table
from bannerlake.workspace import new_folder, unique_name


class SchemaConflictError(ValueError):
    """Raised when the schema is already registered in the catalog with a different location."""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogStore:
    """A store of external tables, each pointing at its latest validated snapshot.

    Publishing only updates the table location, so data is written once, readers never see a partial
    load, and running queries keep their files. Merges modify the published snapshot in place.
    Older snapshots are never deleted here; expire them with the storage system's retention policy.
    """

    def __init__(
        self, spark: SparkSession, schema: str = SCHEMA, location: str | None = None
    ):
        """Create `schema` if it does not exist and store snapshots under `location`.

        `location` defaults to the existing schema's location, or a new directory in the Spark warehouse. A schema
        has a single location, so a second store in the same catalog needs its own schema name.
        """
        self.spark = spark
        self.schema = schema
        self._files = HadoopFileSystem(spark)
        requested_location = self._files.qualified(location) if location else None
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{schema}`"
            + (
                f" LOCATION {_quote_sql_string(requested_location)}"
                if requested_location
                else ""
            )
        )
        self.location = unquote(
            dict(spark.sql(f"DESCRIBE DATABASE `{schema}`").collect())["Location"]
        )
        if requested_location and requested_location != self._files.qualified(
            self.location
        ):
            raise SchemaConflictError(
                f"Schema {schema} is that of the store at {self.location}, not of {requested_location}"
            )

    @classmethod
    def empty(cls, spark: SparkSession) -> "CatalogStore":
        """Create an empty store with a unique schema name, for a run that must start from scratch."""
        return cls(spark, f"{SCHEMA}_{unique_name()}", new_folder(spark, SCHEMA))

    def full_name(self, name: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"`{self.schema}`.`{name}`"

    def _last_published(self, name: str) -> str | None:
        return self._files.read_last_note(f"{self.location}/{name}/published")

    def _snapshots_folder(self, name: str) -> str:
        return f"{self.location}/{name}/snapshots"

    def _is_listed(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def _create(self, name: str, schema: StructType, snapshot_path: str) -> None:
        # Rely on partition discovery so that partitions follow the table when its location changes.
        definition = f"({schema.toNullable().toDDL()}) USING parquet LOCATION {_quote_sql_string(snapshot_path)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} {definition}"
        )

    def _current_snapshot(self, table: Table) -> str:
        return self._last_published(table.name) or f"{self.location}/{table.name}/empty"

    def create_tables(self, *tables: Table) -> None:
        """Create any tables that are missing from the catalog.

        A table previously published at this location is restored from its last published snapshot,
        so the store persists across sessions even with an in-memory catalog.
        """
        for table in tables:
            if not self._is_listed(table.name):
                snapshot_path = self._current_snapshot(table)
                self._files.make_folder(snapshot_path)
                self._create(
                    table.name, schema_with_layout_columns(table), snapshot_path
                )

    def snapshot_folder(self, table: Table, run_id: str) -> str:
        """Return the run's staging directory for the table. The data stays there after publishing."""
        return f"{self._snapshots_folder(table.name)}/{run_id}"

    def publish(
        self, table: Table, snapshot_path: str, row_count: int | None = None
    ) -> None:
        """Record the snapshot as published and set it as the table's location."""
        self._files.write_note(
            f"{self.location}/{table.name}/published/{time.time_ns()}.json",
            snapshot_path,
        )
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table.name)} SET LOCATION {_quote_sql_string(snapshot_path)}"
        )

    def was_loaded(self, table: Table) -> bool:
        """Return whether a snapshot, even an empty one, has ever been published for the table."""
        return self._last_published(table.name) is not None

    def open(self, table: Table) -> DayTable:
        """Open the latest snapshot published at this location for partition-level reads and updates."""
        if not (self._is_listed(table.name) or self.was_loaded(table)):
            raise FileNotFoundError(
                f"{table.name} was never loaded into {self.location}"
            )
        self.create_tables(table)
        snapshot_path = self._current_snapshot(table)
        size_tasks_for(self.spark, snapshot_path)
        return open_snapshot(self.spark, table, snapshot_path)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot."""
        return self.open(table).read().select(*table.stored_schema.names)

    def announce_change(self, table: Table) -> None:
        """Refresh the table so that SQL queries in this session see in-place changes."""
        self.create_tables(table)
        self.spark.catalog.refreshTable(self.full_name(table.name))

    def all_copies(self, table: Table) -> list[DayTable]:
        """Return all of the table's snapshots, including old, rejected and staged ones, with the current one last."""

        def list_subdirs(parent: str) -> list[str]:
            paths = (
                f"{parent}/{name}"
                for name in sorted(self._files.names_in(parent))
                if name[0] not in "._"
            )
            return [path for path in paths if self._files.is_folder(path)]

        paths = [
            path
            for run_dir in list_subdirs(self._snapshots_folder(table.name))
            for path in list_subdirs(run_dir)
        ]
        current_path = self._current_snapshot(table)
        return [
            open_snapshot(self.spark, table, path)
            for path in sorted(paths, key=lambda path: path == current_path)
        ]

    def save(self, df: DataFrame, name: str, mode: str) -> None:
        """Write `df` as a managed table with the given save mode: overwrite, append, ignore or error."""
        df.write.saveAsTable(self.full_name(name), "parquet", mode)
