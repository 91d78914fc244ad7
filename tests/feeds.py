"""Build input directories for tests. All rows written to them are synthetic."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from bannerlake.sources.export_files import EXPORT_FILES, EXPORT_SCHEMA
from bannerlake.tables import FEEDS

_SCHEMAS = {feed: table.raw_schema for feed, table in FEEDS.items()} | {
    EXPORT_FILES: EXPORT_SCHEMA
}


def write_rows(path: Path, feed: str, rows: Iterable[tuple]) -> None:
    """Write `rows` to a single Parquet file using the feed's schema."""
    schema = to_arrow_schema(_SCHEMAS[feed])
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        ),
        path,
    )


def write_feeds(directory: Path, **feeds: Iterable[tuple]) -> str:
    """Write all feeds to `directory`. Omitted feeds are written as empty tables."""
    for feed in _SCHEMAS:
        write_rows(directory / f"{feed}.parquet", feed, feeds.pop(feed, ()))
    assert not feeds, f"Unknown feeds: {list(feeds)}"
    return str(directory)


def impression(
    user: str | None,
    timestamp: object,
    banner: str = "B1",
    campaign: str = "C1",
    flag: object = 0,
) -> tuple:
    """Build a raw impression row."""
    return (
        banner,
        campaign,
        user,
        str(timestamp),
        "сайт",
        "phone",
        "iOS",
        "Омск",
        str(flag),
    )


def parquet_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under `directory`."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
