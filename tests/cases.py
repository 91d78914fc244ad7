"""Helpers for test cases that specify a job, synthetic input rows and hand-computed expected output."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from bannerlake.jobs import JOBS
from tests.comparing import assert_same_rows, collect_rows
from tests.feeds import impression, write_feeds
from tests.runs import RunCache

# Noon on a Sunday and the following midnight.
NOON = datetime(2024, 3, 10, 12)
MIDNIGHT = datetime(2024, 3, 11)
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = 7 * DAY


class Case(NamedTuple):
    """A job's input feeds and the rows expected after filtering its result by `where` and selecting `columns`."""

    job: str
    feeds: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]
    options: dict = {}
    where: str = "true"

    def run(self, spark: SparkSession, input_dir: Path) -> list[tuple]:
        result_df = JOBS[self.job](
            spark, write_feeds(input_dir, **self.feeds), **self.options
        )
        return collect_rows(result_df.filter(self.where).select(*self.columns.split()))


def start_cases(
    spark: SparkSession,
    runs: RunCache,
    tmp_path_factory: pytest.TempPathFactory,
    cases: dict[str, Case],
) -> Callable[[str], None]:
    """Run the cases concurrently and return a function that checks a case's result by name."""
    tasks = {
        name: partial(case.run, spark, tmp_path_factory.mktemp("case"))
        for name, case in cases.items()
    }
    for name in cases:
        runs.announce(name, tasks[name])
    return lambda name: assert_same_rows(
        runs.outcome(name, tasks[name]), cases[name].expected
    )


def march(day: int) -> date:
    return date(2024, 3, day)


def click(
    user: str, timestamp: object, banner: str = "B1", campaign: str = "C1"
) -> tuple:
    return impression(user, timestamp, banner, campaign, flag=1)


def event(user: str, timestamp: object, detail: str | None = None) -> tuple:
    """Build a raw install or app session row."""
    return user, str(timestamp), detail


def impression_with_geo(geo: str | None) -> tuple:
    return *impression("U1", NOON)[:7], geo, "0"


def campaign(
    campaign_id: str, budget: str, start_day: int = 9, end_day: int = 13
) -> tuple:
    return campaign_id, budget, f"{start_day:02}.03.2024", f"{end_day:02}.03.2024"


def creative(banner_id: str | None, creative_type: str | None = "видео") -> tuple:
    return banner_id, creative_type, "Hello", "300x250", "young"


def subscriber(
    user_id: str | None,
    segment: str = "young",
    start: str = "2024-01-01",
    end: str | None = None,
) -> tuple:
    return user_id, segment, "basic", start, end
