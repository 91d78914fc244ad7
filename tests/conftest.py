"""Shared fixtures for Spark sessions and input datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from bannerlake.session import build_session
from tests.awkward import generate_edge_case_feeds
from tests.feeds import write_feeds
from tests.runs import Input, RunCache

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def no_real_database() -> Iterator[None]:
    """Prevent tests from reloading a database configured in the developer's environment."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.delenv("BANNERLAKE_JDBC_URL", raising=False)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests run many code paths only briefly, so the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must be in UTC for any session time zone, so test with one that has a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark) -> SparkSession:
    """A session with automatic broadcast joins disabled, so joins are planned as they would be for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def spark_with_all_tasks(spark) -> SparkSession:
    """A session with automatic broadcast joins and AQE partition coalescing disabled, so tests can measure skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


class _Inputs(dict):
    def __missing__(self, name: str):
        pytest.fail(
            f"The {name} needs TEST_DATA_DIR: set it to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )


@pytest.fixture(scope="session")
def inputs(spark, spark_without_broadcasts, tmp_path_factory) -> dict[str, Input]:
    """Input datasets by name: sample data in two sizes, edge-case feeds and empty feeds."""
    datasets = _Inputs(
        awkward=Input(
            spark_without_broadcasts,
            write_feeds(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds()
            ),
        ),
        empty=Input(spark, write_feeds(tmp_path_factory.mktemp("empty"))),
    )
    if sample_dir := os.environ.get("TEST_DATA_DIR"):
        datasets["sample"] = Input(spark, str(Path(sample_dir, "sf0.01")))
        datasets["large sample"] = Input(spark, str(Path(sample_dir, "sf0.1")))
    return datasets


@pytest.fixture(scope="module")
def runs(inputs) -> Iterator[RunCache]:
    with RunCache(inputs) as run_cache:
        yield run_cache
