"""Tests that lookups match a plain join, broadcast only small tables, and salt skewed keys."""

import pytest
from pyspark.sql import functions as F

from bannerlake.operators.joins import LookupTable, get_broadcast_threshold, salted_join
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows, largest_partition_share, get_query_plan


@pytest.fixture(scope="module")
def facts(spark_with_all_tasks):
    """Return a skewed fact table: a third of the rows share one key and another third have a null key."""
    join_key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark_with_all_tasks.range(9000).select(join_key.alias("key"), "id")


@pytest.fixture(scope="module")
def table(spark_with_all_tasks):
    return create_local_df(
        spark_with_all_tasks,
        [("hot", 1), ("1", 2), ("unused", 3), (None, 4)],
        "key string, value int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(facts, table, how):
    assert_same_rows(
        salted_join(facts, table, ["key"], how, rows_per_salt=50),
        facts.join(table, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(facts, table):
    assert (
        largest_partition_share(
            salted_join(facts, table, ["key"], "left", rows_per_salt=50)
        )
        < 1 / 4
    )


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (5000, False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, text_length, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    lookup = LookupTable(
        create_local_df(session, [(1, "x" * text_length)], "id long, text string"), "id"
    )
    assert lookup.fits_in_memory == is_broadcast
    assert (
        "_salt" not in get_query_plan(lookup.attach(session.range(10**6)))
    ) == is_broadcast


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("20MB", 20 * 2**20), ("1g", 2**30)],
)
def test_broadcast_threshold_is_parsed_to_bytes(spark, setting, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(session) == limit
