"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from bannerlake.jobs import JOB_GROUPS
from bannerlake.sketches.distributions import frequent_values
from bannerlake.sketches.membership import BloomTable
from bannerlake.sketches.similarity import (
    candidate_pairs,
    samples_by_level,
    similar_sets,
)
from bannerlake.sources.feeds import read_feed
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows, collect_rows, sql_rows

INPUT_NAMES = ["sample", "large sample", "awkward", "empty"]
parametrize_all_inputs = pytest.mark.parametrize("input_name", INPUT_NAMES)


@pytest.fixture(scope="module", autouse=True)
def head_start(runs):
    runs.announce_jobs([job.__name__ for job in JOB_GROUPS["Estimates"]], INPUT_NAMES)


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def index_by_first_two_columns(rows: list[tuple]) -> dict:
    rows_by_key = {row[:2]: row[2:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@parametrize_all_inputs
def test_campaign_reach(runs, inputs, input_name):
    query = """SELECT campaign_id, geo, count(*), count(DISTINCT user_id)
        FROM typed_impressions WHERE campaign_id IS NOT NULL GROUP BY ALL"""
    exact = index_by_first_two_columns(sql_rows(inputs[input_name].folder, query))
    approx = index_by_first_two_columns(
        runs.result("approx_campaign_reach", input_name).rows
    )
    assert approx.keys() == exact.keys()
    assert all(
        approx[key][0] == count and is_near(approx[key][1], reach)
        for key, (count, reach) in exact.items()
    )


@parametrize_all_inputs
def test_rolling_reach(runs, inputs, input_name):
    query = """
        WITH seen AS (SELECT DISTINCT campaign_id, user_id, event_timestamp::DATE AS seen_on FROM typed_impressions)
        SELECT campaign_id, last_day, count(DISTINCT user_id) FILTER (last_day - seen_on < 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT campaign_id, seen_on AS last_day FROM seen) JOIN seen USING (campaign_id)
        WHERE last_day - seen_on BETWEEN 0 AND 29 GROUP BY ALL"""
    exact = index_by_first_two_columns(sql_rows(inputs[input_name].folder, query))
    approx = index_by_first_two_columns(
        runs.result("approx_rolling_reach", input_name).rows
    )
    assert approx.keys() == exact.keys()
    assert all(all(map(is_near, approx[key], counts)) for key, counts in exact.items())


@parametrize_all_inputs
def test_install_delay_quantiles(runs, inputs, input_name):
    query = """
        SELECT placement, list(delay ORDER BY delay) FROM (
            SELECT placement, (epoch_us(install_timestamp) - epoch_us(event_timestamp)) // 1000000 AS delay
            FROM distinct_installs JOIN timed_impressions USING (user_id)
            WHERE is_clicked > 0 AND event_timestamp <= install_timestamp
            QUALIFY row_number() OVER (
                PARTITION BY user_id, install_timestamp ORDER BY event_timestamp DESC, banner_id) = 1)
        GROUP BY ALL"""
    exact = dict(sql_rows(inputs[input_name].folder, query))
    approx = runs.result("approx_install_delay_quantiles", input_name).rows
    assert len(approx) == len(exact)
    for placement, install_count, *quantiles in approx:
        delays = exact[placement]
        tolerance = 0.005 * install_count + 1
        assert install_count == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * install_count
                <= max_rank + tolerance
            )


@parametrize_all_inputs
def test_frequent_ids(runs, inputs, input_name):
    query = """SELECT name, id, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM raw_impressions UNPIVOT (id FOR name IN (user_id, banner_id, campaign_id)) GROUP BY name, id"""
    exact = index_by_first_two_columns(sql_rows(inputs[input_name].folder, query))
    approx = index_by_first_two_columns(
        runs.result("approx_frequent_ids", input_name).rows
    )
    assert approx.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.001 * total
    }
    for key, (estimate, total) in approx.items():
        exact_count, exact_total = exact[key]
        assert total == exact_total and exact_count >= 0.0005 * total >= abs(
            estimate - exact_count
        )


def test_frequent_values_finds_heavy_hitters_when_cardinality_exceeds_counters(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 1000 == 0, "frequent")
        .when(row_id % 2500 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    ((_, item, estimate, _),) = collect_rows(
        frequent_values(spark.range(500_000).select(value.alias("v")), ["v"], 0.001)
    )
    assert item == "frequent" and abs(estimate - 500) <= 250


@parametrize_all_inputs
def test_similar_audiences(runs, inputs, input_name):
    query = """
        WITH seen AS (
            SELECT *, count(*) OVER (PARTITION BY banner_id) AS audience
            FROM (SELECT DISTINCT banner_id, user_id FROM typed_impressions))
        SELECT a.banner_id, b.banner_id, count(*) / (any_value(a.audience + b.audience) - count(*)) AS similarity
        FROM seen a JOIN seen b USING (user_id) WHERE a.banner_id < b.banner_id
        GROUP BY ALL HAVING similarity >= 0.1"""
    exact = index_by_first_two_columns(sql_rows(inputs[input_name].folder, query))
    approx = index_by_first_two_columns(
        runs.result("approx_similar_banner_audiences", input_name).rows
    )
    similar_pairs = {pair for pair, (similarity,) in exact.items() if similarity >= 0.2}
    assert approx.keys() <= exact.keys() and len(
        similar_pairs & approx.keys()
    ) >= 0.95 * len(similar_pairs)
    assert all(approx[pair] == pytest.approx(exact[pair], abs=0.1) for pair in approx)


def test_candidate_pairs_prunes_most_audience_pairs(inputs):
    impressions_df = read_feed(*inputs["large sample"], "raw_impressions")
    members_df = (
        impressions_df.select("banner_id", "user_id").dropna().toDF("set_id", "member")
    )
    num_banners = members_df.select("set_id").distinct().count()
    assert (
        candidate_pairs(samples_by_level(members_df, 0.16), 0.16).count()
        < 0.05 * num_banners * (num_banners - 1) / 2
    )


def test_similarity_of_sets_far_larger_than_their_signatures(spark):
    ranges = {
        "a": (0, 60_000),
        "b": (30_000, 90_000),
        "c": (0, 15_000),
        "d": (88_000, 200_000),
    }
    set_ids = F.array(
        *(
            F.when(F.col("id").between(start, end - 1), name)
            for name, (start, end) in ranges.items()
        )
    )
    members_df = (
        spark.range(200_000)
        .select(F.explode(F.array_compact(set_ids)), "id")
        .toDF("set_id", "member")
    )
    similarities = {
        row[:2]: row[2] for row in collect_rows(similar_sets(members_df, 0.16))
    }
    assert similarities == pytest.approx(
        {("a", "b"): 1 / 3, ("a", "c"): 1 / 4}, abs=0.04
    )


def test_member_shared_by_all_sets_is_counted_without_candidate_explosion(spark):
    # Self-joining these sets on their common member would produce over a billion candidate pairs.
    disjoint_df = spark.range(50_000 * 15).select(
        F.pmod("id", 50_000).cast("string"), F.col("id").cast("string")
    )
    extra_rows = [
        ("only the hub", "hub"),
        ("hub and one", "x"),
        *(("like 0", str(50_000 * n)) for n in range(13)),
    ]
    members_df = disjoint_df.union(
        create_local_df(spark, extra_rows, "set_id string, member string")
    ).toDF("set_id", "member")
    result_df = similar_sets(
        members_df.union(members_df.withColumn("member", F.lit("hub"))), 0.16
    )
    assert_same_rows(
        result_df, [("0", "like 0", 14 / 16), ("hub and one", "only the hub", 1 / 2)]
    )


@parametrize_all_inputs
def test_installer_suppression(runs, inputs, input_name):
    folder = inputs[input_name].folder
    approx = runs.result("approx_installer_suppression", input_name).rows
    viewers = dict(
        sql_rows(folder, "SELECT user_id, count(*) FROM typed_impressions GROUP BY ALL")
    )
    installers = {
        user for (user,) in sql_rows(folder, "SELECT user_id FROM loaded_installs")
    } & viewers.keys()
    suppressed = {user for user, _, is_suppressed in approx if is_suppressed}
    assert sorted(row[:2] for row in approx) == sorted(viewers.items())
    assert (
        installers <= suppressed
        and len(suppressed - installers) <= 0.02 * (len(viewers) - len(installers)) + 5
    )


def test_persisted_bloom_filter_uses_under_three_bytes_per_id(spark, tmp_path):
    BloomTable.build(spark.range(100_000), "id", str(tmp_path / "filter"))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 300_000
    marked_df = BloomTable.load(spark, str(tmp_path / "filter")).mark(
        spark.range(100_000), "id", "found"
    )
    assert marked_df.filter("NOT found").isEmpty()
