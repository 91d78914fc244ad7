"""Tests that a refresh and the subsequent merge of late impressions share intermediate results."""

from bannerlake.operators.campaign_metrics import campaign_totals
from bannerlake.operators.cleaning import usable_records
from bannerlake.plain_sql import plain_sql
from bannerlake.plans import late_impressions, staging
from bannerlake.plans.late_impressions import (
    refresh_merge_report,
    update_campaign_metrics,
)
from bannerlake.sinks.catalog import CatalogStore
from tests.comparing import assert_matches_sql
from tests.counters import with_row_counter
from tests.feeds import impression, write_feeds

# All impressions and campaigns are synthetic test data.
IMPRESSION_ROWS = [impression(f"U{i}", "2024-04-02") for i in range(50)]
LATE_IMPRESSION_ROWS = [
    impression("U1", "2024-04-02", campaign="C2", flag=1),
    impression("U1", "2024-06-02"),
]
CAMPAIGN = ("C1", "10", None, None)


def test_load_is_aggregated_once_and_late_feed_is_read_once(
    spark, tmp_path, monkeypatch
):
    rows_aggregated = spark.sparkContext.accumulator(0)
    rows_parsed = spark.sparkContext.accumulator(0)
    for module in (staging, late_impressions):
        monkeypatch.setattr(
            module,
            "campaign_totals",
            lambda df: campaign_totals(with_row_counter(lambda: df, rows_aggregated)()),
        )
    monkeypatch.setattr(
        late_impressions,
        "usable_records",
        with_row_counter(usable_records, rows_parsed),
    )
    input_dir = write_feeds(
        tmp_path,
        raw_impressions=IMPRESSION_ROWS,
        raw_impressions_late=LATE_IMPRESSION_ROWS,
        raw_campaigns=[CAMPAIGN],
    )
    assert_matches_sql(
        refresh_merge_report(spark, input_dir),
        input_dir,
        plain_sql("refresh_merge_report"),
    )
    assert (rows_aggregated.value, rows_parsed.value) == (
        len(IMPRESSION_ROWS),
        len(LATE_IMPRESSION_ROWS),
    )


def test_shared_totals_handle_malformed_rows_and_late_arriving_campaigns(
    spark, tmp_path
):
    malformed_rows = [
        impression("U1", "n/a", campaign=None),
        impression(None, "2024-04-02"),
        impression("", "n/a", "B2", "C2", 2),
    ]
    input_dir = write_feeds(
        tmp_path,
        raw_impressions=[*IMPRESSION_ROWS, *malformed_rows, *malformed_rows],
        raw_impressions_late=[
            *LATE_IMPRESSION_ROWS,
            *LATE_IMPRESSION_ROWS,
            *malformed_rows,
        ],
        raw_campaigns=[CAMPAIGN, CAMPAIGN, (None, "5", None, None)],
        raw_campaigns_next=[CAMPAIGN, ("C2", "30", None, None)],
    )
    store = CatalogStore.empty(spark)
    for job in (refresh_merge_report, update_campaign_metrics):
        assert_matches_sql(
            job(spark, input_dir, store=store), input_dir, plain_sql(job.__name__)
        )
