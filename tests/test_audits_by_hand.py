"""Tests for feed data quality audits, using small hand-written inputs with boundary-case violations."""

import pytest

from tests.cases import (
    DAY,
    HOUR,
    NOON,
    Case,
    campaign,
    click,
    creative,
    event,
    start_cases,
    subscriber,
)
from tests.feeds import impression

CASES = {
    "a null banner and a repeated user block a load, but not the other way round": Case(
        "check_primary_keys",
        {
            "raw_banners": [
                creative(banner_id) for banner_id in ("B1", "B1", "b1", None)
            ],
            "raw_users": [subscriber(user_id) for user_id in ("U1", "U1", "U1 ", None)],
        },
        "*",
        [
            ("raw_banners", "B1", 2, False),
            ("raw_banners", None, 1, True),
            ("raw_users", "U1", 2, True),
            ("raw_users", None, 1, False),
        ],
    ),
    "fifty letters fit whatever their bytes and trailing spaces, and money is rounded before it is judged": Case(
        "check_column_limits",
        {
            "raw_campaigns": [
                campaign("я" * 50 + "  ", "9999999999999,994"),
                campaign("я" * 51, "9999999999999,995"),
            ]
        },
        "column_name max_allowed longest violations",
        [("campaign_id", 50, 51, 1), ("daily_budget", None, None, 1)],
        where="feed = 'raw_campaigns'",
    ),
    "a flag may have a fraction but no exponent, and a missing one is not unreadable": Case(
        "parse_failure_audit",
        {
            "raw_impressions": [
                (*impression("U1", NOON)[:-1], flag)
                for flag in ("1.9", "true", "1e0", None)
            ]
        },
        "*",
        [("raw_impressions", "is_clicked", 1, 2, 1, "1e0")],
        where="column_name = 'is_clicked'",
    ),
    "of equally frequent values the least is on top, and a column of nulls has none": Case(
        "profile_feeds",
        {
            "raw_installs": [
                (None, "2024", source) for source in ("ab", "ab", " я ", " я ", None)
            ]
        },
        "*",
        [
            ("raw_installs", "source", 5, 1, 2, 2, 2, 3, " я ", 2),
            ("raw_installs", "install_timestamp", 5, 0, 0, 1, 4, 4, "2024", 5),
            ("raw_installs", "user_id", 5, 5, 0, 0, None, None, None, 0),
        ],
        where="feed = 'raw_installs'",
    ),
    "other spellings are no conflict, but a missing campaign is": Case(
        "duplicate_conflicts",
        {
            "raw_impressions": [
                click("U1", NOON),
                impression("U1", NOON.isoformat(), flag="1.0"),
                *(impression("U2", NOON, flag=flag) for flag in (0, 0, 1)),
                *(
                    impression("U3", NOON, campaign=campaign_id)
                    for campaign_id in ("C1", None)
                ),
            ]
        },
        "*",
        [("B1", "U2", NOON, 3, 2, False, True), ("B1", "U3", NOON, 2, 2, True, False)],
    ),
    "an id in another case is an orphan, but a null one is not": Case(
        "orphan_references",
        {
            "raw_banners": [creative("B1")],
            "raw_campaigns": [campaign("C1", "1")],
            "raw_users": [subscriber("U1")],
            "raw_impressions": [
                *(
                    impression("U1", timestamp, campaign="c1")
                    for timestamp in (NOON, NOON, NOON + HOUR)
                ),
                impression("U1", NOON + DAY, banner=None),
            ],
            "raw_installs": [event("U2", "never")],
        },
        "*",
        [
            ("fct_banners", "campaign_id", "c1", 2, NOON, NOON + HOUR),
            ("installs", "user_id", "U2", 1, None, None),
        ],
    ),
    "a repeat that loses to another campaign's copy is dropped from its own": Case(
        "reconcile_campaign_totals",
        {
            "raw_campaigns": [campaign("C1", "1"), campaign("C3", "1")],
            "raw_impressions": [
                impression(None, NOON),
                impression("U1", NOON),
                impression("U1", NOON, "B1", "C2", 2),
            ],
        },
        "*",
        [
            ("C1", True, 2, 1, 1, 0, 0),
            ("C2", False, 1, 0, 0, 1, 2),
            ("C3", True, 0, 0, 0, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def check(spark, runs, tmp_path_factory):
    return start_cases(spark, runs, tmp_path_factory, CASES)


@pytest.mark.parametrize("name", CASES)
def test_audit_returns_expected_rows(check, name):
    check(name)
