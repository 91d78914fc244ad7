"""Tests for delivery, audience and app usage reports, using small hand-written inputs with boundary cases."""

from datetime import date

import pytest

from tests.cases import (
    DAY,
    HOUR,
    MIDNIGHT,
    MINUTE,
    NOON,
    SECOND,
    TICK,
    WEEK,
    Case,
    click,
    creative,
    event,
    impression_with_geo,
    march,
    start_cases,
    subscriber,
)
from tests.feeds import impression

AFTER_SESSION_GAP = MIDNIGHT + 45 * MINUTE + TICK


def rising_ctr_impressions(campaign_id: str, later_click_count: int) -> list[tuple]:
    """Build impressions for a campaign whose CTR rises from 50% (one of two) to 100% a week later."""
    later_clicks = [
        click(f"U{i}", NOON + WEEK, campaign_id, campaign_id)
        for i in range(later_click_count)
    ]
    return [
        click("U1", NOON, campaign_id, campaign_id),
        impression("U2", NOON, campaign_id, campaign_id),
        *later_clicks,
    ]


CASES = {
    "an action may follow itself, and the last of a session leads nowhere": Case(
        "action_transitions",
        {
            "raw_actions": [
                event("U1", NOON, " A ;b,,B"),
                event("U1", NOON, "a"),
                event("U2", NOON),
            ]
        },
        "*",
        [
            ("a", "b", 1, 0.5),
            ("a", None, 1, 0.5),
            ("b", "b", 1, 0.5),
            ("b", None, 1, 0.5),
        ],
    ),
    "a user is weekly for seven days and monthly for thirty": Case(
        "active_app_users",
        {
            "raw_actions": [
                event(user_id, NOON + days * DAY)
                for user_id, days in [
                    ("U1", 0),
                    ("U2", 6),
                    ("U3", 7),
                    ("U3", 29),
                    ("U3", 30),
                ]
            ]
        },
        "*",
        [
            (march(10), 1, 1, 1, 1.0),
            (march(16), 1, 2, 2, 0.5),
            (march(17), 1, 2, 3, 1 / 3),
            (date(2024, 4, 8), 1, 1, 3, 1 / 3),
            (date(2024, 4, 9), 1, 1, 2, 0.5),
        ],
    ),
    "a segment in another case is off target, and a user without a profile is unknown": Case(
        "audience_targeting_match",
        {
            "raw_banners": [creative("B1")] * 2,
            "raw_users": [
                subscriber("U1"),
                subscriber("U1"),
                subscriber("U2", "Young"),
            ],
            "raw_impressions": [
                click("U1", NOON + HOUR),
                *(impression(user_id, NOON) for user_id in ("U1", "U2", "U3")),
            ],
        },
        "*",
        [
            ("C1", "on_target", 2, 1, 1, 0.5, 0.5),
            ("C1", "off_target", 1, 0, 1, 0.0, 0.25),
            ("C1", "unknown", 1, 0, 1, 0.0, 0.25),
        ],
    ),
    "one shared user makes an overlap, however often they were reached": Case(
        "campaign_audience_overlap",
        {
            "raw_impressions": [
                impression(user_id, NOON, f"B{i}", campaign_id)
                for i, (user_id, campaign_id) in enumerate(
                    zip("U1 U1 U1 U2 U3".split(), "C1 C1 C2 C1 C3".split())
                )
            ]
        },
        "*",
        [("C1", "C2", 1, 2, 1, 0.5)],
    ),
    "five clicks in exactly a minute are a burst, but a resent one makes none": Case(
        "click_burst_users",
        {
            "raw_impressions": [
                *(
                    click("U1", NOON + seconds * SECOND)
                    for seconds in (0, 15, 30, 45, 60)
                ),
                *(
                    click("U2", NOON + seconds * SECOND)
                    for seconds in (0, 15, 30, 45, 45)
                ),
                click("U2", NOON + MINUTE + TICK),
            ]
        },
        "*",
        [("U1", 5, NOON + MINUTE, 5, 1)],
    ),
    "a banner that is listed twice doubles nothing, and one never shown has no rate": Case(
        "creative_performance",
        {
            "raw_banners": [
                creative("B1"),
                creative("B1"),
                creative("B2"),
                creative("B3", None),
            ],
            "raw_impressions": [
                click("U1", NOON),
                impression("U2", NOON),
                impression("U1", NOON, "B9"),
            ],
        },
        "*",
        [("видео", "300x250", 2, 1, 2, 1, 0.5), (None, "300x250", 1, 0, 0, 0, None)],
    ),
    "a user seen just before midnight is not new just after it": Case(
        "cumulative_reach",
        {
            "raw_impressions": [
                *(
                    impression("U1", timestamp)
                    for timestamp in (MIDNIGHT - TICK, MIDNIGHT, NOON + 3 * DAY)
                ),
                impression("U2", MIDNIGHT),
            ]
        },
        "*",
        [
            ("C1", march(10), 1, 1, 1),
            ("C1", march(11), 2, 1, 2),
            ("C1", march(13), 1, 0, 2),
        ],
    ),
    "an action counts each time, but its session once": Case(
        "daily_action_counts",
        {
            "raw_actions": [
                *[event("U1", NOON, "Buy; buy")] * 2,
                event("U2", "never", "buy,"),
            ]
        },
        "*",
        [(march(10), "buy", 4, 2, 1), (None, "buy", 1, 1, 1)],
    ),
    "the week turns at midnight UTC, which is also the time of a bare date": Case(
        "daypart_performance",
        {
            "raw_impressions": [
                click("U1", MIDNIGHT - TICK),
                impression("U1", "2024-03-11"),
                click("U2", "2024-03-11 03:59:59+03:00"),
                impression("U3", "never"),
            ]
        },
        "*",
        [("сайт", 7, 23, 1, 1, 1.0, 1 / 3), ("сайт", 1, 0, 2, 1, 0.5, 2 / 3)],
    ),
    "the twentieth exposure stands for all later ones": Case(
        "frequency_response",
        {
            "raw_impressions": [
                impression("U1", NOON + exposure * HOUR, flag=int(exposure in (1, 20)))
                for exposure in range(1, 22)
            ]
        },
        "*",
        [
            (1, 1, 1, 1.0),
            *((exposure, 1, 0, 0.0) for exposure in range(2, 20)),
            (20, 2, 1, 0.5),
        ],
    ),
    "retention counts calendar days, and nothing before the install": Case(
        "install_cohort_retention",
        {
            "raw_installs": [
                event("U1", NOON, "b"),
                event("U1", NOON, "a"),
                event("U2", MIDNIGHT, "a"),
            ],
            "raw_actions": [
                event("U1", NOON - TICK),
                event("U1", march(17)),
                event("U2", MIDNIGHT),
            ],
        },
        "*",
        [
            (march(4), "a", 0, 1, 0, 0.0),
            (march(4), "a", 1, 1, 1, 1.0),
            (march(11), "a", 0, 1, 1, 1.0),
        ],
    ),
    "evidence reaches from exactly a week before an install up to its instant": Case(
        "install_source_check",
        {
            "raw_installs": [
                *(event(user_id, NOON, "a") for user_id in ("U1", "U1", "U2", "U3")),
                event("U4", "never", "a"),
            ],
            "raw_impressions": [
                click("U1", NOON - WEEK),
                click("U2", NOON - WEEK - TICK),
                impression("U2", NOON),
                click("U3", NOON + TICK),
            ],
        },
        "*",
        [("a", evidence, 1, 0.25) for evidence in ("click", "view", "none", "untimed")],
    ),
    "frequencies of exactly three and ten count, and an even reach has a median between two": Case(
        "reach_frequency",
        {
            "raw_impressions": [
                impression(f"U{frequency}", NOON + exposure * HOUR)
                for frequency in (1, 3, 4, 10)
                for exposure in range(frequency)
            ]
        },
        "*",
        [("C1", 18, 4, 3, 1, 4.5, 3.5, 10)],
    ),
    "a contract may end on its first day but not before it": Case(
        "subscriber_base_monthly",
        {
            "raw_users": [
                subscriber("U1", start="2024-01-31"),
                subscriber("U2", end="2024-03-01"),
                subscriber("U3", start="2024-03-05", end="2024-03-05"),
                subscriber("U4", start="2024-03-05", end="2024-03-04"),
            ]
        },
        "*",
        [
            ("basic", date(2024, 1, 1), 0, 2, 0, 2, None),
            ("basic", march(1), 2, 1, 2, 1, 1.0),
        ],
    ),
    "banners with equal clicks place by fewer impressions and then by id": Case(
        "top_banners_per_campaign",
        {
            "raw_banners": [creative("B1")],
            "raw_impressions": [
                *(click("U1", NOON, banner_id) for banner_id in ("B1", "B4")),
                *(
                    impression("U2", NOON, banner_id)
                    for banner_id in ("B3", "B2", "B1")
                ),
            ],
        },
        "*",
        [
            ("C1", 1, "B4", None, 1, 1),
            ("C1", 2, "B1", "Hello", 2, 1),
            ("C1", 3, "B2", None, 1, 0),
        ],
    ),
    "a visit goes on across midnight after exactly half an hour, and no later": Case(
        "impression_sessions",
        {
            "raw_impressions": [
                click("U1", MIDNIGHT - 15 * MINUTE),
                impression("U1", MIDNIGHT + 15 * MINUTE, campaign="C2"),
                impression("U1", AFTER_SESSION_GAP, campaign=None),
            ]
        },
        "*",
        [
            ("U1", 1, MIDNIGHT - 15 * MINUTE, MIDNIGHT + 15 * MINUTE, 2, 1, 2),
            ("U1", 2, AFTER_SESSION_GAP, AFTER_SESSION_GAP, 1, 0, 0),
        ],
    ),
    "a banner is measured against the others of its campaign, if there are any": Case(
        "banner_significance",
        {
            "raw_impressions": [
                *(click(user_id, NOON) for user_id in ("U1", "U2")),
                *(impression(user_id, NOON, "B2") for user_id in ("U1", "U2")),
                impression("U1", NOON, "B3", "C2"),
            ]
        },
        "*",
        [
            ("C1", "B1", 2, 1.0, 2, 0.0, 2.0),
            ("C1", "B2", 2, 0.0, 2, 1.0, -2.0),
            ("C2", "B3", 1, 0.0, 0, None, None),
        ],
    ),
    "exactly three deviations are not unusual, and a day eight days back is no baseline": Case(
        "click_rate_anomalies",
        {
            "raw_impressions": [
                *rising_ctr_impressions("C1", 9),
                *rising_ctr_impressions("C2", 16),
                impression("U1", march(25)),
            ]
        },
        "*",
        [
            ("C1", march(10), 2, 1, None, None, False),
            ("C1", march(17), 9, 9, 0.5, 3.0, False),
            ("C1", march(25), 1, 0, None, None, False),
            ("C2", march(10), 2, 1, None, None, False),
            ("C2", march(17), 16, 16, 0.5, 4.0, True),
        ],
    ),
    "a ring follows a chain of simultaneous clicks, but not one that is a microsecond late": Case(
        "click_rings",
        {
            "raw_impressions": [
                *(click(user_id, NOON) for user_id in ("U1", "U2")),
                *(click(user_id, NOON, "B2") for user_id in ("U2", "U3")),
                click("U4", NOON + TICK),
                impression("U5", NOON),
            ]
        },
        "*",
        [(user_id, "U1", 3) for user_id in ("U1", "U2", "U3")],
    ),
    "a user without a profile is summed up too, with repeated and untimed rows": Case(
        "user_activity_summary",
        {
            "raw_users": [subscriber("U1")],
            "raw_impressions": [click("U1", NOON)] * 2,
            "raw_installs": [event("U2", NOON)] * 2,
            "raw_actions": [event("U2", "never")],
        },
        "*",
        [
            ("U1", True, "young", "basic", 1, 1, 0, 0, "сайт", None, NOON),
            ("U2", False, None, None, 0, 0, 2, 1, None, NOON, NOON),
        ],
    ),
    "an unknown town is not the subtotal over towns": Case(
        "delivery_cube",
        {"raw_impressions": [impression_with_geo(None), click("U1", NOON + HOUR)]},
        "rolled_up geo impressions clicked reach",
        [
            *((grouping_id, "Омск", 1, 1, 1) for grouping_id in range(0, 16, 2)),
            *((grouping_id, None, 1, 0, 1) for grouping_id in range(0, 16, 2)),
            *((grouping_id, None, 2, 1, 1) for grouping_id in range(1, 16, 2)),
        ],
    ),
}


@pytest.fixture(scope="module")
def check(spark, runs, tmp_path_factory):
    return start_cases(spark, runs, tmp_path_factory, CASES)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(check, name):
    check(name)
