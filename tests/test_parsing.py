"""Tests for parsing strings into timestamps, flags, dates, monetary amounts and labels."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bannerlake.functions.parsing import (
    parse_day,
    parse_dotted_date,
    parse_flag,
    parse_money,
    parse_time,
)
from bannerlake.functions.text import action_labels, exceeds_max_length
from tests.comparing import evaluate

TIMESTAMP_CASES = {
    "2024-03-01 10:05:07": datetime(2024, 3, 1, 10, 5, 7),
    "2024-3-1T9:5": datetime(2024, 3, 1, 9, 5),
    "2024-03-01 10": datetime(2024, 3, 1, 10),
    "2024-03": datetime(2024, 3, 1),
    "2024": datetime(2024, 1, 1),
    " 2024-03-01\t": datetime(2024, 3, 1),
    "2024-03-01 10:00:00.1234569": datetime(2024, 3, 1, 10, 0, 0, 123456),
    "2024-03-01T10:00:00+03:00": datetime(2024, 3, 1, 7),
    "2024-03-01 23:00:00-05:00": datetime(2024, 3, 2, 4),
    "2024-3-1 9:2:3+03": datetime(2024, 3, 1, 6, 2, 3),
    "2024-3-1 1:2:3Z": datetime(2024, 3, 1, 1, 2, 3),
    # This time falls in a DST gap in the session time zone.
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-01\N{NULL}": None,
    **dict.fromkeys(
        [
            "2024-02-30",
            "2024-03-01 24:00:00",
            "01.03.2024 10:00",
            "２０２４-03-01",
            "now",
            "",
            " ",
            None,
        ]
    ),
}
DATE_CASES = {
    "2024-03-01 23:59:59": date(2024, 3, 1),
    "2024-03-01T01:00:00+03:00": date(2024, 2, 29),
    "15.01.2023": None,
}
DOTTED_DATE_CASES = {
    "29.02.2024": date(2024, 2, 29),
    **dict.fromkeys(
        [
            "29.02.2023",
            "1.3.2024",
            "01.03.24",
            "01.03.2024 10:00",
            " 01.03.2024",
            "2024-03-01",
            None,
        ]
    ),
}
FLAG_CASES = {
    **{
        "0": 0,
        "1": 1,
        "2": 2,
        "-1": -1,
        " +1 ": 1,
        "1.0": 1,
        "1.9": 1,
        "1.": 1,
        ".5": 0,
        "-.5": 0,
    },
    "-2147483648": -(2**31),
    **dict.fromkeys(["2147483648", "1,0", "1e0", "true", ".", "", None]),
}
MONEY_CASES = {
    **{
        "1500,50": Decimal("1500.5"),
        " 1500.50 ": Decimal("1500.5"),
        "1,500": Decimal("1.5"),
        "-,5": Decimal("-0.5"),
    },
    **{"1e3": 1000, "1,5E-2": Decimal("0.015"), "1e-999": 0},
    **dict.fromkeys(
        ["1 500,50", "1.500,50", "NaN", "Infinity", "5d", "0x10", "", None]
    ),
}
LABEL_CASES = {
    " Регистрация ;ПЕРВЫЙ  заказ,, поиск;": ["регистрация", "первый  заказ", "поиск"],
    "\tпоиск": ["\tпоиск"],
    " ; , ": [],
    None: None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (parse_time, TIMESTAMP_CASES),
        (parse_day, DATE_CASES),
        (parse_dotted_date, DOTTED_DATE_CASES),
        (parse_flag, FLAG_CASES),
        (parse_money, MONEY_CASES),
        (action_labels, LABEL_CASES),
    ],
)
def test_parsing_is_independent_of_ansi_mode(spark, function, cases, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate(session, function, cases) == cases


_TIMEZONE_STRATEGY = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 2), datetime(9000, 1, 1), timezones=_TIMEZONE_STRATEGY
        ),
        min_size=30,
    )
)
def test_timestamps_with_offsets_are_converted_to_utc(spark, timestamps):
    expected = {
        ts.isoformat(): ts.astimezone(UTC).replace(tzinfo=None) for ts in timestamps
    }
    assert evaluate(spark, parse_time, expected) == expected


def test_max_length_counts_code_points_and_ignores_trailing_spaces(spark):
    cases = {
        "я" * 50: False,
        "я" * 51: True,
        "😀" * 50: False,
        "a" * 50 + "  ": False,
        " " + "a" * 50: True,
    }
    assert evaluate(
        spark, lambda text: exceeds_max_length(text, 50), [*cases, None]
    ) == cases | {None: False}
