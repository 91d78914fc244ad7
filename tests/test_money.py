"""Tests that monetary amounts are rounded only once and that overflow is detected."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bannerlake.functions.money import is_out_of_range, round_to_cents, unit_cost
from bannerlake.functions.parsing import parse_money
from bannerlake.workspace import create_local_df
from tests.comparing import evaluate, collect_rows


def compute_exact_cost(
    budget: Decimal | None, units: int, per_units: int
) -> Decimal | None:
    if units <= 0:
        return Decimal(0)
    if budget is None:
        return None
    cents = math.floor(abs(Fraction(budget)) * per_units * 100 / units + Fraction(1, 2))
    return (Decimal(cents) / 100).copy_sign(budget) if cents < 10**15 else None


@given(
    st.lists(
        st.tuples(
            st.none() | st.decimals(-(10**16), 10**16, places=6),
            st.integers(-2, 10**12),
        ),
        min_size=40,
    )
)
@example(
    [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("0.049996"), 10),
        (None, 0),
        (None, 3),
    ]
)
@example(
    [
        (Decimal(10**10), 1),
        (Decimal(10**22), 1),
        (Decimal(10**22), 10**18),
        (Decimal(5), -1),
    ]
)
def test_unit_cost_matches_exact_arithmetic(spark, cases):
    df = create_local_df(spark, cases, "budget decimal(30,6), units long")
    costs_df = df.select(
        *(
            unit_cost(F.col("budget"), F.col("units"), per_units)
            for per_units in (1, 1000)
        )
    )
    assert collect_rows(costs_df) == [
        (compute_exact_cost(*case, 1), compute_exact_cost(*case, 1000))
        for case in cases
    ]


def test_half_cents_round_away_from_zero(spark):
    cases = {
        "1,005": Decimal("1.01"),
        "-1,005": Decimal("-1.01"),
        "1,004999": Decimal("1.00"),
    }
    assert (
        evaluate(spark, lambda text: round_to_cents(parse_money(text)), cases) == cases
    )


def test_out_of_range_flags_overflow_but_not_unparseable_amounts(spark):
    cases = {
        "9999999999999,994": False,
        "9999999999999,995": True,
        "-1e13": True,
        "1e400": True,
        "NaN": False,
    }
    assert (
        evaluate(spark, lambda text: is_out_of_range(parse_money(text)), cases) == cases
    )
