"""Monetary amounts are computed as decimals and rounded once to cents, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_MONEY = DecimalType(30, 6)
STORED_MONEY = DecimalType(15, 2)
# Replaces an amount that overflows the decimal type, keeping its sign. See `double_column_name`.
OVERFLOW_SENTINEL = Decimal(9 * 10**23)


def double_column_name(column_name: str) -> str:
    """Return the name of a money column's companion double, which keeps the amount even on decimal overflow."""
    return f"{column_name}_in_full"


def multiply_amount(column_name: str, factor: Column | int = 1) -> Column:
    """Multiply a typed money column by an integer, returning a double. Uses exact decimal arithmetic if possible."""
    product = (F.col(column_name) * factor).cast("double")
    return F.when(F.abs(column_name) < OVERFLOW_SENTINEL, product).otherwise(
        F.col(double_column_name(column_name)) * factor
    )


def round_to_cents(amount: Column) -> Column:
    """Cast an amount to `STORED_MONEY`, returning null if its magnitude reaches 10^13."""
    return amount.try_cast(STORED_MONEY)


def is_out_of_range(amount: Column) -> Column:
    """Return whether an amount is non-null and overflows `STORED_MONEY`."""
    return amount.isNotNull() & round_to_cents(amount).isNull()


def unit_cost(budget: Column, units: Column, per: int = 1) -> Column:
    """Return the cost of `per` units rounded to cents: 0 with no units, null for a null budget or on overflow.

    Decimal division would round twice, first to six places and then to cents, turning
    0.0049996 into 0.01. Integer division of the doubled amount rounds only once.
    """
    divisor = units.cast("decimal(20,0)")
    cents = F.call_function("div", F.abs(budget) * (200 * per) + divisor, divisor * 2)
    cost = F.when(budget < 0, -cents).otherwise(cents).cast("decimal(20,0)") * F.lit(
        Decimal("0.01")
    )
    fits_in_long = (F.abs(budget) < OVERFLOW_SENTINEL) & (
        F.abs(budget.cast("double")) * per / units < 1e15
    )
    return round_to_cents(F.when(units <= 0, 0).when(fits_in_long, cost))


def unrounded_unit_cost(amount: Column, units: Column, per: int = 1) -> Column:
    """Return the cost of `per` units as a double: 0 with no units, null for a null amount."""
    return F.when(units > 0, amount.cast("double") * per / units).otherwise(0.0)
