"""Parse exported strings into typed values. Malformed input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bannerlake.functions.money import EXACT_MONEY, OVERFLOW_SENTINEL
from bannerlake.functions.times import to_utc_time

_YEAR_PATTERN = r"(?!0000)\d{4}"
_LOCAL_TIME_PATTERN = rf"^\s*{_YEAR_PATTERN}(?:-[-\d]*+(?:[ T][\d:.]++)?)?\s*\z"
_ZONED_TIME_PATTERN = (
    rf"^\s*{_YEAR_PATTERN}-[-\d]+[ T][\d:.]+\s*[-+A-Za-z][-+\w:/]*+\s*\z"
)
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DOTTED_DATE_PATTERN = rf"^(\d\d)\.(\d\d)\.({_YEAR_PATTERN})\z"


def parse_time(text: Column) -> Column:
    """Parse `yyyy-M-d H:m:s` as a UTC timestamp, applying any offset. Trailing fields are optional."""
    # Fast path: nearly all values are full timestamps ending in seconds, so they can skip regex matching.
    has_year = (F.substring(text, 5, 1) == "-") & (text >= "0001")
    has_seconds = (F.substring(text, 14, 1) == ":") & F.substring(text, 17, 3).between(
        ":00", ":59"
    )
    is_canonical = (F.octet_length(text) == 19) & has_year & has_seconds
    naive_ts = text.try_cast("timestamp_ntz")
    utc_ts = to_utc_time(text.try_cast("timestamp_ltz"))
    return F.when(is_canonical | text.rlike(_LOCAL_TIME_PATTERN), naive_ts).when(
        text.rlike(_ZONED_TIME_PATTERN), utc_ts
    )


def parse_day(text: Column) -> Column:
    """Parse a timestamp and truncate it to its UTC date."""
    return parse_time(text).cast("date")


def parse_dotted_date(text: Column) -> Column:
    """Parse a valid calendar date in strict `dd.MM.yyyy` format."""
    return F.when(
        text.rlike(_DOTTED_DATE_PATTERN),
        F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def parse_flag(text: Column) -> Column:
    """Parse a click flag as a 32-bit integer, truncating any fraction so that `1.0` still counts as a click."""
    integer_part = F.regexp_extract(text, r"^\s*([+-]?\d+)", 1)
    value = F.when(integer_part == "", 0).otherwise(integer_part.try_cast("int"))
    return (
        F.when(text == "0", 0)
        .when(text == "1", 1)
        .when(text.rlike(rf"^\s*{_NUMBER_PATTERN}\s*\z"), value)
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount of any magnitude as a double, accepting a decimal comma or point."""
    normalized = F.translate(text, ",", ".")
    return F.when(
        normalized.rlike(rf"^\s*{_NUMBER_PATTERN}(?:[eE][+-]?\d++)?\s*\z"),
        normalized.try_cast("double"),
    )


def parse_money(text: Column) -> Column:
    """Parse an amount to six decimal places, accepting a decimal comma or point.

    Amounts that overflow the decimal type become a signed `OVERFLOW_SENTINEL`, so that they are
    reported as out of range rather than as parse failures.
    """
    as_double = parse_amount(text)
    return (
        F.when(
            F.abs(as_double) >= float(OVERFLOW_SENTINEL),
            (F.signum(as_double).cast("int") * OVERFLOW_SENTINEL).cast(EXACT_MONEY),
        )
        .when(as_double == 0, F.lit(0).cast(EXACT_MONEY))
        .when(as_double.isNotNull(), F.translate(text, ",", ".").try_cast(EXACT_MONEY))
    )
