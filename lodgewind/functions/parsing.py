"""Strict parsers for string fields in feeds. Malformed input returns null and never fails a job.

Spark's built-in casts trim spaces and accept exponents, one-digit months and words such as "yes",
so each parser validates the format first. This is also faster, because a failed cast throws an
exception inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, substring_index, when

# The patterns end in \z because $ would also match before a trailing newline.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT_PATTERN = r"[0-9]{1,10}(?:\.[0-9]{1,2})?"
_INTEGER_PATTERN = r"^-?[0-9]+(?:\.0+)?\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse an amount with at most two decimal places, ignoring dollar signs and commas."""
    amount = replace(replace(text, lit("$")), lit(","))
    return when(
        amount.rlike(rf"^{_AMOUNT_PATTERN}\z"), amount.try_cast("decimal(12,2)")
    )


def parse_rate(text: Column) -> Column:
    """Parse a percentage from 0 to 100 with a trailing percent sign: "95%" becomes 95.00."""
    rate = substring_index(text, "%", 1).try_cast("decimal(5,2)")
    return when(text.rlike(rf"^{_AMOUNT_PATTERN}%\z") & (rate <= 100), rate)


def parse_flag(text: Column) -> Column:
    """Parse "t" as true and "f" as false."""
    return when(text == "t", True).when(text == "f", False)


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse a plain decimal number as `sql_type`, returning null if it does not fit.

    Integers may have an all-zero fractional part. They are never cast through a double, so
    19-digit ids keep full precision.
    """
    if sql_type in ("int", "bigint"):
        return when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(sql_type),
        )
    number = text.try_cast(sql_type)
    return when(
        text.rlike(_DECIMAL_PATTERN),
        finite_or_null(number) if sql_type == "double" else number,
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)
