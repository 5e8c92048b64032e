"""Strict parsing of numeric strings. A plain cast would also accept '1d', '0x1p3' or 'NaN'."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NON_FINITE = r"(?i:nan|[+-]?inf(?:inity)?)"
# Fast path: nearly every value has this form, which is too short to overflow and needs no try_cast.
_SHORT_DECIMAL = r"\A-?\d{1,18}+(?:\.\d*)?\z"


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A *+(?:{pattern}) *+\z"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinity, and null for null. Supports Parquet predicate pushdown."""
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(is_finite(number), number)


def is_decimal(text: Column) -> Column:
    """Return whether text is a finite decimal: ASCII digits with optional sign, point and exponent.

    Leading and trailing spaces are ignored. Null input returns null.
    """
    is_finite_decimal = text.rlike(_anchor_with_padding(_DECIMAL)) & is_finite(
        text.try_cast("double")
    )
    return text.rlike(_SHORT_DECIMAL) | is_finite_decimal


def all_decimal(columns: Sequence[str]) -> Column:
    """Return whether every given column is null or passes `is_decimal`. Never null.

    A string is a decimal if it contains only decimal characters and casts to a finite double. One
    regex thus covers all columns, keeping the generated code small enough for the JVM to compile.
    """
    charset_check = rf"concat_ws('', {', '.join(columns)}) RLIKE r'\A[-+.0-9eE ]*\z'"
    # Skip the cast for zeros (half of all values) and for blanks, since a failing cast is slow.
    cast_checks = [
        f"({name} IS NULL OR {name} = '0.0'"
        f" OR (trim({name}) != '' AND abs(try_cast({name} AS DOUBLE)) < double('inf')) IS TRUE)"
        for name in columns
    ]
    return F.expr(" AND ".join([charset_check, *cast_checks]))


def all_numbers(columns: Sequence[str]) -> Column:
    """Like `all_decimal`, but also accept NaN and infinity."""
    pattern = _anchor_with_padding(f"{_DECIMAL}|{_NON_FINITE}")
    return F.expr(
        " AND ".join(
            f"({name} IS NULL OR {name} RLIKE r'{pattern}')" for name in columns
        )
    )


def parse_decimal(text: Column) -> Column:
    """Parse text as a double, returning null if it is not a finite decimal."""
    return F.when(is_decimal(text), text.try_cast("double"))


def whole_number(number: Column) -> Column:
    """Truncate a double toward zero, returning null if it is NaN or overflows a bigint."""
    return F.when(
        (number >= -(2.0**63)) & (number < 2.0**63), number.try_cast("bigint")
    )
