"""Shared predicates and transformations on silver flight records, used by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import finite_or_null, is_finite
from punctual.schemas import NUMBER_COLUMNS

# Minimum delay, in minutes, for a departure or arrival to count as late.
LATE_MINUTES = 15


def is_late(delay_column: str) -> Column:
    """Return whether the delay is finite and at least `LATE_MINUTES`. Never null."""
    delay = F.col(delay_column)
    return (is_finite(delay) & (delay >= LATE_MINUTES)).eqNullSafe(True)


def is_on_time(delay_column: str) -> Column:
    """Return whether the delay is finite and below `LATE_MINUTES`. Never null."""
    delay = F.col(delay_column)
    return (is_finite(delay) & (delay < LATE_MINUTES)).eqNullSafe(True)


def is_flagged(flag_column: str) -> Column:
    """Return whether a flag column (`cancelled` or `diverted`) equals 1. Never null."""
    return F.col(flag_column).eqNullSafe(1.0)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_finite_numbers(flights: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the numeric columns with null."""
    return flights.withColumns(
        {name: finite_or_null(F.col(name)) for name in NUMBER_COLUMNS}
    )


def with_periods(flights: DataFrame) -> DataFrame:
    """Add flight_year and flight_month. An existing flight_year is kept for partition pruning."""
    periods = {"flight_year": "year(fl_date)", "flight_month": "month(fl_date)"}
    missing = [
        f"{sql} AS {name}"
        for name, sql in periods.items()
        if name not in flights.columns
    ]
    return flights.selectExpr("*", *missing)


def filter_valid_keys(flights: DataFrame, *key_columns: str) -> DataFrame:
    """Keep flights whose date and key columns are not null, and add their year and month."""
    return with_periods(filter_not_null(flights, "fl_date", *key_columns))
