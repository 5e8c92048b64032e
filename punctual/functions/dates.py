"""Date, clock time and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.functions.numbers import parse_decimal

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def has_iso_format(text: Column) -> Column:
    """Check whether text exactly matches yyyy-MM-dd, with a year of at least 1."""
    return text.rlike(_ISO_DAY)


def is_iso_date(text: Column) -> Column:
    """Check whether text is a valid calendar date in strict yyyy-MM-dd format."""
    return has_iso_format(text) & text.try_cast("date").isNotNull()


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour (0-23) from an HHMM string such as '545' or '2400.0'; null if invalid."""
    time = parse_decimal(hhmm)
    return F.when((time >= 0) & (time <= 2400), (F.floor(time / 100) % 24).cast("int"))


def clock_minutes(hhmm: Column) -> Column:
    """Convert a numeric HHMM time, such as 545.0, to minutes since midnight."""
    return hhmm - 40 * F.floor(F.when((hhmm >= 0) & (hhmm <= 2400), hhmm) / 100)


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return year * 12 + month - 1


def floor_to_period(epoch_time: Column, period: int) -> Column:
    """Round an epoch time down to a multiple of `period`, given in the same unit."""
    return epoch_time - F.pmod(epoch_time, F.lit(period))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
