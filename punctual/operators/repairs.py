"""Repair quarantined rows. Only unambiguous values are changed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.operators.cleaning import get_valid_rows
from punctual.schemas import NUMBER_COLUMNS
from punctual.session import checkpoint_df

# Lowercase strings that represent a missing value.
NULL_PLACEHOLDERS = ("", "n/a", "nan", "null")

# Year-first formats only: the day and month are ambiguous in a date like '07/02/2018'.
_YEAR_FIRST_DATE = r"\A(\d{4})[-/](\d\d?)[-/](\d\d?)(?: 00:00:00)?\z"
_COMPACT_DATE = r"\A(\d{4})(\d\d)(\d\d)\z"
_SINGLE_DIGIT = r"-(\d)(?!\d)"
# At most two decimal places: a comma followed by three digits could be a thousands separator.
_DECIMAL_COMMA = r"\A([-+]?\d+),(\d\d?)\z"


def _nullify_placeholder(text: Column) -> Column:
    return F.when(~F.lower(F.trim(text)).isin(*NULL_PLACEHOLDERS), F.trim(text))


def repaired_date(text: Column) -> Column:
    """Normalize common year-first date formats to yyyy-MM-dd. Placeholders become null."""
    date_text = _nullify_placeholder(text)
    for pattern in (_YEAR_FIRST_DATE, _COMPACT_DATE):
        date_text = F.regexp_replace(date_text, pattern, "$1-$2-$3")
    return F.regexp_replace(date_text, _SINGLE_DIGIT, "-0$1")


def repaired_number(text: Column) -> Column:
    """Strip ' min' and normalize a Unicode minus or decimal comma. Placeholders become null."""
    number = F.translate(
        F.regexp_replace(_nullify_placeholder(text), r" min\z", ""), "−", "-"
    )
    return F.regexp_replace(number, _DECIMAL_COMMA, "$1.$2")


def recover_rows(quarantine: DataFrame, run_time: datetime | None) -> DataFrame:
    """Return the rows that are valid after repair, cast to silver types, with `repaired_columns`."""
    repairs = {"fl_date": repaired_date} | dict.fromkeys(
        NUMBER_COLUMNS, repaired_number
    )
    repaired = quarantine.withColumns(
        {name: repair(F.col(name)) for name, repair in repairs.items()}
    )
    # Checkpoint so the optimizer doesn't inline every repair expression into every validation check.
    accepted = get_valid_rows(checkpoint_df(repaired), run_time)
    return accepted.withColumnRenamed("bad_columns", "repaired_columns")
