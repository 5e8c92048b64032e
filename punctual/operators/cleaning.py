"""Validate and cast bronze rows. Each row is accepted or rejected, never repaired or dropped."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from punctual.functions.dates import is_iso_date
from punctual.functions.numbers import all_decimal, all_numbers, is_decimal
from punctual.schemas import (
    CAUSE_DELAYS,
    JUNK_COLUMN,
    MONTH,
    NUMBER_COLUMNS,
    STRING,
    schema_of,
)

RAW_VALUES = StructField(
    "_raw", schema_of(**dict.fromkeys(["fl_date", *NUMBER_COLUMNS], STRING))
)
VERDICT_EXPRS = {"_verdict": "if(_raw IS NULL, 'accepted', 'rejected')"}


def is_parseable(allow_non_finite: bool = False) -> Column:
    """Check that each date and numeric column is null or parseable. The result is never null."""
    check_numbers = all_numbers if allow_non_finite else all_decimal
    return (F.isnull("fl_date") | is_iso_date(F.col("fl_date"))) & check_numbers(
        NUMBER_COLUMNS
    )


def invalid_value_map() -> Column:
    """Map each unparseable column of a bronze row to its raw value, in column order."""
    pairs = ", ".join(f"'{name}', {name}" for name in ("fl_date", *NUMBER_COLUMNS))

    def is_invalid(name: Column, value: Column) -> Column:
        parseable = F.when(name == "fl_date", is_iso_date(value)).otherwise(
            is_decimal(value)
        )
        return value.isNotNull() & ~parseable

    return F.map_filter(F.expr(f"map({pairs})"), is_invalid)


def cast_to_silver(bronze: DataFrame, run_time: datetime | None) -> DataFrame:
    """Cast parseable bronze rows, drop the junk column and add `_transformed_at`.

    Null cause delays default to 0.0. Unknown columns pass through. If `run_time` is None, the
    timestamp is the start time of the query or micro-batch.
    """
    casts = {"fl_date": "try_cast(fl_date AS DATE)"}
    casts |= {name: f"try_cast({name} AS DOUBLE)" for name in NUMBER_COLUMNS}
    casts |= {name: f"coalesce({casts[name]}, 0D)" for name in CAUSE_DELAYS}
    columns = {name: F.expr(sql) for name, sql in casts.items()}
    columns["_transformed_at"] = (
        F.current_timestamp() if run_time is None else F.lit(run_time)
    )
    return bronze.drop(JUNK_COLUMN).withColumns(columns)


def get_valid_rows(bronze: DataFrame, run_time: datetime | None) -> DataFrame:
    """Return the parseable rows, cast to silver types."""
    return cast_to_silver(bronze.filter(is_parseable()), run_time)


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the unparseable rows for quarantine, with their raw values and `bad_columns`."""
    return _with_bad_columns(bronze.filter(~is_parseable()).drop(JUNK_COLUMN))


def _with_bad_columns(rejected: DataFrame) -> DataFrame:
    return rejected.withColumn(
        "bad_columns", F.array_join(F.map_keys(invalid_value_map()), ",")
    )


def validate_rows(bronze: DataFrame, run_time: datetime | None) -> DataFrame:
    """Flag rows as accepted or rejected in one DataFrame, so bronze is read and validated once.

    Rejected rows keep the raw values of their cast columns in `_raw`. Partition the output by
    `VERDICT_EXPRS` so that `accepted_part` and `extract_rejected_rows` get partition pruning.
    """
    raw = F.when(~is_parseable(), F.struct(*RAW_VALUES.dataType.names))
    marked = cast_to_silver(bronze.withColumn(RAW_VALUES.name, raw), run_time)
    return marked.withColumns(
        {name: F.expr(sql) for name, sql in VERDICT_EXPRS.items()}
    )


def accepted_part(marked: DataFrame) -> DataFrame:
    """Extract the accepted rows from `validate_rows` output, matching `get_valid_rows`."""
    return marked.filter("_verdict = 'accepted'").drop(*VERDICT_EXPRS, RAW_VALUES.name)


def extract_rejected_rows(marked: DataFrame) -> DataFrame:
    """Extract the rejected rows from `validate_rows` output, matching `get_rejected_rows`."""
    raw_columns = {
        name: F.col(RAW_VALUES.name)[name] for name in RAW_VALUES.dataType.names
    }
    rejected = marked.filter("_verdict = 'rejected'").withColumns(raw_columns)
    return _with_bad_columns(
        rejected.drop(*VERDICT_EXPRS, *MONTH, RAW_VALUES.name, "_transformed_at")
    )
