"""Data quality checks for silver rows that would distort gold metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.dates import clock_minutes
from punctual.functions.flights import (
    LATE_MINUTES,
    filter_not_null,
    with_finite_numbers,
)
from punctual.functions.numbers import parse_decimal
from punctual.operators.corrections import key_hash, find_duplicate_key_hashes
from punctual.operators.files import count_rows_by_file
from punctual.operators.joins import join_lookup, aggregate_by_key
from punctual.schemas import CAUSE_DELAYS, FLIGHT_KEY, REPORTED_COLUMNS
from punctual.session import checkpoint_df

# Maximum allowed difference, in minutes, between values that should be equal.
TOLERANCE = 0.5

# SQL predicates that are true when a row violates the rule. Non-finite numbers are treated as null.
RULES = {
    "bad_flag": "(cancelled IN (0, 1) AND diverted IN (0, 1)) IS NOT TRUE",
    "cancelled_but_arrived": "cancelled = 1 AND arr_delay IS NOT NULL",
    "flown_without_delay": (
        "cancelled = 0 AND diverted = 0 AND (dep_delay IS NULL OR arr_delay IS NULL)"
    ),
    "negative_cause": f"least({', '.join(CAUSE_DELAYS)}) < 0",
    "causes_differ": (
        f"arr_delay >= {LATE_MINUTES} "
        f"AND abs(arr_delay - ({' + '.join(CAUSE_DELAYS)})) > {TOLERANCE}"
    ),
    "same_airport": "origin = dest",
}

_CLOCK_TIMES = (
    "crs_dep_time",
    "dep_time",
    "wheels_off",
    "wheels_on",
    "crs_arr_time",
    "arr_time",
)
_DURATIONS = (
    "taxi_out",
    "air_time",
    "taxi_in",
    "crs_elapsed_time",
    "actual_elapsed_time",
)
# Residuals in minutes that should be zero. Times at the same airport are compared modulo 24 hours.
TIME_BALANCES = {
    "departure_delay": "pmod(dep_time - crs_dep_time - dep_delay + 720, 1440) - 720",
    "taxi_out": "pmod(wheels_off - dep_time - taxi_out + 720, 1440) - 720",
    "taxi_in": "pmod(arr_time - wheels_on - taxi_in + 720, 1440) - 720",
    "arrival_delay": "pmod(arr_time - crs_arr_time - arr_delay + 720, 1440) - 720",
    "elapsed_parts": "taxi_out + air_time + taxi_in - actual_elapsed_time",
    "elapsed_delays": "actual_elapsed_time - crs_elapsed_time - (arr_delay - dep_delay)",
}


def _count_if(condition: str, alias: str) -> Column:
    return F.expr(f"count_if({condition}) AS {alias}")


def rule_violations(flights: DataFrame) -> DataFrame:
    """Count failing rows per source file and violated rule."""
    return _count_rule_failures(with_finite_numbers(flights), RULES)


def inconsistent_times(flights: DataFrame) -> DataFrame:
    """Count rows with inconsistent clock times, durations and delays, per source file and rule.

    A row doesn't fail a rule if any of that rule's inputs is null.
    """
    parsed = {name: parse_decimal(F.col(name)) for name in (*_CLOCK_TIMES, *_DURATIONS)}
    minutes = {name: clock_minutes(F.col(name)) for name in _CLOCK_TIMES}
    rules = {
        name: f"abs({residual}) > {TOLERANCE}"
        for name, residual in TIME_BALANCES.items()
    }
    return _count_rule_failures(
        with_finite_numbers(flights).withColumns(parsed).withColumns(minutes), rules
    )


def _count_rule_failures(flights: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    counts = flights.groupBy("_source_file").agg(
        F.count("*").alias("file_rows"),
        *[_count_if(sql, rule) for rule, sql in rules.items()],
    )
    return (
        counts.unpivot(
            ["_source_file", "file_rows"], list(rules), "rule_name", "failing_rows"
        )
        .filter("failing_rows > 0")
        .select("_source_file", "rule_name", "failing_rows", "file_rows")
    )


def key_coverage(flights: DataFrame) -> DataFrame:
    """Return each source file's row count, date range and rows excluded from gold by null keys."""
    null_carrier_key = "(fl_date IS NULL OR op_carrier IS NULL)"
    null_route_key = "(fl_date IS NULL OR origin IS NULL OR dest IS NULL)"
    return flights.groupBy("_source_file").agg(
        F.count("*").alias("silver_rows"),
        F.min("fl_date").alias("first_date"),
        F.max("fl_date").alias("last_date"),
        _count_if(null_carrier_key, "lost_to_carrier"),
        _count_if(null_route_key, "lost_to_route"),
        _count_if(f"{null_carrier_key} AND {null_route_key}", "lost_to_both"),
    )


def _candidate_duplicates(flights: DataFrame) -> DataFrame:
    reports = filter_not_null(flights, *FLIGHT_KEY).withColumn("key_hash", key_hash())
    return join_lookup(
        reports, find_duplicate_key_hashes(reports), ["key_hash"], "left_semi"
    )


def find_duplicate_reports(flights: DataFrame) -> DataFrame:
    """Return flights with multiple rows. `versions` greater than 1 means the rows conflict."""
    return (
        _candidate_duplicates(flights)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("_source_file").alias("files"),
            F.count_distinct(F.struct(*REPORTED_COLUMNS)).alias("versions"),
            F.min("_transformed_at").alias("first_loaded_at"),
            F.max("_transformed_at").alias("last_loaded_at"),
        )
        .filter("copies > 1")
    )


def find_overlapping_files(flights: DataFrame) -> DataFrame:
    """Return files with previously loaded flights, paired with each flight's first source file.

    A `shared_share` near 1 indicates a renamed copy or a corrections file. Ties in load time are
    broken by file name. Each flight is matched only to its first file, so its later files are not
    paired with each other.
    """
    reports = checkpoint_df(
        _candidate_duplicates(flights)
        .groupBy(*FLIGHT_KEY, F.col("_source_file").alias("file_name"))
        .agg(F.count("*").alias("copies"), F.min("_transformed_at").alias("loaded_at"))
    )
    first_file = F.min(F.struct("loaded_at", "file_name"))["file_name"].alias(
        "first_file"
    )
    return (
        reports.join(
            aggregate_by_key(reports, FLIGHT_KEY, first_file), list(FLIGHT_KEY)
        )
        .filter("file_name != first_file")
        .groupBy("file_name", "first_file")
        .agg(F.count("*").alias("shared_flights"), F.sum("copies").alias("shared_rows"))
        .join(count_rows_by_file(flights, "file_rows"), "file_name")
        .withColumn("shared_share", F.col("shared_rows") / F.col("file_rows"))
    )
