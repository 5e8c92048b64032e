"""Deduplicate flight reports, keeping the latest report for each flight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.operators.ranking import first_per_group
from punctual.schemas import FLIGHT_KEY
from punctual.session import checkpoint_df

# Sorting by these columns in descending order puts the latest report first. They cover every
# non-key column, so the result is deterministic regardless of merge order or batching.
_PRECEDENCE_COLUMNS = (
    "_transformed_at",
    "_source_file",
    "arr_delay",
    "dep_delay",
    "cancelled",
    "diverted",
)


def key_hash() -> Column:
    return F.xxhash64(*FLIGHT_KEY).alias("key_hash")


def find_duplicate_key_hashes(reports: DataFrame) -> DataFrame:
    """Return the flight key hashes that occur more than once.

    Most flights have a single report. Counting hashes rules them out without shuffling full rows.
    """
    return checkpoint_df(
        reports.groupBy(key_hash()).count().filter("count > 1").drop("count")
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each flight. Input rows must have a complete flight key."""
    return first_per_group(
        reports, FLIGHT_KEY, [F.desc_nulls_last(name) for name in _PRECEDENCE_COLUMNS]
    )
