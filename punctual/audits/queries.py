"""Named audit queries. Each takes a Spark session and a warehouse or snapshot folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from punctual.audits import bronze, gold, landing, silver
from punctual.operators.aggregates import CARRIERS, GOLD_MODELS, GoldModel
from punctual.plans.gold import get_watermark as watermark_of
from punctual.session import run_in_parallel
from punctual.sources.live import (
    read_gold_keys,
    read_or_build_gold,
    read_or_build_per_file,
    read_tables,
    silver_flights,
)
from punctual.sources.snapshot import PREVIOUS_RUN_TIME
from punctual.sources.warehouse import Warehouse

_LANDING = ("landing_files", "landing_lines")
_LOGS = ("bronze_files_log", "silver_files_log", "gold_files_log")


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, unexpected and reordered columns in each landing file's header."""
    return landing.schema_drift(*read_tables(spark, folder, *_LANDING))


def malformed_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find malformed lines in landing files that would shift columns or corrupt data on load."""
    return landing.find_malformed_lines(*read_tables(spark, folder, *_LANDING))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find landing files with identical content, which tracking by file name would load twice."""
    return landing.find_duplicate_files(*read_tables(spark, folder, *_LANDING))


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column of every bronze file."""
    return bronze.column_profile(*read_tables(spark, folder, "bronze_flights"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What the suppliers have to fix: bronze's unreadable values by file, column and fault."""
    return bronze.fault_summary(*read_tables(spark, folder, "bronze_flights"))


def flight_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count completeness and consistency violations in silver, per source file and rule."""
    return silver.rule_violations(silver_flights(spark, folder))


def flight_time_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count inconsistent clock times, durations and delays, per source file and rule."""
    return silver.inconsistent_times(silver_flights(spark, folder))


def overlapping_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver files that share flights with an earlier file, such as copies and corrections."""
    return silver.find_overlapping_files(silver_flights(spark, folder))


def repeated_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate flights in silver, whether their reports are identical or conflicting."""
    return silver.find_duplicate_reports(silver_flights(spark, folder))


def repeat_distortion(spark: SparkSession, folder: str) -> DataFrame:
    """Compare metrics of affected carrier-months with and without duplicate or superseded rows."""
    return gold.duplicate_flight_impact(silver_flights(spark, folder))


def gold_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the silver rows excluded from gold because of null keys, per source file."""
    return silver.key_coverage(silver_flights(spark, folder))


def gold_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find carrier-month keys that are duplicated when gold is appended per file."""
    return gold.find_duplicate_keys(read_or_build_per_file(spark, folder, CARRIERS))


def monthly_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check monthly carrier row counts against the expected volume, including missing months."""
    return gold.monthly_volume(read_or_build_gold(spark, folder, CARRIERS))


def _last_refresh(spark: SparkSession, folder: str, model: GoldModel) -> datetime:
    """Return a warehouse table's watermark, falling back to the previous run time for snapshots."""
    warehouse = Warehouse(spark, folder)
    return watermark_of(warehouse, model) if warehouse.exists() else PREVIOUS_RUN_TIME


def changed_gold_keys(
    spark: SparkSession, folder: str, watermark: datetime | None = None
) -> DataFrame:
    """List the gold keys that the next refresh will recompute, with their input row counts."""
    flights = silver_flights(spark, folder)
    return gold.refresh_preview(
        flights, lambda model: watermark or _last_refresh(spark, folder, model)
    )


def watermark_missed_rows(
    spark: SparkSession, folder: str, gold_run: datetime | None = None
) -> DataFrame:
    """Find carrier-months that may stay stale because a silver load overlapped a gold run."""
    flights, silver_log = read_tables(
        spark, folder, "silver_flights", "silver_files_log"
    )
    gold_run = gold_run or _last_refresh(spark, folder, CARRIERS)
    return gold.missed_by_watermark(flights, silver_log, gold_run)
