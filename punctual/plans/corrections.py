"""Maintain the latest report for each flight as new loads and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.flights import filter_not_null
from punctual.operators.corrections import latest_reports
from punctual.schemas import FLIGHT_KEY, REPORT, require_silver_columns
from punctual.sources.warehouse import FLIGHTS, Warehouse


def upsert_reports(warehouse: Warehouse, flights: DataFrame) -> None:
    """Upsert reports by flight key, rewriting only the affected month partitions.

    Rows with a null key column can't identify a flight and are skipped. Flights are never deleted.
    """
    require_silver_columns(flights, REPORT.names)
    reports = filter_not_null(flights, *FLIGHT_KEY).selectExpr(
        *REPORT.names, "year(fl_date) * 100 + month(fl_date) AS year_month"
    )
    warehouse.current_flights().upsert(reports, latest_reports)


def upsert_new_reports(warehouse: Warehouse) -> None:
    """Upsert the silver rows that are newer than the latest stored report."""
    transformed_at = F.col("_transformed_at")
    (watermark,) = (
        warehouse.current_flights()
        .read()
        .agg(F.unix_micros(F.max(transformed_at)))
        .first()
    )
    flights = warehouse.silver.read(FLIGHTS)
    if watermark is not None:
        flights = flights.filter(transformed_at > F.timestamp_micros(F.lit(watermark)))
    upsert_reports(warehouse, flights)
