"""Gold layer audits: row volume, duplicate keys and incremental refresh coverage."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.dates import month_index
from punctual.functions.flights import filter_valid_keys, filter_not_null
from punctual.operators.aggregates import CARRIERS, GOLD_MODELS, GoldModel
from punctual.operators.corrections import (
    key_hash,
    latest_reports,
    find_duplicate_key_hashes,
)
from punctual.operators.joins import join_lookup, union_all
from punctual.schemas import CARRIER_MONTH, FLIGHT_KEY, REPORT, ROUTE
from punctual.session import checkpoint_df
from punctual.sources.warehouse import FLIGHTS, Warehouse

# Expected rows per month in the carrier table, as documented for data product consumers.
EXPECTED_CARRIER_ROW_RANGE = (60, 80)

# Floating-point sums are order-dependent, so metrics within this tolerance are treated as equal.
_TOLERANCE = 1e-9


def monthly_volume(
    carriers: DataFrame, expected_rows: tuple[int, int] = EXPECTED_CARRIER_ROW_RANGE
) -> DataFrame:
    """Check the row count of every month in a carrier table's date range against expectations."""
    min_rows, max_rows = expected_rows
    month = month_index(F.col("flight_year"), F.col("flight_month")).alias("month")
    volumes = checkpoint_df(
        carriers.groupBy(month).agg(
            F.count("*").alias("carrier_rows"),
            F.sum("total_flights").alias("total_flights"),
        )
    )
    months = volumes.agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
    calendar = (
        months.select(F.explode("months").alias("month"))
        .join(volumes, "month", "left")
        .selectExpr(
            "int(floor(month / 12)) AS flight_year",
            "pmod(month, 12) + 1 AS flight_month",
            "coalesce(carrier_rows, 0) AS carrier_rows",
            "coalesce(total_flights, 0) AS total_flights",
        )
    )
    count = F.col("carrier_rows")
    status = (
        F.when(count == 0, "missing")
        .when(count < min_rows, "low")
        .when(count <= max_rows, "ok")
    )
    return calendar.withColumn("status", status.otherwise("high"))


def find_duplicate_keys(per_file_carriers: DataFrame) -> DataFrame:
    """Return duplicate carrier-month keys in a per-file table, each with its largest source file."""
    sort_key = F.struct(-F.col("total_flights"), "_source_file")
    return (
        per_file_carriers.groupBy(*CARRIER_MONTH)
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("total_flights").alias("total_flights"),
            F.min(sort_key)["_source_file"].alias("largest_file"),
            F.max("total_flights").alias("largest_file_flights"),
        )
        .filter("gold_rows > 1")
    )


def refresh_history(warehouse: Warehouse) -> DataFrame:
    """Return row and flight counts per stored gold table and refresh timestamp."""
    return union_all(
        warehouse.gold_table(model)
        .read()
        .groupBy(F.lit(model.name).alias("table_name"), "_aggregated_at")
        .agg(
            F.count("*").alias("gold_rows"), F.sum(model.count_column).alias("flights")
        )
        for model in GOLD_MODELS
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return the keys for which a stored gold table differs from a full rebuild from silver.

    A key is 'missing' if absent from gold, 'orphaned' if absent from silver, and otherwise 'stale'.
    """
    silver = warehouse.silver.read(FLIGHTS)
    differences = union_all(
        _diff_tables(model, warehouse.gold_table(model).read(), model.aggregate(silver))
        for model in GOLD_MODELS
    )
    return differences.select(
        "table_name", *CARRIER_MONTH, *ROUTE, "status", "gold_flights", "silver_flights"
    )


def _diff_tables(model: GoldModel, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    count_col = model.count_column
    match_conditions = [f"stored.{count_col} = rebuilt.{count_col}"] + [
        f"(stored.{name} <=> rebuilt.{name} OR abs(stored.{name} - rebuilt.{name})"
        f" / greatest(abs(rebuilt.{name}), 1) <= {_TOLERANCE})"
        for name in rebuilt.columns
        if name not in (*model.keys, count_col)
    ]
    return (
        stored.alias("stored")
        .join(rebuilt.alias("rebuilt"), model.keys, "full")
        .filter(f"({' AND '.join(match_conditions)}) IS NOT TRUE")
        .selectExpr(
            f"'{model.name}' AS table_name",
            *model.keys,
            f"CASE WHEN stored.{count_col} IS NULL THEN 'missing'"
            f" WHEN rebuilt.{count_col} IS NULL THEN 'orphaned' ELSE 'stale' END AS status",
            f"coalesce(stored.{count_col}, 0) AS gold_flights",
            f"coalesce(rebuilt.{count_col}, 0) AS silver_flights",
        )
    )


def duplicate_flight_impact(flights: DataFrame) -> DataFrame:
    """Measure the impact of duplicate flights on gold metrics for each affected carrier-month.

    Compares published metrics with those computed from only the latest report per flight. Rows
    missing a flight number or an airport can't be deduplicated and are included in both.
    """
    reports = filter_not_null(flights, "fl_date", "op_carrier").select(*REPORT.names)
    duplicate_hashes = find_duplicate_key_hashes(
        filter_not_null(reports, *FLIGHT_KEY)
    ).selectExpr("*", "true AS repeated")
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY)
    duplicate_report = F.when(
        F.expr(f"repeated AND {has_key}"), F.struct(*REPORT.names)
    ).alias("report")
    # Pre-aggregate unique flights per carrier-month; keep reports of duplicated flights separate.
    partial_aggs = checkpoint_df(
        join_lookup(
            filter_valid_keys(reports).select("*", key_hash()),
            duplicate_hashes,
            ["key_hash"],
            "left",
        )
        .groupBy(*CARRIER_MONTH, duplicate_report)
        .agg(
            F.count("*").alias("flights"),
            F.sum("cancelled").alias("cancellations"),
            F.sum("dep_delay").alias("minutes"),
            F.count("dep_delay").alias("departures"),
        )
    )
    latest = filter_valid_keys(
        latest_reports(partial_aggs.filter("report IS NOT NULL").select("report.*"))
    )
    per_flight_exprs = ["1", "cancelled", "dep_delay", "int(dep_delay IS NOT NULL)"]
    unique_aggs = partial_aggs.filter("report IS NULL").drop("report")
    deduplicated = unique_aggs.union(
        latest.selectExpr(*CARRIER_MONTH, *per_flight_exprs)
    )

    def aggregate_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*CARRIER_MONTH).agg(
            F.sum("flights").alias(f"{prefix}_flights"),
            F.sum("cancellations").alias(f"{prefix}_cancelled"),
            F.try_divide(F.sum("minutes"), F.sum("departures")).alias(
                f"{prefix}_departure_delay"
            ),
        )

    return (
        aggregate_metrics(partial_aggs, "published")
        .join(aggregate_metrics(deduplicated, "current"), list(CARRIER_MONTH))
        .filter("published_flights > current_flights")
    )


def refresh_preview(
    flights: DataFrame, get_watermark: Callable[[GoldModel], datetime]
) -> DataFrame:
    """Return each gold table's keys with rows past its watermark, with new and old row counts."""

    def count_rows_by_key(model: GoldModel) -> DataFrame:
        is_new = F.col("_transformed_at") > get_watermark(model)
        return (
            model.keyed(flights)
            .groupBy(*model.keys)
            .agg(
                F.count_if(is_new).alias("new_rows"),
                F.count_if(~is_new).alias("old_rows"),
            )
            .withColumn("table_name", F.lit(model.name))
        )

    changed_keys = union_all(map(count_rows_by_key, GOLD_MODELS)).filter("new_rows > 0")
    return changed_keys.select(
        "table_name", *CARRIER_MONTH, *ROUTE, "new_rows", "old_rows"
    )


def missed_by_watermark(
    flights: DataFrame, silver_log: DataFrame, gold_run: datetime
) -> DataFrame:
    """Return carrier-months with rows from a load that started by `gold_run` but ended after it.

    The rows weren't visible to that run, and their timestamps are too old for the next one.
    `heals` indicates whether a newer row will make the next refresh recompute the key anyway.
    """
    is_new = F.col("_transformed_at") > gold_run
    late_files = silver_log.filter(F.col("processed_at") > gold_run).selectExpr(
        "file_name AS _source_file", "true AS finished_later"
    )
    missed_rows = F.expr("if(finished_later, old_rows, 0)")
    return (
        CARRIERS.keyed(flights)
        .groupBy(*CARRIER_MONTH, "_source_file")
        .agg(
            F.count_if(~is_new).alias("old_rows"),
            F.bool_or(is_new).alias("has_new_rows"),
        )
        .join(late_files, "_source_file", "left")
        .groupBy(*CARRIER_MONTH)
        .agg(
            F.sum(missed_rows).alias("missed_rows"),
            F.count_if(missed_rows > 0).alias("missed_files"),
            F.bool_or("has_new_rows").alias("heals"),
        )
        .filter("missed_rows > 0")
    )
