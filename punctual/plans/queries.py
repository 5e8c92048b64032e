"""Entry points that replay the batch jobs on a snapshot.

Each function takes a SparkSession and a snapshot directory, runs the production job against a
temporary warehouse, and returns the job's output.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.audits.bronze import new_column_values
from punctual.audits.gold import reconcile
from punctual.audits.landing import header_names
from punctual.operators.aggregates import CARRIERS, GOLD_MODELS, ROUTES, GoldModel
from punctual.operators.cleaning import get_rejected_rows
from punctual.operators.joins import union_all
from punctual.operators.repairs import recover_rows
from punctual.plans import corrections, demo, gold, publish
from punctual.plans.double_loads import deduplicate_loads
from punctual.plans.logs import repair_logs
from punctual.plans.reload import reload_modified_files
from punctual.schemas import (
    CARRIER_MONTH,
    FLIGHT_COLUMNS,
    QUARANTINE,
    REPORT,
    ROUTE,
    SILVER,
)
from punctual.sources.database import Database
from punctual.sources.snapshot import PREVIOUS_RUN_TIME, RUN_TIME, Snapshot
from punctual.sources.tables import ReplacedTable
from punctual.sources.warehouse import FLIGHTS, REJECTS, Warehouse

logger = logging.getLogger(__name__)

_BRONZE_COLUMNS = (*FLIGHT_COLUMNS, "_source_file", "_ingested_at")
_BRONZE_TABLES = ("bronze_flights", "bronze_files_log")
_SILVER_TABLES = ("silver_flights", "silver_files_log")


def silver_rejects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write all rejected bronze rows to quarantine and return them, ignoring the file logs."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse("bronze_flights")
    rejected = get_rejected_rows(warehouse.bronze.read(FLIGHTS))
    quarantine = ReplacedTable(warehouse.folder / REJECTS).replace(rejected)
    return quarantine.selectExpr(*QUARANTINE.names)


def quarantine_recovery(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the quarantined rows that can be safely repaired, cast to the silver schema."""
    rejected = get_rejected_rows(Snapshot(spark, snapshot_dir).table("bronze_flights"))
    return recover_rows(rejected, RUN_TIME).selectExpr(
        *SILVER.names, "repaired_columns"
    )


def demo_profile_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the demo profile and return its sample of cleaned rows."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse(
        *_BRONZE_TABLES, "silver_files_log"
    )
    return demo.run_demo(warehouse, RUN_TIME).selectExpr(*SILVER.names)


def _build_gold_warehouse(
    spark: SparkSession, snapshot_dir: str, models: Sequence[GoldModel]
) -> Warehouse:
    """Return a warehouse with the given gold tables fully rebuilt from silver."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse("silver_flights")
    gold.rebuild(warehouse, RUN_TIME, models)
    return warehouse


def _replay_previous_gold_run(
    warehouse: Warehouse, models: Sequence[GoldModel]
) -> None:
    gold.rebuild(warehouse, PREVIOUS_RUN_TIME, models, as_of=PREVIOUS_RUN_TIME)


def _refresh_gold_table(
    spark: SparkSession, snapshot_dir: str, model: GoldModel
) -> DataFrame:
    warehouse = Snapshot(spark, snapshot_dir).warehouse("silver_flights")
    _replay_previous_gold_run(warehouse, [model])
    gold.refresh_by_watermark(warehouse, RUN_TIME, [model])
    return warehouse.gold_table(model).read()


def gold_monthly_carrier(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the monthly carrier performance table from the full silver table."""
    return (
        _build_gold_warehouse(spark, snapshot_dir, [CARRIERS])
        .gold_table(CARRIERS)
        .read()
    )


def gold_yearly_route(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the yearly route reliability table from the full silver table."""
    return (
        _build_gold_warehouse(spark, snapshot_dir, [ROUTES]).gold_table(ROUTES).read()
    )


def gold_monthly_carrier_incremental(
    spark: SparkSession, snapshot_dir: str
) -> DataFrame:
    """Refresh the carrier table from the previous run's watermark and return the full table."""
    return _refresh_gold_table(spark, snapshot_dir, CARRIERS)


def gold_yearly_route_incremental(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Refresh the route table from the previous run's watermark and return the full table."""
    return _refresh_gold_table(spark, snapshot_dir, ROUTES)


def gold_refresh_by_file_log(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Refresh the carrier table using the file logs and return it with refreshed keys flagged."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse(
        *_SILVER_TABLES, "gold_files_log"
    )
    processed_flights = warehouse.silver.read(FLIGHTS, base_files=warehouse.gold.log())
    gold.build(warehouse, CARRIERS, processed_flights, PREVIOUS_RUN_TIME)
    gold.refresh_by_file_log(warehouse, RUN_TIME, [CARRIERS])
    gold_df = warehouse.gold_table(CARRIERS).read()
    return gold_df.withColumn("refreshed", F.col("_aggregated_at") == RUN_TIME).drop(
        "_aggregated_at"
    )


def gold_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile the previous run's gold tables with silver and return the mismatched keys."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse("silver_flights")
    _replay_previous_gold_run(warehouse, GOLD_MODELS)
    return reconcile(warehouse)


def reload_changed_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reload files modified since they were loaded and return the affected carrier-months."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.warehouse(*_SILVER_TABLES)
    gold.build(warehouse, CARRIERS, warehouse.silver.read(FLIGHTS), RUN_TIME)
    return reload_modified_files(warehouse, snapshot.landing(), RUN_TIME, [CARRIERS])[
        CARRIERS.name
    ]


def control_log_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill missing file log entries from downstream layers and return all three logs."""
    log_tables = ("bronze_files_log", "silver_files_log", "gold_files_log")
    return repair_logs(Snapshot(spark, snapshot_dir).warehouse(*log_tables), RUN_TIME)


def double_load_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Keep each processed file's latest load; return the carrier table with removed row counts."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse(
        *_BRONZE_TABLES, *_SILVER_TABLES
    )
    gold.rebuild(warehouse, RUN_TIME)
    removed_counts = (
        CARRIERS.keyed(deduplicate_loads(warehouse, RUN_TIME))
        .groupBy(CARRIERS.keys)
        .count()
    )
    gold_df = (
        warehouse.gold_table(CARRIERS)
        .read()
        .join(removed_counts, CARRIERS.keys, "left")
    )
    count_column, *other_measures = _measure_columns(CARRIERS)
    return gold_df.selectExpr(
        *CARRIERS.keys,
        count_column,
        "coalesce(count, 0) AS removed_flights",
        *other_measures
    )


def _measure_columns(model: GoldModel) -> list[str]:
    return [
        name
        for name in model.schema.names
        if name not in (*model.keys, "_aggregated_at")
    ]


def flight_corrections_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert reports since the previous run into the earlier ones; return one row per flight."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse("silver_flights")
    flights = warehouse.silver.read(FLIGHTS)
    is_new = F.col("_transformed_at") > PREVIOUS_RUN_TIME
    corrections.upsert_reports(warehouse, flights.filter(~is_new))
    corrections.upsert_reports(warehouse, flights.filter(is_new))
    return warehouse.current_flights().read().selectExpr(*REPORT.names)


def data_product_publish(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the carrier table, validate it against the data contract, and publish it."""
    return publish.publish_product(
        _build_gold_warehouse(spark, snapshot_dir, [CARRIERS])
    )


def data_product_dictionary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the carrier table and build a data dictionary from the published data."""
    warehouse = _build_gold_warehouse(spark, snapshot_dir, [CARRIERS])
    publish.publish_product(warehouse)
    return publish.build_data_dictionary(warehouse)
