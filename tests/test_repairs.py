"""Tests for repairing missing log entries and duplicate loads in a library-written warehouse."""

from pathlib import Path

import pytest

from punctual.audits.gold import reconcile
from punctual.operators.aggregates import ROUTES
from punctual.plans import gold
from punctual.plans.double_loads import deduplicate_loads
from punctual.schemas import BRONZE, FILE_LOG
from punctual.sources.warehouse import FLIGHTS, Warehouse
from tests.compare import assert_rows, values
from tests.samples import jan_timestamp, make_flight, make_df, silver


def remove_first_batch_marker(layer, table_name):
    """Delete the first batch's _SUCCESS marker so that readers ignore its directory."""
    min(Path((layer.folder / table_name).path).glob("*/_SUCCESS")).unlink()


def test_deduplicate_loads_keeps_only_latest_load_of_logged_file(spark, folder):
    loads = [
        ("a.csv", 1),
        ("a.csv", 2),
        ("a.csv", 2),
        ("unlogged.csv", 1),
        ("unlogged.csv", 2),
    ]
    bronze_rows = [
        {"_source_file": name, "_ingested_at": jan_timestamp(day)}
        for name, day in loads
    ]
    silver_rows = [
        *(make_flight(**row, _transformed_at=jan_timestamp(3)) for row in bronze_rows),
        make_flight(dest="QCC"),
    ]
    log_df = make_df(spark, FILE_LOG, [{"file_name": "a.csv"}])
    flight_tables = {
        "bronze_flights": make_df(spark, BRONZE, bronze_rows),
        "silver_flights": silver(spark, silver_rows),
    }
    log_tables = {"bronze_files_log": log_df, "silver_files_log": log_df}
    warehouse = Warehouse(spark, folder.path, flight_tables | log_tables)
    gold.rebuild(warehouse, jan_timestamp(4))

    assert values(deduplicate_loads(warehouse, jan_timestamp(5)), "dest") == [
        "QBB",
        "QCC",
    ]
    for layer in (warehouse.bronze, warehouse.silver):
        assert_rows(
            layer.read(FLIGHTS).selectExpr("_source_file", "day(_ingested_at)"),
            loads[1:],
        )
        assert_rows(layer.log(), log_df)
    assert values(warehouse.gold_table(ROUTES).read(), "total_flights_on_route") == [4]
    assert reconcile(warehouse).isEmpty()
    assert deduplicate_loads(warehouse, jan_timestamp(6)).isEmpty()
