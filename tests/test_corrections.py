"""Tests for flight report upserts: record precedence and shuffles. All flights are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from punctual.operators import joins
from punctual.operators.corrections import latest_reports
from punctual.plans import corrections
from punctual.plans.corrections import upsert_reports
from punctual.schemas import REPORT
from punctual.session import default_settings
from punctual.sources import tables
from tests.compare import assert_rows, get_query_plan
from tests.samples import NAN, jan_timestamp, list_files_recursive, make_flight, silver


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of each batch write."""
    captured_plans = []
    original_write_batch = tables.write_batch

    def write_batch_spy(df, *args):
        captured_plans.append(get_query_plan(df))
        original_write_batch(df, *args)

    monkeypatch.setattr(tables, "write_batch", write_batch_spy)
    return captured_plans


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


def month(month_num, num_flights, **overrides):
    flight_date = date(2018, month_num, 1)
    return [
        make_flight(fl_date=flight_date, op_carrier_fl_num=str(n), **overrides)
        for n in range(num_flights)
    ]


def assert_current(warehouse, expected_flights):
    expected = [[row[name] for name in REPORT.names[:-1]] for row in expected_flights]
    assert_rows(warehouse.current_flights().read().select(REPORT.names[:-1]), expected)


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0], ids=["searched", "whole"])
def test_upsert_shuffles_once(spark, warehouse, plans, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        upsert_reports(warehouse, silver(spark, month(6, 5)))
        upsert_reports(warehouse, silver(spark, month(6, 1) + month(7, 5)))
    assert [find_shuffles(plan) for plan in plans] == [["rangepartitioning"]] * 2
    assert ("Join" in plans[1]) == bool(limit)


def test_bulk_load_keys_are_not_broadcast(spark, warehouse, plans):
    bulk_rows = month(6, 5, dep_delay=1.0) + month(7, 5)
    upsert_reports(warehouse, silver(spark, month(6, 2)))
    upsert_reports(warehouse, silver(spark, bulk_rows))
    assert "Broadcast" not in plans[1]
    assert_current(warehouse, bulk_rows)


def test_ranks_entire_partition_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    def latest_reports_spy(reports_df):
        assert_rows(
            reports_df.groupBy("year_month").count(), [(201806, 1 + 1), (201807, 9 + 5)]
        )
        return latest_reports(reports_df)

    may = month(5, 9)
    june = month(6, 9)
    july = month(7, 9)
    updates = month(6, 1, dep_delay=1.0) + month(7, 5, dep_delay=1.0)
    upsert_reports(warehouse, silver(spark, may + june + july))
    may_files = warehouse.current_flights().read([201805]).inputFiles()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 600)
    monkeypatch.setattr(corrections, "latest_reports", latest_reports_spy)
    upsert_reports(warehouse, silver(spark, updates))
    assert_current(warehouse, may + june[1:] + july[5:] + updates)
    assert warehouse.current_flights().read([201805]).inputFiles() == may_files


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0], ids=["searched", "whole"])
def test_edge_case_and_duplicate_reports_yield_one_row_per_flight(
    spark, warehouse, monkeypatch, limit
):
    def make_report(flight_num, day, **overrides):
        return make_flight(
            op_carrier_fl_num=flight_num,
            _transformed_at=jan_timestamp(day),
            **overrides,
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    unchanged = [*month(6, 20), make_report("newer", 3, dep_delay=3.0)]
    updates = [
        make_report("", 2, arr_delay=None),
        make_report("tie", 1, arr_delay=NAN),
        make_report("01", 2),
    ]
    null_key_rows = [make_report(None, 2), make_report("1", 2, fl_date=None)]
    upsert_reports(warehouse, silver(spark, []))
    upsert_reports(
        warehouse,
        silver(
            spark,
            [*unchanged, make_report("", 1), make_report("tie", 1), *null_key_rows],
        ),
    )
    for _ in range(2):
        upsert_reports(
            warehouse,
            silver(
                spark, [*updates, *updates, make_report("newer", 2), *null_key_rows]
            ),
        )
        assert_current(warehouse, unchanged + updates)
    files_before = list_files_recursive(warehouse.folder.path)
    upsert_reports(warehouse, silver(spark, null_key_rows))
    assert list_files_recursive(warehouse.folder.path) == files_before


@pytest.mark.parametrize("hot_number", ["-1", "id"], ids=["flight", "day"])
def test_hot_key_does_not_skew_tasks_or_inflate_file_count(
    spark, warehouse, monkeypatch, hot_number
):
    def latest_reports_spy(reports_df):
        candidate_dfs.append(reports_df)
        return latest_reports(reports_df)

    candidate_dfs = []
    skewed_columns = {
        "fl_date": F.expr(
            "date_add(DATE '2018-01-01', if(id % 2 = 0, 0, int(id % 365)))"
        ),
        "op_carrier_fl_num": F.expr(f"string(if(id % 2 = 0, {hot_number}, id))"),
        "arr_delay": F.expr("double(id)"),
    }
    replicated_df = spark.range(0, 30_000, 1, 4).crossJoin(
        F.broadcast(silver(spark, [make_flight()]))
    )
    flights_df = replicated_df.withColumns(skewed_columns).select(REPORT.names)
    monkeypatch.setattr(corrections, "latest_reports", latest_reports_spy)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        upsert_reports(warehouse, flights_df)
        rows_per_partition = dict(
            candidate_dfs[-1].groupBy(F.spark_partition_id()).count().collect()
        )
    current_df = warehouse.current_flights().read()
    assert max(rows_per_partition.values()) < 0.45 * sum(rows_per_partition.values())
    assert len(current_df.inputFiles()) < 2 * 12
    assert_rows(current_df.select(REPORT.names), latest_reports(flights_df))
