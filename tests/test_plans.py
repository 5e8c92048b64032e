"""Query plan tests: predicate pushdown, column pruning, shuffles and single-partition stages."""

import re

import pytest

from punctual.audits import queries as audits
from punctual.catalog import ANALYSES
from punctual.operators import joins
from punctual.reports import queries as reports
from punctual.schemas import SILVER
from punctual.session import default_settings
from punctual.sources.archive import extract_data_lines
from punctual.sources.snapshot import Snapshot
from tests.compare import get_query_plan
from tests.samples import jan_timestamp

SINGLE_SCAN_QUERIES = [
    audits.flight_rule_checks,
    audits.gold_coverage,
    reports.approx_carrier_delay_percentiles,
    reports.carrier_delay_recovery,
    reports.delay_cause_breakdown,
    reports.departure_slot_punctuality,
    reports.route_schedule_slack,
]
WINDOWED_QUERIES = [
    "airport_weather_spells",
    "cancellation_reasons",
    "carrier_delay_trend",
    "carrier_route_benchmark",
    "gold_carrier_history",
    "late_flight_streaks",
    "least_reliable_routes",
    "route_delay_percentiles",
]


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return str(data_dir / "sf0.001")


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_monthly_report_pushes_down_date_filter_and_prunes_columns(spark, snapshot):
    plan = get_query_plan(reports.worst_carriers_of_month(spark, snapshot), "formatted")
    assert (
        "GreaterThanOrEqual(fl_date,2018-06-01), LessThanOrEqual(fl_date,2018-06-30)"
        in plan
    )
    assert len(get_scanned_columns(plan)) == 5


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES, ids=lambda query: query.__name__)
def test_simple_aggregates_use_one_pruned_scan_and_one_shuffle(spark, snapshot, query):
    result_df = query(spark, snapshot)
    plan = get_query_plan(result_df)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert (
        len(get_scanned_columns(get_query_plan(result_df, "formatted")))
        < len(SILVER) / 2
    )


@pytest.mark.parametrize("name", WINDOWED_QUERIES)
def test_window_functions_run_on_aggregated_rows(spark, snapshot, name):
    plan = get_query_plan(ANALYSES[name](spark, snapshot))
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "partial_" in pre_shuffle_plan and "Window" not in pre_shuffle_plan
    assert "SinglePartition" not in plan


def test_streaks_filter_late_flights_and_aggregate_by_day_before_shuffle(
    spark, snapshot
):
    _, service_stage, daily_stage = get_query_plan(
        reports.late_flight_streaks(spark, snapshot)
    ).split("Exchange")
    assert "partial_collect_set(fl_date" in service_stage
    assert re.search(
        r"partial_max.*arr_delay#\d+ >= 15", daily_stage.partition("FileScan")[0], re.S
    )


def test_extract_data_lines_avoids_shuffles_and_python_udfs(spark, snapshot):
    lines_df = Snapshot(spark, snapshot).table("landing_lines")
    plan = get_query_plan(
        extract_data_lines(
            lines_df, spark.range(9).selectExpr("id AS file_id", "1 AS header_no")
        )
    )
    assert not re.search(r"(?<!Broadcast)Exchange|Python|Arrow", plan)


@pytest.fixture
def counted(spark):
    """Return a DataFrame wrapper that accumulates the row count of all scans in `counted.rows`."""

    def with_row_counter(df):
        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    with_row_counter.rows = rows_read = spark.sparkContext.accumulator(0)
    return with_row_counter


@pytest.mark.parametrize("query", [audits.repeat_distortion])
def test_gold_audits_scan_silver_at_most_twice(
    spark, snapshot, counted, monkeypatch, query
):
    flights_df = Snapshot(spark, snapshot).table("silver_flights")
    monkeypatch.setattr(Snapshot, "table", lambda *_: counted(flights_df))
    query(spark, snapshot).collect()
    assert 0 < counted.rows.value <= 2 * flights_df.count()


@pytest.mark.parametrize(
    "query", [audits.repeated_flights, audits.overlapping_deliveries]
)
def test_large_lookups_are_not_broadcast_or_replicated(
    spark, snapshot, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            "Broadcast|Generate", get_query_plan(query(spark, snapshot))
        )
