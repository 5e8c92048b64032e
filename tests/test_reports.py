"""Tests for the reports, using small synthetic datasets and hand-calculated results."""

from datetime import date

import pytest

from punctual.operators.aggregates import CARRIERS
from punctual.reports import airports, carriers, routes
from punctual.schemas import FLIGHT_KEY
from tests.compare import assert_rows
from tests.samples import INF, NAN, jan_timestamp, make_flight, silver

JUNE_CARRIER_KEY = (2018, 6, "AA")


@pytest.fixture
def flights(spark):
    return lambda *rows: silver(spark, rows)


def june_date(day: int) -> date:
    return date(2018, 6, day)


def test_worst_carriers_ranks_null_then_nan_first_and_breaks_ties_by_code(flights):
    delays = {"b": 9.0, "B": 9.0, "C": NAN, "D": None, "E": 1.0}
    rows = [
        make_flight(op_carrier=code, dep_delay=delay) for code, delay in delays.items()
    ]
    aggregated_df = CARRIERS.aggregate(
        flights(*rows, make_flight(fl_date=date(2018, 7, 1), dep_delay=99.0))
    )
    worst_df = carriers.worst_carriers(aggregated_df, 2018, 6, limit=4)
    assert_rows(worst_df.select("place", "op_carrier"), enumerate("DCBb", start=1))


def test_rollup_totals_are_weighted_by_flight_count(flights):
    july_flight = make_flight(fl_date=date(2018, 7, 1), arr_delay=31.0, diverted=1.0)
    df = flights(
        make_flight(arr_delay=14.0),
        make_flight(arr_delay=15.0),
        make_flight(arr_delay=INF),
        july_flight,
    )
    assert_rows(
        carriers.punctuality_rollup(df),
        [
            ("month", "AA", 2018, 6, 3, 0, 0, 2, 0.5, 14.5),
            ("month", "AA", 2018, 7, 1, 0, 1, 1, 0.0, 31.0),
            ("year", "AA", 2018, None, 4, 0, 1, 3, 1 / 3, 20.0),
            ("carrier", "AA", None, None, 4, 0, 1, 3, 1 / 3, 20.0),
            ("all", None, None, None, 4, 0, 1, 3, 1 / 3, 20.0),
        ],
    )


def test_delay_trend_uses_calendar_month_windows(flights):
    delays = {
        date(2017, 6, 1): 100.0,
        date(2017, 7, 1): 4.0,
        june_date(1): 10.0,
        june_date(2): 10.0,
    }
    rows = [make_flight(fl_date=day, dep_delay=delay) for day, delay in delays.items()]
    assert_rows(
        carriers.delay_trend(
            flights(*rows, make_flight(op_carrier="BB", dep_delay=10.0))
        ),
        [
            (2017, 6, "AA", 1, 100.0, None, None, 100.0, 1),
            (2017, 7, "AA", 1, 4.0, 100.0, None, 52.0, 1),
            (2018, 6, "AA", 2, 10.0, None, 100.0, 8.0, 1),
            (2018, 6, "BB", 1, 10.0, None, None, 10.0, 1),
        ],
    )


def test_route_benchmark_compares_competitors_on_same_route_and_month(flights):
    competitor_rows = [
        make_flight(op_carrier="BB", arr_delay=delay) for delay in (10.0, 30.0)
    ]
    df = flights(
        make_flight(arr_delay=4.0),
        make_flight(dest="QCC", arr_delay=99.0),
        *competitor_rows,
    )
    expected = [(2018, "AA", 2, 1, 4.0, 20.0), (2018, "BB", 2, 2, 20.0, 4.0)]
    assert_rows(carriers.route_benchmark(df), expected)


def test_cause_breakdown_counts_only_finite_positive_delays(flights):
    df = flights(
        make_flight(nas_delay=30.0, weather_delay=10.0), make_flight(nas_delay=-5.0)
    )
    df = df.union(flights(make_flight(carrier_delay=INF)))
    zero_causes = [
        (*JUNE_CARRIER_KEY, cause, 0, 0.0, 0.0)
        for cause in ("carrier", "security", "late_aircraft")
    ]
    nonzero_causes = [
        (*JUNE_CARRIER_KEY, "nas", 1, 30.0, 0.75),
        (*JUNE_CARRIER_KEY, "weather", 1, 10.0, 0.25),
    ]
    assert_rows(carriers.cause_breakdown(df), zero_causes + nonzero_causes)


def test_invalid_or_null_cancellation_codes_map_to_unknown(flights):
    cancelled_rows = [
        make_flight(cancelled=1.0, cancellation_code=code) for code in ("B", "b", None)
    ]
    assert_rows(
        carriers.cancellations_by_reason(
            flights(*cancelled_rows, make_flight(cancellation_code="A"))
        ),
        [
            (*JUNE_CARRIER_KEY, "weather", 1, 1 / 3, 0.25),
            (*JUNE_CARRIER_KEY, "unknown", 2, 2 / 3, 0.5),
        ],
    )


def test_delay_recovery_counts_late_departures_that_arrived(flights):
    delays = [(14.0, 0.0), (15.0, 5.0), (29.0, 29.0), (120.0, 100.0), (50.0, None)]
    df = flights(
        *[
            make_flight(dep_delay=dep_delay, arr_delay=arr_delay)
            for dep_delay, arr_delay in delays
        ]
    )
    expected = [
        (2018, "AA", 15, 2, 22.0, 5.0, 0.5),
        (2018, "AA", 120, 1, 120.0, 20.0, 0.0),
    ]
    assert_rows(carriers.delay_recovery(df), expected)


def test_restatement_history_has_one_cumulative_version_per_load_date(flights):
    loads = {jan_timestamp(1): 2.0, jan_timestamp(1, 1439): None, jan_timestamp(3): 4.0}
    df = flights(
        *[
            make_flight(_transformed_at=timestamp, dep_delay=delay)
            for timestamp, delay in loads.items()
        ]
    )
    jan_1 = jan_timestamp(1).date()
    jan_3 = jan_timestamp(3).date()
    expected = [(jan_1, jan_3, 1, 2, 0.0, 2.0, 0.0), (jan_3, None, 2, 3, 0.0, 3.0, 0.0)]
    assert_rows(
        carriers.restatement_history(df),
        [(*JUNE_CARRIER_KEY, *row) for row in expected],
    )


def test_least_reliable_applies_min_flights_and_breaks_ties_by_flight_count(flights):
    delay_overrides = [{"arr_delay": 15.0}, {"arr_delay": NAN}]
    rows = [
        make_flight(dest=dest, **override)
        for dest in ("QBB", "QCC", "QCC")
        for override in delay_overrides
    ]
    result_df = routes.least_reliable(
        flights(*rows, make_flight(dest="QDD", cancelled=1.0)), min_flights=2
    )
    assert_rows(
        result_df,
        [(2018, "QAA", "QCC", 1, 4, 2, 0.5), (2018, "QAA", "QBB", 2, 2, 1, 0.5)],
    )


def test_network_changes_compares_only_consecutive_years(flights):
    year_dest_pairs = [
        (2015, "QBB"),
        (2017, "QBB"),
        (2017, "QCC"),
        (2018, "QBB"),
        (2018, "QDD"),
    ]
    df = flights(
        *[
            make_flight(fl_date=date(year, 1, 1), dest=dest)
            for year, dest in year_dest_pairs
        ]
    )
    assert_rows(
        routes.network_changes(df).drop("origin"),
        [
            (2018, "QBB", "continued", 1, 1, 0.0, 0.0),
            (2018, "QCC", "closed", 0, 1, None, 0.0),
            (2018, "QDD", "opened", 1, 0, 0.0, None),
        ],
    )


def test_delay_percentiles_are_not_interpolated(flights):
    delays = [-0.4, -0.4, 0.1, 0.2, 0.3, 0.4, 0.6, 7.0, 8.0, 1e300, NAN]
    result_df = routes.delay_percentiles(
        flights(*[make_flight(arr_delay=delay) for delay in delays])
    )
    assert_rows(result_df, [(2018, "QAA", "QBB", 10, 0.3, 8.0, 1e300)])


def test_schedule_slack_requires_positive_scheduled_and_actual_durations(flights):
    durations = [
        ("60", " 70 "),
        ("60", "60"),
        ("60", "50"),
        ("0", "9"),
        ("60", "95 est"),
    ]
    df = flights(
        *[
            make_flight(crs_elapsed_time=planned, actual_elapsed_time=actual)
            for planned, actual in durations
        ]
    )
    assert_rows(
        routes.schedule_slack(df), [(2018, "AA", "QAA", "QBB", 3, 60.0, 60.0, 1, 10.0)]
    )


def test_late_streak_spans_days_without_flights_and_ends_at_on_time_day(flights):
    daily_delays = [
        (1, 15.0),
        (1, 0.0),
        (5, 20.0),
        (6, 30.0),
        (7, 14.0),
        (8, 50.0),
        (9, 50.0),
    ]
    df = flights(
        *[
            make_flight(fl_date=june_date(day), arr_delay=delay)
            for day, delay in daily_delays
        ]
    )
    assert_rows(
        routes.late_streaks(df),
        [("AA", "1", "QAA", "QBB", june_date(1), june_date(6), 3, 65.0)],
    )


def test_late_streaks_ignore_invalid_and_duplicate_rows(flights):
    daily_delays = [
        (1, 20.0),
        (2, None),
        (3, NAN),
        (4, 16.0),
        (4, 30.5),
        (4, -3.0),
        (5, -INF),
        (6, INF),
    ]
    rows = [
        make_flight(fl_date=june_date(day), arr_delay=delay)
        for day, delay in [*daily_delays, (7, 15.0)]
    ]
    null_key_rows = [row | {column: None} for row in rows for column in FLIGHT_KEY]
    result_df = routes.late_streaks(
        flights(*rows, *null_key_rows, *rows).repartition(5)
    )
    assert_rows(
        result_df, [("AA", "1", "QAA", "QBB", june_date(1), june_date(7), 3, 65.5)]
    )
    assert_rows(routes.late_streaks(flights(make_flight()), min_days=1), [])
    assert_rows(routes.late_streaks(flights()), [])


def test_late_streaks_avoid_composite_key_collisions(flights):
    service_keys = [("A,", "1"), ("A", ",1"), ("A,1", ""), ("a,", "1")]
    rows = [
        make_flight(
            op_carrier=carrier,
            op_carrier_fl_num=flight_number,
            fl_date=june_date(day),
            arr_delay=20.0,
        )
        for carrier, flight_number in service_keys
        for day in (1, 3, 4)
    ]
    on_time_flight = make_flight(
        op_carrier="", op_carrier_fl_num="A,1", fl_date=june_date(2)
    )
    assert_rows(
        routes.late_streaks(flights(*rows, on_time_flight)),
        [
            (*key, "QAA", "QBB", june_date(1), june_date(4), 3, 60.0)
            for key in service_keys
        ],
    )


def test_service_calendars_have_at_most_one_entry_per_day(flights):
    rows = [
        make_flight(fl_date=june_date(1 + n % 3), arr_delay=n / 10) for n in range(600)
    ]
    calendars_df = routes._service_calendars(flights(*rows).repartition(5))
    assert_rows(
        calendars_df.selectExpr("size(operating_days)", "size(late_days)"), [(3, 3)]
    )


def test_weather_streak_spans_month_boundary_and_ends_at_day_without_flights(flights):
    may_31 = date(2018, 5, 31)
    daily_delays = [
        (may_31, 10.0),
        (may_31, NAN),
        (june_date(1), 5.0),
        (june_date(3), 8.0),
        (june_date(4), 4.9),
    ]
    df = flights(
        *[make_flight(fl_date=day, weather_delay=delay) for day, delay in daily_delays]
    )
    expected = [
        ("QAA", may_31, june_date(1), 2, 3, 0, 15.0),
        ("QAA", june_date(3), june_date(3), 1, 1, 0, 8.0),
    ]
    assert_rows(airports.weather_delay_streaks(df), expected)


def test_slot_punctuality_keeps_midnight_on_same_date_and_groups_invalid_times_as_null(
    flights,
):
    departures = [("2400", 15.0), ("5.0", 5.0), ("n/a", None)]
    df = flights(
        *[make_flight(crs_dep_time=time, dep_delay=delay) for time, delay in departures]
    )
    expected = [("QAA", 5, 0, 2, 0, 10.0, 0.5), ("QAA", 5, None, 1, 0, None, None)]
    assert_rows(airports.slot_punctuality(df), expected)


def test_congestion_uses_hourly_departures_excluding_cancellations(flights):
    peak_rows = [
        make_flight(crs_dep_time=f"8{n}0", taxi_out=f"{n}0") for n in (1, 2, 3)
    ]
    off_peak_rows = [
        make_flight(crs_dep_time="900", taxi_out="5", cancelled=flag)
        for flag in (0.0, 1.0)
    ]
    expected = [("QAA", 2, 1, 3, 20.0, 0.0), ("QAA", 1, 1, 1, 5.0, 0.0)]
    assert_rows(airports.congestion(flights(*peak_rows, *off_peak_rows)), expected)
