"""Test the audits on a few synthetic rows, files and events against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from punctual.audits import bronze, gold, landing
from punctual.audits import silver as silver_audits
from punctual.operators.aggregates import CARRIERS
from punctual.operators.cleaning import get_rejected_rows
from punctual.operators.repairs import recover_rows
from punctual.schemas import BRONZE, FILE_LOG, FLIGHT_COLUMNS, LINES, LISTING
from punctual.session import default_settings
from tests.compare import assert_rows, values
from tests.samples import NAN, jan_timestamp, make_flight, make_df, silver

JUNE_KEY = (2018, 6, "AA")


@pytest.fixture
def flights(spark):
    return lambda *rows: silver(spark, rows)


@pytest.fixture
def log(spark):
    """Return a factory that builds a file log from `file_name=processed_at` arguments."""
    return lambda **timestamps: make_df(
        spark,
        FILE_LOG,
        [
            {"file_name": name, "processed_at": timestamp}
            for name, timestamp in timestamps.items()
        ],
    )


def make_landing_tables(spark, *file_contents):
    """Build the file listing and lines DataFrames, assigning file IDs from 0."""
    files = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "listed_at": jan_timestamp(),
        }
        for file_id in range(len(file_contents))
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, content in enumerate(file_contents)
        for line_no, text in enumerate(content, start=1)
    ]
    return make_df(spark, LISTING, files), make_df(spark, LINES, lines)


def test_schema_drift(spark):
    standard_header = ",".join([*FLIGHT_COLUMNS, "Unnamed: 27"]).upper()
    drifted_header = ",".join([" fl_date", *FLIGHT_COLUMNS[:0:-1], '"a,b"'])
    assert_rows(
        landing.schema_drift(
            *make_landing_tables(spark, [" ", standard_header], [drifted_header], [])
        ).drop("file_name"),
        [
            (0, 28, True, "", "", False),
            (1, 28, False, "fl_date", " fl_date,a,b", True),
            (2, 0, None, None, None, None),
        ],
    )


def test_malformed_lines(spark):
    malformed_df = landing.find_malformed_lines(
        *make_landing_tables(spark, ["a,b", '"1,2",', " ", "a,b", "1", "1,2,"])
    )
    expected = [
        (4, "repeated_header", 2),
        (5, "too_few_fields", 1),
        (6, "too_many_fields", 3),
    ]
    assert_rows(malformed_df.select("line_no", "problem", "field_count"), expected)


def test_duplicate_files_require_same_line_order_and_at_least_two_lines(spark):
    duplicates_df = landing.find_duplicate_files(
        *make_landing_tables(spark, "hab", "hba", "hab", "h", "h", "hab")
    )
    assert_rows(
        duplicates_df, [(2, "2.csv", 0, "0.csv", 3), (5, "5.csv", 0, "0.csv", 3)]
    )


def test_column_profile_counts_empty_string_as_non_null(spark):
    rows = [
        {"_source_file": "a", "distance": text}
        for text in (" 1e2", " 1e2", "NaN", "", None)
    ]
    profile_df = bronze.column_profile(make_df(spark, BRONZE, rows))
    expected = [("a", "distance", 5, 1, 3, 2, 4), ("a", "dest", 5, 5, 0, 0, None)]
    assert_rows(profile_df.filter("column_name IN ('distance', 'dest')"), expected)


@pytest.mark.parametrize("files", [1, 400])
def test_value_counts_avoid_partition_skew(spark, monkeypatch, files):
    monkeypatch.setattr(bronze, "CELLS_PER_TASK", 200)
    monkeypatch.setattr(bronze, "ROWS_PER_SALT", 10)
    input_df = spark.range(4000).selectExpr(
        f"string(id % {files}) AS _source_file", "id AS dest"
    )
    counts_df = bronze._value_counts(input_df, ["dest"], ["dest"])
    partition_sizes = values(counts_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) <= 400


def test_column_profile_is_exact_across_batches_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(bronze, "CELLS_PER_TASK", 500)
    monkeypatch.setattr(bronze, "ROWS_PER_SALT", 10)
    texts = [*map(str, range(20)), "żółć", "", None] * 3
    rows = [{"_source_file": "a", "distance": text} for text in texts]
    rows.insert(5, {"_source_file": "b", "distance": "7"})
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        profile_df = bronze.column_profile(make_df(spark, BRONZE, rows))
        expected = [
            ("a", "distance", 69, 3, 22, 60, 4),
            ("b", "distance", 1, 0, 1, 1, 1),
        ]
        assert_rows(profile_df.filter("column_name = 'distance'"), expected)


def test_classifies_parse_errors_and_repairs_only_unambiguous_values(spark):
    date_errors = {"2019-02-30": "no_such_day", "2018/7/2": "date_format"}
    number_errors = {
        "12,5": "decimal_comma",
        " ": "blank",
        "Infinity": "not_finite",
        "x": "not_a_number",
    }
    rows = [{"fl_date": text} for text in date_errors] + [
        {"dep_delay": text} for text in number_errors
    ]
    bronze_df = make_df(spark, BRONZE, rows)
    assert_rows(
        bronze.fault_summary(bronze_df).select("example", "fault"),
        (date_errors | number_errors).items(),
    )
    recovered_df = recover_rows(get_rejected_rows(bronze_df), jan_timestamp()).select(
        "fl_date", "dep_delay"
    )
    assert_rows(recovered_df, [(date(2018, 7, 2), None), (None, 12.5), (None, None)])


def test_each_rule_flags_only_its_violating_row(flights):
    overrides_by_rule = {
        "bad_flag": {"diverted": NAN},
        "cancelled_but_arrived": {"cancelled": 1.0},
        "flown_without_delay": {"dep_delay": NAN},
        "negative_cause": {"nas_delay": -1.0},
        "causes_differ": {"arr_delay": 15.0, "nas_delay": 14.4},
        "same_airport": {"dest": "QAA"},
    }
    rows = [
        make_flight(_source_file=rule, **overrides)
        for rule, overrides in overrides_by_rule.items()
    ]
    violations_df = silver_audits.rule_violations(
        flights(*rows, make_flight(arr_delay=15.0, nas_delay=14.5))
    )
    assert_rows(violations_df, [(rule, rule, 1, 1) for rule in overrides_by_rule])


def test_clock_times_are_compared_across_midnight(flights):
    rows = [
        make_flight(crs_dep_time="2350", dep_time="10", dep_delay=delay)
        for delay in (20.0, 21.0)
    ]
    inconsistent_df = silver_audits.inconsistent_times(flights(*rows))
    assert_rows(inconsistent_df, [("a.csv", "departure_delay", 1, 2)])


def test_key_coverage_treats_nulls_but_not_empty_strings_as_missing(flights):
    flights_df = flights(
        make_flight(fl_date=None), make_flight(dest=None), make_flight(op_carrier="")
    )
    flight_date = make_flight()["fl_date"]
    assert_rows(
        silver_audits.key_coverage(flights_df),
        [("a.csv", 3, flight_date, flight_date, 1, 2, 1)],
    )


def test_reports_duplicate_flights_file_overlaps_and_gold_impact(flights):
    original = make_flight(dep_delay=NAN, cancelled=1.0)
    corrected = make_flight(
        dep_delay=6.0, _source_file="fix.csv", _transformed_at=jan_timestamp(2)
    )
    flights_df = flights(
        original, original, corrected, *[make_flight(op_carrier_fl_num=None)] * 2
    )
    duplicates_df = silver_audits.find_duplicate_reports(flights_df)
    assert_rows(duplicates_df.select("copies", "files", "versions"), [(3, 2, 2)])
    assert_rows(
        silver_audits.find_overlapping_files(flights_df),
        [("fix.csv", "a.csv", 1, 1, 1, 1.0)],
    )
    assert_rows(
        gold.duplicate_flight_impact(flights_df),
        [(*JUNE_KEY, 5, 2.0, NAN, 3, 0.0, 2.0)],
    )


def test_detects_duplicate_null_keys_and_breaks_ties_by_file_name(flights):
    flights_df = flights(
        make_flight(),
        *[make_flight(op_carrier=None, _source_file=name) for name in "bbBBa"],
    )
    duplicates_df = gold.find_duplicate_keys(CARRIERS.aggregate_per_file(flights_df))
    assert_rows(duplicates_df, [(2018, 6, None, 3, 5, "B", 2)])


def test_monthly_volume_includes_months_without_flights(flights):
    carriers_by_month = {
        date(2017, 12, 1): "A",
        date(2018, 2, 1): "ABB",
        date(2018, 3, 1): "ABC",
    }
    rows = [
        make_flight(fl_date=day, op_carrier=code)
        for day in carriers_by_month
        for code in carriers_by_month[day]
    ]
    assert_rows(
        gold.monthly_volume(CARRIERS.aggregate(flights(*rows)), (2, 2)).drop(
            "flight_year"
        ),
        [(12, 1, 1, "low"), (1, 0, 0, "missing"), (2, 2, 3, "ok"), (3, 3, 3, "high")],
    )


def test_watermark_misses_concurrent_load_unless_newer_row_triggers_recompute(
    flights, log
):
    loads = [
        ("AA", "slow", 2),
        ("AA", "quick", 1),
        ("BB", "slow", 2),
        ("BB", "later", 3),
    ]
    rows = [
        make_flight(op_carrier=c, _source_file=f, _transformed_at=jan_timestamp(day))
        for c, f, day in loads
    ]
    missed_df = gold.missed_by_watermark(
        flights(*rows),
        log(slow=jan_timestamp(3), quick=jan_timestamp(2)),
        jan_timestamp(2),
    )
    assert_rows(missed_df, [(*JUNE_KEY, 1, 1, False), (2018, 6, "BB", 1, 1, True)])
