"""Tests for parsing numbers, dates, CSV lines and file paths. Malformed inputs are synthetic."""

import csv
import itertools
import math
import re

from pyspark.sql import functions as F

from punctual.functions.dates import clock_hour, is_iso_date, utc_date
from punctual.functions.numbers import (
    all_decimal,
    all_numbers,
    parse_decimal,
    whole_number,
)
from punctual.functions.text import base_name, csv_field_count, csv_fields
from punctual.schemas import DOUBLE, STRING, TIMESTAMP, schema_of
from tests.samples import INF, NAN, jan_timestamp, make_df

VALUE = "value"


def evaluate_expression(spark, expression, values, data_type=STRING):
    df = make_df(
        spark, schema_of(value=data_type), [{VALUE: value} for value in values]
    )
    return [result for (result,) in df.select(expression).collect()]


def assert_function_results(spark, function, expected, data_type=STRING):
    results = evaluate_expression(spark, function(F.col(VALUE)), expected, data_type)
    assert dict(zip(expected, results, strict=True)) == expected


def parse_plain_decimal(text):
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def test_parse_decimal_and_all_decimal_match_reference_parser(spark):
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("19+-.e d", repeat=length)
    ]
    inputs += [
        "1e999",
        "9" * 400,
        "0." + "1" * 400,
        "NaN",
        "inf",
        "0x1p3",
        "1\n",
        "\t1",
        "１",
        "1,5",
    ]
    expected = [parse_plain_decimal(text) for text in inputs]
    assert evaluate_expression(spark, parse_decimal(F.col(VALUE)), inputs) == expected
    assert evaluate_expression(spark, all_decimal([VALUE]), inputs) == [
        n is not None for n in expected
    ]


def test_numeric_checks_accept_null_and_only_all_numbers_accepts_non_finite(spark):
    inputs = [None, " nan ", "-Infinity", "+INF", "-NaN", ""]
    assert (
        evaluate_expression(spark, all_decimal([VALUE]), inputs) == [True] + [False] * 5
    )
    assert (
        evaluate_expression(spark, all_numbers([VALUE]), inputs)
        == [True] * 4 + [False] * 2
    )


def test_whole_number_truncates_toward_zero_and_returns_null_on_overflow(spark):
    expected = {
        2.9: 2,
        -2.9: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        INF: None,
        NAN: None,
    }
    assert_function_results(spark, whole_number, expected, DOUBLE)


def test_is_iso_date_requires_valid_date_in_strict_format(spark):
    invalid_dates = [
        "2019-02-29",
        "2018-7-2",
        "2018/07/02",
        "2018-07-02 ",
        "2018-07-02\n",
        "2018",
        "",
    ]
    assert_function_results(
        spark, is_iso_date, {"2020-02-29": True} | dict.fromkeys(invalid_dates, False)
    )


def test_clock_hour_parses_hhmm(spark):
    expected = {
        "5": 0,
        "545.0": 5,
        " 2359 ": 23,
        "2400": 0,
        "2401": None,
        "-1": None,
        "n/a": None,
    }
    assert_function_results(spark, clock_hour, expected)


def test_utc_date_ignores_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert_function_results(
        tokyo_session,
        utc_date,
        {jan_timestamp(1, 1439): jan_timestamp(1).date()},
        TIMESTAMP,
    )


def test_csv_fields_match_python_csv_reader(spark):
    lines = ["a", "a,,", ',"",', '"a,b",c', 'a," b ","say ""hi"", twice"', " a , b "]
    assert_function_results(
        spark, csv_fields, dict(zip(lines, csv.reader(lines), strict=True))
    )
    assert_function_results(
        spark, csv_field_count, {line: len(*csv.reader([line])) for line in lines}
    )


def test_csv_fields_preserves_long_quoted_field(spark):
    long_field = "x," * 200_000
    assert_function_results(spark, csv_fields, {f'"{long_field}",b': [long_field, "b"]})


def test_base_name_extracts_file_name(spark):
    assert_function_results(
        spark, base_name, {" /in/a b.csv ": "a b.csv", "a.csv": "a.csv", "/in/": ""}
    )
