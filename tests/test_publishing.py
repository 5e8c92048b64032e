"""Tests for data product publishing and JDBC reads and writes."""

import pytest
from pyspark.sql import functions as F

from punctual.operators.aggregates import CARRIERS
from punctual.plans import gold, publish
from punctual.schemas import FILE_LOG, SchemaError
from punctual.session import default_settings
from punctual.sources.database import Database, RangePartitioning
from punctual.sources.warehouse import Warehouse
from tests.compare import values
from tests.samples import NAN, jan_timestamp, make_flight, silver


@pytest.fixture
def built(spark, folder):
    earlier_date = make_flight()["fl_date"].replace(year=2016)
    flights = [
        make_flight(arr_delay=NAN, cancelled=1.0),
        make_flight(dest="qbb", cancelled=0.5),
        make_flight(dest="QBB ", fl_date=earlier_date, arr_delay=None),
    ]
    warehouse = Warehouse(
        spark, folder.path, {"silver_flights": silver(spark, flights)}
    )
    gold.rebuild(warehouse, jan_timestamp(2))
    return warehouse


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def test_validate_product_reports_all_schema_differences(built):
    df = built.gold_table(CARRIERS).read().withColumnRenamed("op_carrier", "airline")
    with pytest.raises(SchemaError) as exc_info:
        publish.validate_product(df.select(df.columns[::-1]))
    assert [
        difference.partition(":")[0] for difference in exc_info.value.differences
    ] == [
        "column op_carrier is missing",
        "column cancelled_flights is double, not bigint",
        "column airline is not expected",
        "columns are out of order",
    ]


def test_product_has_column_comments_and_data_dictionary(spark, built):
    publish.publish_product(built)
    (file_path,) = publish.publish_product(built).inputFiles()[:1]
    assert (
        spark.read.parquet(file_path).schema["flight_year"].metadata["comment"]
        == "The calendar year"
    )
    entries = {
        row.column_name: row for row in publish.build_data_dictionary(built).collect()
    }
    assert list(entries) == publish.PRODUCT_SCHEMA.names
    expected_entry = (
        3,
        "op_carrier",
        "text",
        "The Operating Carrier (code)",
        2,
        2,
        "AA",
    )
    assert tuple(entries["op_carrier"]) == expected_entry


def test_jdbc_connection_uses_session_config(spark):
    # The URL and credentials are dummy values.
    jdbc_options = {
        "url": "jdbc:example://host/flights",
        "user": "pilot",
        "password": "secret",
    }
    settings = {
        f"spark.punctual.jdbc.{key}": value for key, value in jdbc_options.items()
    }
    with default_settings(spark, settings):
        database = Database.of_session(spark)
    assert {"url": database.url, **database.properties} == jdbc_options
    assert "secret" not in repr(database)


def test_partitioned_read_includes_rows_outside_bounds(spark, database):
    database.append(spark.range(50), "numbers")
    database.append(spark.range(50, 100), "numbers")
    df = database.read("numbers", RangePartitioning("id", 20, 60, 4))
    assert df.select(F.spark_partition_id()).distinct().count() == 4
    assert values(df, "id") == list(range(100))


def test_missing_jdbc_url_raises(spark):
    with pytest.raises(RuntimeError, match="spark.punctual.jdbc.url"):
        Database.of_session(spark)
