"""The two gold aggregates: carrier performance by month and route reliability by year."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctual.functions.flights import filter_valid_keys, with_periods
from punctual.functions.numbers import parse_decimal
from punctual.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    MONTH,
    ROUTE,
    SILVER,
    STRING,
    TIMESTAMP,
    require_silver_columns,
    schema_of,
)


def with_aggregated_at(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn("_aggregated_at", F.lit(run_time))


@dataclass(frozen=True)
class GoldModel:
    """Definition of a gold table: flight measures grouped by calendar period and code columns."""

    name: str
    per_file_name: str
    period: tuple[str, ...]
    codes: tuple[str, ...]
    measured_columns: tuple[str, ...]
    measures: Callable[[], list[Column]]
    count_column: str
    schema: StructType

    @property
    def keys(self) -> list[str]:
        return [*self.period, *self.codes]

    @property
    def per_file_schema(self) -> StructType:
        return StructType([SILVER["_source_file"], *self.schema])

    def keyed(self, flights: DataFrame) -> DataFrame:
        """Add the key columns and drop flights with a null in any of them."""
        self._check_source(flights)
        return filter_valid_keys(flights, *self.codes)

    def keys_of(self, flights: DataFrame) -> DataFrame:
        return self.keyed(flights).select(*self.keys).distinct()

    def aggregate(self, flights: DataFrame) -> DataFrame:
        """Aggregate to one row per key, excluding flights with a null key column."""
        return self.keyed(flights).groupBy(*self.keys).agg(*self.measures())

    def aggregate_per_file(self, flights: DataFrame) -> DataFrame:
        """Aggregate by source file and key. Null keys are included, so every flight is counted."""
        self._check_source(flights)
        return (
            with_periods(flights)
            .groupBy("_source_file", *self.keys)
            .agg(*self.measures())
        )

    def _check_source(self, flights: DataFrame) -> None:
        require_silver_columns(
            flights, ["fl_date", *self.codes, *self.measured_columns]
        )


def _carrier_measures() -> list[Column]:
    return [
        F.count("*").alias("total_flights"),
        F.sum("cancelled").alias("cancelled_flights"),
        F.avg("dep_delay").alias("avg_departure_delay"),
        F.sum("weather_delay").alias("total_weather_delay_mins"),
    ]


def _route_measures() -> list[Column]:
    return [
        F.count("*").alias("total_flights_on_route"),
        F.avg(parse_decimal(F.col("air_time"))).alias("avg_air_time"),
        F.max("arr_delay").alias("max_arrival_delay"),
    ]


CARRIERS = GoldModel(
    name="monthly_carrier_performance",
    per_file_name="per_file_carrier",
    period=MONTH,
    codes=("op_carrier",),
    measured_columns=("cancelled", "dep_delay", "weather_delay"),
    measures=_carrier_measures,
    count_column="total_flights",
    schema=schema_of(
        flight_year=INT,
        flight_month=INT,
        op_carrier=STRING,
        total_flights=BIGINT,
        cancelled_flights=DOUBLE,
        avg_departure_delay=DOUBLE,
        total_weather_delay_mins=DOUBLE,
        _aggregated_at=TIMESTAMP,
    ),
)

ROUTES = GoldModel(
    name="yearly_route_reliability",
    per_file_name="per_file_route",
    period=("flight_year",),
    codes=ROUTE,
    measured_columns=("air_time", "arr_delay"),
    measures=_route_measures,
    count_column="total_flights_on_route",
    schema=schema_of(
        flight_year=INT,
        origin=STRING,
        dest=STRING,
        total_flights_on_route=BIGINT,
        avg_air_time=DOUBLE,
        max_arrival_delay=DOUBLE,
        _aggregated_at=TIMESTAMP,
    ),
)

GOLD_MODELS = (CARRIERS, ROUTES)
