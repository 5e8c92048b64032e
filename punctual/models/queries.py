"""Model entry points. Each takes a SparkSession and a warehouse or snapshot folder.

Models are trained on flights before `year` and applied to the held-out flights from `year` on.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.flights import is_flagged, is_late
from punctual.functions.numbers import is_finite
from punctual.models.air_time import AirTimeModel
from punctual.models.clusters import route_clusters
from punctual.models.deliveries import unusual_deliveries
from punctual.models.forecast import carrier_forecast
from punctual.models.risk import RiskModel
from punctual.schemas import FLIGHT_KEY
from punctual.sources.live import read_tables, silver_flights

HELD_OUT_YEAR = 2018


def _train_test_split(flights: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("fl_date") < date(year, 1, 1)
    return flights.filter(is_train), flights.filter(~is_train)


def _fit_and_score_risk(
    flights: DataFrame, year: int, label: Column, name: str, score: str
) -> DataFrame:
    train_df, test_df = _train_test_split(
        flights.select(*FLIGHT_KEY, "crs_dep_time", label.alias(name)), year
    )
    return RiskModel.fit(train_df, name).score(test_df, score)


def late_arrival_model(
    spark: SparkSession, folder: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return the late label and predicted probability for each held-out flight that arrived."""
    arrived_flights = silver_flights(spark, folder).filter(
        is_finite(F.col("arr_delay"))
    )
    return _fit_and_score_risk(
        arrived_flights, year, is_late("arr_delay"), "is_late", "late_probability"
    )


def cancellation_risk_model(
    spark: SparkSession, folder: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return the cancellation label and predicted probability for each held-out flight."""
    labelled_flights = silver_flights(spark, folder).filter("cancelled IN (0, 1)")
    return _fit_and_score_risk(
        labelled_flights,
        year,
        is_flagged("cancelled"),
        "is_cancelled",
        "cancel_probability",
    )


def air_time_model(
    spark: SparkSession, folder: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return the reported, expected and imputed air time of each held-out flight.

    Cancelled and diverted flights are excluded.
    """
    completed_flights = silver_flights(spark, folder).filter(
        "cancelled = 0 AND diverted = 0"
    )
    train_df, test_df = _train_test_split(completed_flights, year)
    imputed_df = AirTimeModel.fit(train_df).fill(test_df)
    return imputed_df.select(
        *FLIGHT_KEY, "reported_minutes", "expected_minutes", "filled_minutes"
    )


def route_reliability_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster routes into four reliability profiles."""
    return route_clusters(silver_flights(spark, folder))


def carrier_month_forecast(
    spark: SparkSession, folder: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return each carrier's forecast and actual departure delay for every month of `year`."""
    return carrier_forecast(silver_flights(spark, folder), year)


def unusual_delivery_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze file, flagged if its volume, null rates or delays deviate from silver's."""
    return unusual_deliveries(
        *read_tables(spark, folder, "bronze_flights", "silver_flights")
    )
