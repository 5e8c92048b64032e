"""Report entry points. Each takes a SparkSession and a warehouse or snapshot directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators.aggregates import CARRIERS
from punctual.reports import airports, carriers, estimates, network, routes
from punctual.reports.sampling import stratified_sample
from punctual.sources.live import read_or_build_gold, silver_flights

_SAMPLE_COLUMNS = (
    "op_carrier",
    "fl_date",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "_source_file",
)


def worst_carriers_of_month(
    spark: SparkSession, folder: str, year: int = 2018, month: int = 6
) -> DataFrame:
    """Return the ten carriers with the highest average departure delay in the given month."""
    first_day = F.lit(date(year, month, 1))
    in_month = F.col("fl_date").between(first_day, F.last_day(first_day))
    return carriers.worst_carriers(
        read_or_build_gold(spark, folder, CARRIERS, in_month), year, month
    )


def carrier_punctuality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly carrier scorecard with yearly and per-carrier subtotals and a grand total."""
    return carriers.punctuality_rollup(silver_flights(spark, folder))


def carrier_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly departure delays to the prior month, prior year and trailing 12 months."""
    return carriers.delay_trend(silver_flights(spark, folder))


def carrier_route_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark carriers against their competitors on the same routes and months."""
    return carriers.route_benchmark(silver_flights(spark, folder))


def adjusted_carrier_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's yearly arrival delay, adjusted for route effects."""
    return carriers.route_adjusted_delay(silver_flights(spark, folder))


def delay_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by cause."""
    return carriers.cause_breakdown(silver_flights(spark, folder))


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count each carrier's monthly cancellations by reported reason."""
    return carriers.cancellations_by_reason(silver_flights(spark, folder))


def carrier_delay_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much departure delay each carrier recovers en route, by delay band."""
    return carriers.delay_recovery(silver_flights(spark, folder))


def gold_carrier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each carrier-month's metrics as later files arrived."""
    return carriers.restatement_history(silver_flights(spark, folder))


def least_reliable_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's top ten routes by share of cancelled, diverted or late flights."""
    return routes.least_reliable(silver_flights(spark, folder))


def route_year_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify routes as opened, closed or continued year over year."""
    return routes.network_changes(silver_flights(spark, folder))


def route_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and upper percentiles of arrival delay per route and year."""
    return routes.delay_percentiles(silver_flights(spark, folder))


def route_schedule_slack(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scheduled and actual gate-to-gate time per year, carrier and route."""
    return routes.schedule_slack(silver_flights(spark, folder))


def late_flight_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find services that arrived late on three or more consecutive operating days."""
    return routes.late_streaks(silver_flights(spark, folder))


def airport_weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each airport's streaks of weather-disrupted days, with delay and cancellation totals."""
    return airports.weather_delay_streaks(silver_flights(spark, folder))


def airport_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's average taxi-out time and departure delay by hourly traffic level."""
    return airports.congestion(silver_flights(spark, folder))


def departure_slot_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's departure punctuality by weekday and scheduled hour."""
    return airports.slot_punctuality(silver_flights(spark, folder))


def approx_carrier_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of departure delay per carrier and month."""
    return estimates.departure_delay_quantiles(silver_flights(spark, folder))


def approx_distinct_services(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct routes and services that each carrier operates."""
    return estimates.distinct_services(silver_flights(spark, folder))


def approx_frequent_late_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the carrier routes with at least 0.2% of all late arrivals."""
    return estimates.frequent_late_routes(silver_flights(spark, folder))


def carrier_stratified_sample(
    spark: SparkSession, folder: str, rows_per_carrier: int = 500, seed: int = 1
) -> DataFrame:
    """Return a reproducible, weighted sample of flights, stratified by carrier."""
    flights = silver_flights(spark, folder).select(*_SAMPLE_COLUMNS)
    return stratified_sample(flights, "op_carrier", rows_per_carrier, seed)


def airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Score airports by PageRank over the network of operated flights."""
    return network.airport_ranks(silver_flights(spark, folder))


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the route network's monthly connected components to identify disconnected airports."""
    return network.monthly_components(silver_flights(spark, folder))


def most_reliable_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fewest legs and highest path reliability for each pair of connected airports."""
    return network.itineraries(silver_flights(spark, folder))
