"""Reports on airport departures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.dates import clock_hour
from punctual.functions.flights import filter_not_null, is_flagged, is_late
from punctual.functions.numbers import parse_decimal, finite_or_null


def weather_delay_streaks(
    flights: DataFrame, threshold_minutes: float = 5
) -> DataFrame:
    """Find each airport's streaks of days with a mean weather delay at or above the threshold."""
    disrupted_days = (
        filter_not_null(flights, "fl_date", "origin")
        .groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_flagged("cancelled")).alias("cancelled_flights"),
            F.sum(F.zeroifnull(finite_or_null(F.col("weather_delay")))).alias(
                "weather_minutes"
            ),
        )
        .filter(F.col("weather_minutes") / F.col("flights") >= threshold_minutes)
    )
    # Gaps and islands: date minus row number is constant across consecutive calendar days.
    row_number = F.row_number().over(Window.partitionBy("origin").orderBy("fl_date"))
    return (
        disrupted_days.withColumn("spell", F.unix_date("fl_date") - row_number)
        .groupBy("origin", "spell")
        .agg(
            F.min("fl_date").alias("first_day"),
            F.max("fl_date").alias("last_day"),
            F.count("*").cast("int").alias("spell_days"),
            F.sum("flights").alias("flights"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
            F.sum("weather_minutes").alias("weather_minutes"),
        )
        .drop("spell")
    )


def slot_punctuality(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by airport, weekday (1 is Monday) and hour (null if invalid)."""
    delay = finite_or_null(F.col("dep_delay"))
    return (
        filter_not_null(flights, "fl_date", "origin")
        .groupBy(
            "origin",
            (F.weekday("fl_date") + 1).alias("weekday_no"),
            clock_hour(F.col("crs_dep_time")).alias("dep_hour"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_flagged("cancelled")).alias("cancelled_flights"),
            F.avg(delay).alias("avg_departure_delay"),
            F.try_divide(F.count_if(is_late("dep_delay")), F.count(delay)).alias(
                "late_share"
            ),
        )
    )


def congestion(flights: DataFrame) -> DataFrame:
    """Compute each airport's average taxi-out time and departure delay by hourly traffic level.

    `traffic_level` is the number of departures in a scheduled hour, rounded down to a power of two.
    """
    taxi_out = parse_decimal(F.col("taxi_out"))
    delay = finite_or_null(F.col("dep_delay"))
    hourly_totals = (
        filter_not_null(flights, "fl_date", "origin")
        .filter(~is_flagged("cancelled"))
        .groupBy("origin", "fl_date", clock_hour(F.col("crs_dep_time")).alias("hour"))
        .agg(
            F.count("*").alias("departures"),
            F.count(taxi_out).alias("taxis"),
            F.sum(taxi_out).alias("taxi_minutes"),
            F.count(delay).alias("delays"),
            F.sum(delay).alias("delay_minutes"),
        )
    )
    traffic_level = F.expr(
        "shiftleft(1L, length(bin(departures)) - 1) AS traffic_level"
    )
    return (
        hourly_totals.filter("hour IS NOT NULL")
        .groupBy("origin", traffic_level)
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("sum(departures) AS departures"),
            F.expr("try_divide(sum(taxi_minutes), sum(taxis)) AS avg_taxi_out"),
            F.expr(
                "try_divide(sum(delay_minutes), sum(delays)) AS avg_departure_delay"
            ),
        )
    )
