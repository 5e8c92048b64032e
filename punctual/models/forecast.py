"""Monthly departure delay forecast: the overall mean plus a seasonal and a carrier effect."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.flights import filter_valid_keys
from punctual.reports.carriers import aggregate_delays
from punctual.schemas import CARRIER_MONTH
from punctual.session import checkpoint_df

# Shrinkage priors: an effect estimated from this many departures is halved. Each is roughly the
# variance of individual delays divided by the variance between months, or between carriers.
_MONTH_PRIOR = 300
_CARRIER_PRIOR = 40
_DECIMALS = 6


def carrier_forecast(flights: DataFrame, year: int) -> DataFrame:
    """Forecast each carrier's monthly delays in `year` from earlier years, alongside the actuals.

    Effects are shrunk toward zero, so a short or sparse history falls back to the overall pattern.
    """
    valid_flights = filter_valid_keys(
        flights.filter(F.col("fl_date") <= date(year, 12, 31)), "op_carrier"
    )
    monthly_delays = checkpoint_df(
        aggregate_delays(valid_flights, "dep_delay", *CARRIER_MONTH)
    )
    history = monthly_delays.filter(F.col("flight_year") < year)
    seasonal_mean = F.element_at(F.lit(_seasonal_means(history)), F.col("flight_month"))
    carrier_effect = F.sum(F.col("minutes") - F.col("n") * seasonal_mean) / (
        F.sum("n") + _CARRIER_PRIOR
    )
    return (
        history.groupBy("op_carrier")
        .agg(carrier_effect.alias("level"))
        .selectExpr(
            "*", f"{year:d} AS flight_year", "explode(sequence(1, 12)) AS flight_month"
        )
        .join(monthly_delays, list(CARRIER_MONTH), "left")
        .select(
            *CARRIER_MONTH,
            F.zeroifnull("n").alias("departures"),
            F.expr("minutes / n AS actual_delay"),
            F.round(seasonal_mean + F.col("level"), _DECIMALS).alias("forecast_delay"),
        )
    )


def _seasonal_means(history: DataFrame) -> list[float]:
    """Return the smoothed mean delay for each month, January to December."""
    totals = history.groupBy("flight_month").agg(F.sum("n"), F.sum("minutes")).collect()
    overall_mean = sum(minutes for _, _, minutes in totals) / max(
        1, sum(n for _, n, _ in totals)
    )
    means = [overall_mean] * 12
    for month, n, minutes in totals:
        means[month - 1] = (minutes + _MONTH_PRIOR * overall_mean) / (n + _MONTH_PRIOR)
    return means
