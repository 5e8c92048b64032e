"""Air time estimation using a linear model of distance with a per-route correction."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import parse_decimal
from punctual.operators.joins import join_lookup, estimate_size_bytes
from punctual.schemas import ROUTE
from punctual.session import checkpoint_df

# Fallback (intercept, slope) when there is no training data, and a fallback for missing distances.
_DEFAULT_LINE = (20.0, 0.125)
_DEFAULT_MILES = 800.0
# Shrinkage prior: a route with this many flights gets half of its correction.
_PRIOR_FLIGHTS = 1
_DECIMALS = 4
_QUANTILE_ACCURACY = 10_000


def reported_minutes() -> Column:
    """Return the air time if it parses as a positive decimal, otherwise null."""
    minutes = parse_decimal(F.col("air_time"))
    return F.when(minutes > 0, minutes)


def _miles() -> Column:
    miles = parse_decimal(F.col("distance"))
    return F.when(miles > 0, miles)


def _quartiles(column: str) -> Column:
    """Compute the quartiles to 1 part in 10,000. Rounding keeps the percentile histogram small."""
    log_quartiles = F.percentile(
        F.rint(F.log(column) * _QUANTILE_ACCURACY) / _QUANTILE_ACCURACY,
        [0.25, 0.5, 0.75],
    )
    return F.transform(log_quartiles, F.exp)


@dataclass(frozen=True)
class AirTimeModel:
    """Air time model. `routes` holds each route's flight count, median minutes and median miles."""

    intercept: float
    minutes_per_mile: float
    typical_miles: float
    routes: DataFrame
    routes_size: int

    @classmethod
    def fit(cls, flights: DataFrame) -> "AirTimeModel":
        """Fit the model on all flights that report an air time.

        The slope is the ratio of the interquartile ranges of time and distance, and routes are
        summarised by medians. This makes the fit robust to outliers without trimming them.
        """
        train_df = flights.select(
            *ROUTE, reported_minutes().alias("minutes"), _miles().alias("miles")
        ).filter("minutes IS NOT NULL")
        routes = checkpoint_df(
            train_df.groupBy(*ROUTE).agg(
                F.count("*").alias("_n"),
                _quartiles("minutes")[1].alias("_minutes"),
                _quartiles("miles")[1].alias("_miles"),
            )
        )
        minutes, miles = train_df.agg(
            _quartiles("minutes"), _quartiles("miles")
        ).first()
        if miles is None:
            coefficients = _DEFAULT_LINE if minutes is None else (minutes[1], 0.0)
            return cls(
                *coefficients, _DEFAULT_MILES, routes, estimate_size_bytes(routes)
            )
        miles_iqr = miles[2] - miles[0]
        slope = (
            (minutes[2] - minutes[0]) / miles_iqr if miles_iqr > 1 else _DEFAULT_LINE[1]
        )
        return cls(
            minutes[1] - slope * miles[1],
            slope,
            miles[1],
            routes,
            estimate_size_bytes(routes),
        )

    def fill(self, flights: DataFrame) -> DataFrame:
        """Add reported_minutes, expected_minutes (always positive) and filled_minutes.

        A missing or invalid distance falls back to the route's median, then to `typical_miles`.
        """

        def predict_baseline(miles: Column) -> Column:
            return self.intercept + self.minutes_per_mile * miles

        route_miles = F.coalesce("_miles", _miles(), F.lit(self.typical_miles))
        route_weight = F.col("_n") / (F.col("_n") + _PRIOR_FLIGHTS)
        correction = F.zeroifnull(
            route_weight * (F.col("_minutes") - predict_baseline(route_miles))
        )
        estimate = predict_baseline(F.coalesce(_miles(), route_miles)) + correction
        expected = F.least(estimate, F.lit(sys.float_info.max))
        return (
            join_lookup(flights, self.routes, ROUTE, "left", self.routes_size)
            .withColumn("reported_minutes", reported_minutes())
            .withColumn(
                "expected_minutes", F.round(F.greatest(expected, F.lit(1.0)), _DECIMALS)
            )
            .withColumn(
                "filled_minutes", F.coalesce("reported_minutes", "expected_minutes")
            )
            .drop("_n", "_minutes", "_miles")
        )
