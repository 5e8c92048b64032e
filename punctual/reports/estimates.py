"""Approximate aggregations that accept a bounded error in exchange for fixed memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.flights import LATE_MINUTES, filter_valid_keys, filter_not_null
from punctual.functions.numbers import is_finite
from punctual.reports.carriers import ROLLUP_KEYS, rollup_grain
from punctual.reports.routes import PERCENTILES
from punctual.schemas import CARRIER_MONTH, ROUTE, SERVICE

# A quantile's rank error is at most 1/1000 of the group's row count.
_QUANTILE_ACCURACY = 1000
# A theta sketch is exact up to 2**14 distinct values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def departure_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of departure delay per carrier and month."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        filter_valid_keys(flights, "op_carrier")
        .filter(is_finite(F.col("dep_delay")))
        .groupBy(*CARRIER_MONTH)
        .agg(
            F.count("*").alias("departures"),
            F.percentile_approx("dep_delay", probabilities, _QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            *CARRIER_MONTH,
            "departures",
            *[
                f"delays[{index}] AS p{percentile}_delay"
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def distinct_services(flights: DataFrame) -> DataFrame:
    """Estimate each carrier's distinct route and service counts by month, by year and overall.

    Theta sketches are built once per carrier-month, then merged for the coarser grains.
    """
    key_hashes = {"routes": F.xxhash64(*ROUTE), "services": F.xxhash64(*SERVICE)}
    sketches = [
        F.theta_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
        for name, key_hash in key_hashes.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in key_hashes
    ]
    grouping_sets = [ROLLUP_KEYS[:depth] for depth in (1, 2, 3)]
    return (
        filter_valid_keys(flights, *SERVICE)
        .groupBy(*ROLLUP_KEYS)
        .agg(F.count("*").alias("flights"), *sketches)
        .groupingSets(grouping_sets, *ROLLUP_KEYS)
        .agg(F.sum("flights").alias("flights"), *estimates)
        .select(rollup_grain(), "*")
    )


def frequent_late_routes(
    flights: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return the carrier routes with at least 1/`support_denominator` of all late arrivals.

    Counts are exact: only one counter per carrier route is needed, so a sketch would save nothing.
    """
    late_counts = (
        filter_not_null(flights, "op_carrier", *ROUTE)
        .filter(is_finite(F.col("arr_delay")) & (F.col("arr_delay") >= LATE_MINUTES))
        .groupBy("op_carrier", *ROUTE)
        .agg(F.count("*").alias("late_flights"))
    )
    total_late = late_counts.agg(F.sum("late_flights")).scalar()
    return late_counts.withColumn("all_late", total_late).filter(
        f"late_flights * {support_denominator:d} >= all_late"
    )
