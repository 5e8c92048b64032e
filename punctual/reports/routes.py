"""Reports on routes and services. A service is a carrier's flight number on a route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.flights import (
    LATE_MINUTES,
    filter_valid_keys,
    filter_not_null,
    is_flagged,
    is_late,
)
from punctual.functions.numbers import parse_decimal, finite_or_null, is_finite
from punctual.operators.joins import aggregate_by_key
from punctual.operators.ranking import add_row_numbers, top_per_group
from punctual.schemas import FLIGHT_KEY, ROUTE, ROUTE_YEAR, SERVICE
from punctual.session import checkpoint_df

PERCENTILES = (50, 90, 99)


def least_reliable(
    flights: DataFrame, limit: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return each year's routes with the highest share of cancelled, diverted or late flights."""
    is_disrupted = (
        is_flagged("cancelled") | is_flagged("diverted") | is_late("arr_delay")
    )
    route_stats = (
        filter_valid_keys(flights, *ROUTE)
        .groupBy(*ROUTE_YEAR)
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(is_disrupted).alias("disrupted_flights"),
        )
        .filter(F.col("total_flights") >= min_flights)
        .withColumn(
            "disrupted_share", F.col("disrupted_flights") / F.col("total_flights")
        )
    )
    order_by = [F.desc("disrupted_share"), F.desc("total_flights"), *ROUTE]
    return top_per_group(route_stats, ["flight_year"], order_by, limit).select(
        *ROUTE_YEAR, "place", "total_flights", "disrupted_flights", "disrupted_share"
    )


def network_changes(flights: DataFrame) -> DataFrame:
    """Classify routes as opened, closed or continued between consecutive years with flights."""
    route_stats = checkpoint_df(
        filter_valid_keys(flights, *ROUTE)
        .groupBy(*ROUTE_YEAR)
        .agg(
            F.count("*").alias("flights"),
            F.avg(finite_or_null(F.col("arr_delay"))).alias("avg_arrival_delay"),
        )
    )
    previous_year_stats = route_stats.selectExpr(
        "flight_year + 1 AS flight_year",
        *ROUTE,
        "flights AS previous_flights",
        "avg_arrival_delay AS previous_arrival_delay",
    )
    years = {year for (year,) in route_stats.select("flight_year").distinct().collect()}
    status = (
        F.when(F.isnull("previous_flights"), "opened")
        .when(F.isnull("flights"), "closed")
        .otherwise("continued")
    )
    return (
        route_stats.join(previous_year_stats, list(ROUTE_YEAR), "full")
        .filter(
            F.col("flight_year").isin([year for year in years if year - 1 in years])
        )
        .select(
            *ROUTE_YEAR,
            status.alias("status"),
            F.zeroifnull("flights").alias("flights"),
            F.zeroifnull("previous_flights").alias("previous_flights"),
            "avg_arrival_delay",
            "previous_arrival_delay",
        )
    )


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of arrival delay per route and year.

    Uses a histogram to avoid shuffling all of a route's rows to one task. Only its distinct delays
    that round to the same minute must share a partition.
    """
    histogram = (
        filter_valid_keys(flights, *ROUTE)
        .filter(is_finite(F.col("arr_delay")))
        .groupBy(*ROUTE_YEAR, "arr_delay")
        .count()
    )
    bucketed = checkpoint_df(histogram.withColumn("minute", F.rint("arr_delay")))
    arrival_counts = aggregate_by_key(
        bucketed, ROUTE_YEAR, F.sum("count").alias("arrivals")
    )
    cumulative_counts = add_row_numbers(
        bucketed, ROUTE_YEAR, "minute", ["arr_delay"], "reached", "count"
    )
    distribution = cumulative_counts.join(arrival_counts, list(ROUTE_YEAR))
    percentiles = [
        F.expr(
            f"min(arr_delay) FILTER (WHERE reached * 100 >= arrivals * {p}) AS p{p}_delay"
        )
        for p in PERCENTILES
    ]
    return distribution.groupBy(*ROUTE_YEAR, "arrivals").agg(*percentiles)


def schedule_slack(flights: DataFrame) -> DataFrame:
    """Compare scheduled and actual gate-to-gate minutes per year, carrier and route."""
    elapsed_times = F.struct(
        parse_decimal(F.col("crs_elapsed_time")).alias("scheduled"),
        parse_decimal(F.col("actual_elapsed_time")).alias("actual"),
    )
    keys = ["flight_year", "op_carrier", *ROUTE]
    return (
        filter_valid_keys(flights, "op_carrier", *ROUTE)
        # The inline generator blocks predicate pushdown, so the filter doesn't reparse the strings.
        .select(*keys, F.inline(F.array(elapsed_times)))
        .filter("scheduled > 0 AND actual > 0")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flights"),
            F.avg("scheduled").alias("avg_scheduled_minutes"),
            F.avg("actual").alias("avg_actual_minutes"),
            F.expr("count_if(actual > scheduled) AS overrun_flights"),
            F.expr("sum(greatest(actual - scheduled, 0D)) AS overrun_minutes"),
        )
    )


def _service_calendars(flights: DataFrame) -> DataFrame:
    """Return one row per service, with sorted `operating_days` and `late_days` arrays.

    Each task shuffles one row per service, with only the dates of on-time flights. Late flights are
    first reduced to one per day, so array sizes are bounded by the number of days, not rows.
    """
    arrivals = filter_not_null(flights, *FLIGHT_KEY).filter(
        is_finite(F.col("arr_delay"))
    )
    on_time = F.col("arr_delay") < LATE_MINUTES
    # Spark sorts rows for this aggregation, and one string key uses less sort memory than four.
    # Appending the lengths prevents collisions between services that concatenate identically.
    service_key = F.concat_ws(
        ",", F.concat(*SERVICE), *map(F.octet_length, SERVICE)
    ).alias("key")
    on_time_arrivals = arrivals.filter(on_time).select(service_key, "fl_date")
    late_arrivals = (
        arrivals.filter(~on_time)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max("arr_delay").alias("delay"))
        .select(service_key, "fl_date", "delay", F.struct(*SERVICE).alias("service"))
    )
    late_day = F.when(F.isnotnull("delay"), F.struct("fl_date", "delay"))
    return (
        late_arrivals.unionByName(on_time_arrivals, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.first("service", ignorenulls=True).alias("service"),
            F.sort_array(F.collect_set("fl_date")).alias("operating_days"),
            F.sort_array(F.collect_list(late_day)).alias("late_days"),
        )
    )


def late_streaks(flights: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive operating days on which a service arrived late."""
    late_days = _service_calendars(flights).select(
        "*", F.posexplode("late_days").alias("place", "day")
    )
    # Gaps and islands: late days in the same streak follow the same number of on-time days.
    streak_id = F.array_position("operating_days", F.col("day.fl_date")) - F.col(
        "place"
    )
    return (
        late_days.select("key", "service.*", "day.*", streak_id.alias("streak"))
        .groupBy("key", *SERVICE, "streak")
        .agg(
            F.min("fl_date").alias("first_day"),
            F.max("fl_date").alias("last_day"),
            F.count("*").cast("int").alias("late_days"),
            F.sum("delay").alias("delay_minutes"),
        )
        .filter(F.col("late_days") >= min_days)
        .drop("key", "streak")
    )
