"""Reports on carriers.

Flights are pre-aggregated, so window functions run over months, routes or carriers rather than
individual flights. This avoids data skew, even when one carrier has a third of all rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.dates import month_index, utc_date
from punctual.functions.flights import (
    LATE_MINUTES,
    filter_valid_keys,
    is_flagged,
    is_late,
    is_on_time,
)
from punctual.functions.numbers import finite_or_null, is_finite
from punctual.operators.joins import join_lookup, aggregate_by_key, estimate_size_bytes
from punctual.operators.ranking import top_per_group
from punctual.schemas import CARRIER_MONTH, CAUSE_DELAYS, MONTH, ROUTE, ROUTE_YEAR
from punctual.session import checkpoint_df

_CARRIER_YEAR = ("flight_year", "op_carrier")
# Ordered from the coarsest grain to the finest.
ROLLUP_KEYS = ("op_carrier", *MONTH)

# Cancellation reason codes reported by US carriers.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}
# Lower bounds of the departure delay bands, in minutes.
DELAY_BANDS = (LATE_MINUTES, 30, 60, 120)


def rollup_grain() -> Column:
    """Label each row's grain in a rollup over ROLLUP_KEYS. The input keys must be non-null."""
    return (
        F.when(F.isnull("op_carrier"), "all")
        .when(F.isnull("flight_year"), "carrier")
        .when(F.isnull("flight_month"), "year")
        .otherwise("month")
        .alias("grain")
    )


def aggregate_delays(flights: DataFrame, delay_column: str, *keys: str) -> DataFrame:
    """Return the count (`n`) and sum (`minutes`) of finite delays per key."""
    return (
        flights.filter(is_finite(F.col(delay_column)))
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.sum(delay_column).alias("minutes"))
    )


def worst_carriers(
    gold_carriers: DataFrame, year: int, month: int, limit: int = 10
) -> DataFrame:
    """Return the gold carrier rows with the highest average departure delay in the given month.

    Carriers with a null average sort first, matching PostgreSQL's descending order.
    """
    month_rows = gold_carriers.filter(
        (F.col("flight_year") == year) & (F.col("flight_month") == month)
    )
    order_by = [F.desc_nulls_first("avg_departure_delay"), "op_carrier"]
    return top_per_group(month_rows, MONTH, order_by, limit).select(
        "place",
        "op_carrier",
        "flight_month",
        "total_flights",
        "cancelled_flights",
        "avg_departure_delay",
        "total_weather_delay_mins",
    )


def punctuality_rollup(flights: DataFrame) -> DataFrame:
    """Build a monthly carrier scorecard with yearly and per-carrier subtotals and a grand total."""
    delay = finite_or_null(F.col("arr_delay"))
    measures = {
        "total_flights": F.count("*"),
        "cancelled_flights": F.count_if(is_flagged("cancelled")),
        "diverted_flights": F.count_if(is_flagged("diverted")),
        "arrivals": F.count(delay),
        "on_time": F.count_if(is_on_time("arr_delay")),
        "minutes": F.sum(delay),
    }
    # Pre-aggregate by month, because a rollup replicates each input row once per grain.
    return (
        filter_valid_keys(flights, "op_carrier")
        .groupBy(*ROLLUP_KEYS)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .rollup(*ROLLUP_KEYS)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            rollup_grain(),
            "*",
            F.try_divide("on_time", "arrivals").alias("on_time_share"),
            F.try_divide("minutes", "arrivals").alias("avg_arrival_delay"),
        )
        .drop("on_time", "minutes")
    )


def delay_trend(flights: DataFrame) -> DataFrame:
    """Rank carriers by monthly departure delay, with prior-period and rolling 12-month averages."""
    monthly_delays = aggregate_delays(
        filter_valid_keys(flights, "op_carrier"), "dep_delay", *CARRIER_MONTH
    ).withColumns(
        {
            "mean": F.col("minutes") / F.col("n"),
            "month": month_index(F.col("flight_year"), F.col("flight_month")),
        }
    )
    carrier_window = Window.partitionBy("op_carrier").orderBy("month")
    trailing_window = carrier_window.rangeBetween(-11, 0)
    return monthly_delays.select(
        *CARRIER_MONTH,
        F.col("n").alias("departures"),
        F.col("mean").alias("avg_departure_delay"),
        F.max("mean")
        .over(carrier_window.rangeBetween(-1, -1))
        .alias("previous_month_delay"),
        F.max("mean")
        .over(carrier_window.rangeBetween(-12, -12))
        .alias("previous_year_delay"),
        (
            F.sum("minutes").over(trailing_window) / F.sum("n").over(trailing_window)
        ).alias("trailing_year_delay"),
        F.rank()
        .over(Window.partitionBy(*MONTH).orderBy(F.desc("mean")))
        .alias("delay_rank"),
    )


def route_benchmark(flights: DataFrame) -> DataFrame:
    """Compare each carrier's yearly arrival delay to competitors' on the same routes and months."""
    route_delays = aggregate_delays(
        filter_valid_keys(flights, "op_carrier", *ROUTE),
        "arr_delay",
        *CARRIER_MONTH,
        *ROUTE,
    )
    market_window = Window.partitionBy(*MONTH, *ROUTE)

    def sum_over_competitors(column: str) -> Column:
        # Add the sums of the preceding and following carriers. Subtracting the carrier's own sum
        # from the market total would lose floating-point precision if it had an extreme outlier.
        windows = [
            market_window.orderBy(F.asc("op_carrier")),
            market_window.orderBy(F.desc("op_carrier")),
        ]
        preceding_sum, following_sum = (
            F.zeroifnull(
                F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
            )
            for window in windows
        )
        return preceding_sum + following_sum

    competitor_filter = "FILTER (WHERE rival_mean IS NOT NULL)"
    return (
        route_delays.withColumn(
            "rival_mean",
            F.try_divide(sum_over_competitors("minutes"), sum_over_competitors("n")),
        )
        .groupBy(*_CARRIER_YEAR)
        .agg(
            F.expr("sum(n) AS arrivals"),
            F.expr(f"coalesce(sum(n) {competitor_filter}, 0) AS compared_arrivals"),
            F.expr(
                f"sum(minutes) {competitor_filter} / sum(n) {competitor_filter} AS own_delay"
            ),
            F.expr(f"sum(n * rival_mean) / sum(n) {competitor_filter} AS rival_delay"),
        )
    )


def route_adjusted_delay(flights: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each carrier's yearly arrival delay, both raw and adjusted for route effects.

    Uses backfitting: route and carrier effects are fitted alternately, each to the other's
    residuals, on data pre-aggregated by year, carrier and route.
    """
    valid_flights = filter_valid_keys(flights, "op_carrier", *ROUTE)
    route_delays = checkpoint_df(
        aggregate_delays(valid_flights, "arr_delay", "op_carrier", *ROUTE_YEAR)
    )
    key_sizes = {
        key: estimate_size_bytes(route_delays.select(*key).distinct())
        for key in (ROUTE_YEAR, _CARRIER_YEAR)
    }

    def fit_effects(
        group_key: tuple[str, ...], join_key: tuple[str, ...], other_effects: DataFrame
    ) -> DataFrame:
        # Twice the key size is an upper bound for a lookup row (key plus effect).
        joined = join_lookup(
            route_delays, other_effects, join_key, lookup_size=2 * key_sizes[join_key]
        )
        return aggregate_by_key(
            joined, group_key, F.expr("sum(minutes - n * effect) / sum(n) AS effect")
        )

    carrier_totals = route_delays.groupBy(*_CARRIER_YEAR).agg(
        F.sum("n").alias("n"), F.sum("minutes").alias("minutes")
    )
    carrier_effects = carrier_totals.select(*_CARRIER_YEAR, F.lit(0.0).alias("effect"))
    for _ in range(iterations):
        route_effects = fit_effects(ROUTE_YEAR, _CARRIER_YEAR, carrier_effects)
        carrier_effects = checkpoint_df(
            fit_effects(_CARRIER_YEAR, ROUTE_YEAR, route_effects)
        )
    yearly_means = carrier_totals.groupBy("flight_year").agg(
        F.expr("sum(minutes) / sum(n) AS overall")
    )
    return (
        carrier_totals.join(carrier_effects, list(_CARRIER_YEAR))
        .join(yearly_means, "flight_year")
        .selectExpr(
            *_CARRIER_YEAR,
            "n AS arrivals",
            "minutes / n AS raw_delay",
            "overall + effect AS adjusted_delay",
        )
    )


def cause_breakdown(flights: DataFrame) -> DataFrame:
    """Break down each carrier's monthly delay minutes by the five reported causes."""
    cause_structs = []
    for column in CAUSE_DELAYS:
        minutes = F.when(is_finite(F.col(column)) & (F.col(column) > 0), F.col(column))
        cause_structs.append(
            F.struct(
                F.lit(column.removesuffix("_delay")).alias("cause"),
                F.count(minutes).alias("delayed_flights"),
                F.zeroifnull(F.sum(minutes)).alias("delay_minutes"),
            )
        )
    return (
        filter_valid_keys(flights, "op_carrier")
        .groupBy(*CARRIER_MONTH)
        .agg(F.array(*cause_structs).alias("causes"))
        .selectExpr(
            *CARRIER_MONTH,
            "inline(causes)",
            "aggregate(causes.delay_minutes, 0D, (total, part) -> total + part) AS all_minutes",
        )
        .withColumn("minutes_share", F.try_divide("delay_minutes", "all_minutes"))
        .drop("all_minutes")
    )


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Count cancellations by carrier, month and reason, with shares of cancellations and flights.

    Missing or unrecognized cancellation codes map to 'unknown'.
    """
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in CANCELLATION_REASONS.items()
    )
    reason = F.expr(f"CASE cancellation_code {when_clauses} ELSE 'unknown' END")
    month_window = Window.partitionBy(*CARRIER_MONTH)
    total_cancellations = F.sum(F.when(F.isnotnull("reason"), F.col("count"))).over(
        month_window
    )
    return (
        filter_valid_keys(flights, "op_carrier")
        .groupBy(
            *CARRIER_MONTH, F.when(is_flagged("cancelled"), reason).alias("reason")
        )
        .count()
        .select(
            *CARRIER_MONTH,
            "reason",
            F.col("count").alias("cancelled_flights"),
            F.try_divide("count", total_cancellations).alias("cancellation_share"),
            (F.col("count") / F.sum("count").over(month_window)).alias("flight_share"),
        )
        .filter("reason IS NOT NULL")
    )


def delay_recovery(flights: DataFrame) -> DataFrame:
    """Compute minutes recovered and on-time arrival rate by year, carrier and departure delay band.

    Includes only flights that departed late and arrived. Bands are labeled by their lower bound.
    """
    bands = [
        F.when(F.col("dep_delay") >= lower_bound, lower_bound)
        for lower_bound in DELAY_BANDS
    ]
    return (
        filter_valid_keys(flights, "op_carrier")
        .filter(is_late("dep_delay") & is_finite(F.col("arr_delay")))
        .groupBy(*_CARRIER_YEAR, F.greatest(*bands).alias("delay_band"))
        .agg(
            F.count("*").alias("flights"),
            F.avg("dep_delay").alias("avg_departure_delay"),
            F.expr("avg(dep_delay - arr_delay) AS avg_minutes_regained"),
            (F.count_if(is_on_time("arr_delay")) / F.count("*")).alias("on_time_share"),
        )
    )


def restatement_history(flights: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per carrier-month, as if gold were refreshed after each UTC day."""
    daily_totals = (
        filter_valid_keys(flights, "op_carrier")
        .groupBy(*CARRIER_MONTH, utc_date(F.col("_transformed_at")).alias("valid_from"))
        .agg(
            F.count("*").alias("flights"),
            F.sum("cancelled").alias("cancelled"),
            F.count("dep_delay").alias("departures"),
            F.sum("dep_delay").alias("delay"),
            F.sum("weather_delay").alias("weather"),
        )
    )
    version_window = Window.partitionBy(*CARRIER_MONTH).orderBy("valid_from")

    def running_total(column: str) -> Column:
        return F.sum(column).over(version_window)

    return daily_totals.select(
        *CARRIER_MONTH,
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        F.row_number().over(version_window).alias("version_no"),
        running_total("flights").alias("total_flights"),
        running_total("cancelled").alias("cancelled_flights"),
        F.try_divide(running_total("delay"), running_total("departures")).alias(
            "avg_departure_delay"
        ),
        running_total("weather").alias("total_weather_delay_mins"),
    )
