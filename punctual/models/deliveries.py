"""Anomaly detection for bronze files, using the historical files in silver as the baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.dates import is_iso_date
from punctual.functions.flights import LATE_MINUTES, with_finite_numbers
from punctual.functions.numbers import parse_decimal
from punctual.schemas import CAUSE_DELAYS, FLIGHT_COLUMNS, NUMBER_COLUMNS

# A file is flagged if any measure is at least this many standard deviations from the baseline.
SCORE_LIMIT = 4.0

# Silver has no nulls in the cause delays, so these are compared by their minutes instead.
_NULL_RATE_COLUMNS = [name for name in FLIGHT_COLUMNS if name not in CAUSE_DELAYS]
# Measures computed as the mean of a row-level expression.
_ROW_VALUES = {
    "departure_delay": "dep_delay",
    "arrival_delay": "arr_delay",
    "cause_delays": " + ".join(f"coalesce({name}, 0)" for name in CAUSE_DELAYS),
    "late_share": f"int(arr_delay >= {LATE_MINUTES})",
    "cancelled_share": "int(cancelled = 1)",
}
_VOLUME = "log_rows"
# Tolerate a 25% difference in row count even if all historical files are the same size.
_VOLUME_TOLERANCE = 0.25
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _file_measures(flights: DataFrame) -> DataFrame:
    """Return one row per file and measure, with its value, sample size and row-level variance."""
    measure_exprs = {
        _VOLUME: ("ln(count(*))", "count(*)", "0D"),
        # File sizes vary too much to detect a duplicate load from the row count alone.
        "loaded_again": (
            "double(min(_ingested_at) < max(_ingested_at))",
            "count(*)",
            "0D",
        ),
    }
    for name in _NULL_RATE_COLUMNS:
        null_rate = f"(1 - count({name}) / count(*))"
        measure_exprs[f"{name}_nulls"] = (
            null_rate,
            "count(*)",
            f"{null_rate} * (1 - {null_rate})",
        )
    for name, value in _ROW_VALUES.items():
        measure_exprs[name] = (f"avg({value})", f"count({value})", f"var_pop({value})")
    measures = [
        f"struct('{name}' AS measure, {value} AS value, {n} AS n, {variance} AS variance)"
        for name, (value, n, variance) in measure_exprs.items()
    ]
    return (
        flights.groupBy("_source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({', '.join(measures)}) AS measures"),
        )
        .selectExpr("_source_file", "row_count", "inline(measures)")
        .filter("n > 0")
    )


def normal_ranges(silver: DataFrame) -> DataFrame:
    """Compute each measure's baseline: median, between-file spread and within-file variance.

    Quartiles are used so that historical outliers don't widen the normal range.
    """
    return (
        _file_measures(with_finite_numbers(silver))
        .groupBy("measure")
        .agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
            F.expr("sum(n * variance) / sum(n) AS row_variance"),
        )
        .selectExpr(
            "measure",
            "quartiles[1] AS typical",
            f"(quartiles[2] - quartiles[0]) / {_NORMAL_IQR} AS spread",
            "row_variance",
        )
    )


def measure_scores(bronze: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each measure of each bronze file, with its z-score against the baseline as `score`.

    Unparseable values count as nulls. Small files get a wider tolerance, since their means are
    noisier and one row shifts a rate by 1/n. The score is null if there is no baseline.
    """
    parsed_columns: dict[str, Column] = {
        name: parse_decimal(F.col(name)) for name in NUMBER_COLUMNS
    }
    parsed_columns["fl_date"] = F.when(is_iso_date(F.col("fl_date")), F.col("fl_date"))
    tolerance = f"if(measure = '{_VOLUME}', {_VOLUME_TOLERANCE}D, 1 / n)"
    stddev = f"sqrt(pow(spread, 2) + row_variance / n + pow({tolerance}, 2))"
    # The baselines are safe to broadcast: they have one row for each of a fixed set of measures.
    return (
        _file_measures(bronze.withColumns(parsed_columns))
        .join(F.broadcast(baselines), "measure", "left")
        .selectExpr(
            "_source_file",
            "row_count",
            "measure",
            "value",
            "typical",
            f"round((value - typical) / {stddev}, 6) AS score",
        )
    )


def unusual_deliveries(
    bronze: DataFrame, silver: DataFrame, threshold: float = SCORE_LIMIT
) -> DataFrame:
    """Return each bronze file's anomaly flag, anomalous measures and most extreme measure."""
    abs_score = F.abs("score")
    anomalies = F.collect_list(F.when(abs_score >= threshold, F.col("measure")))
    most_extreme = F.max(
        F.struct(abs_score.alias("distance"), "measure", "value", "typical")
    )
    return (
        measure_scores(bronze, normal_ranges(silver))
        .groupBy(F.col("_source_file").alias("file_name"), "row_count")
        .agg(
            (F.array_size(anomalies) > 0).alias("is_unusual"),
            F.array_join(F.sort_array(anomalies), ",").alias("unusual_measures"),
            most_extreme["distance"].alias("score"),
            most_extreme["measure"].alias("oddest_measure"),
            most_extreme["value"].alias("value"),
            most_extreme["typical"].alias("typical_value"),
        )
    )
