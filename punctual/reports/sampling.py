"""Reproducible stratified sampling with a fixed sample size per stratum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.operators.joins import join_lookup
from punctual.operators.ranking import top_per_group
from punctual.session import checkpoint_df

_TAIL_BOUND_EXPONENT = 40


def stratified_sample(df: DataFrame, stratum: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows per stratum (all rows if it has fewer) and add `sample_weight`.

    Each row is assigned a random arrival time, and the earliest rows are selected. Times are
    derived from the seed and the row's values, so the result is independent of input order and
    partitioning. Duplicate rows get independent times, and null is treated as its own stratum.
    """
    columns = df.columns
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
    hashed_df = df.withColumns(
        {"_hash": row_hash, "_stratum": F.to_json(F.struct(stratum))}
    )
    totals_df = checkpoint_df(
        df.groupBy(stratum)
        .agg(F.count("*").alias("_total"))
        .select(F.to_json(F.struct(stratum)).alias("_stratum"), "_total")
    )
    distinct_df = (
        join_lookup(
            hashed_df,
            _contenders(hashed_df, totals_df, size, seed),
            ["_hash"],
            "left_semi",
        )
        .groupBy(*columns, "_hash", "_stratum")
        .agg(F.count("*").alias("_copies"))
        .withColumn("_first_time", _interarrival_time(F.lit(0)))
    )
    # If a row's earliest copy is not in the top `size`, none of its later copies can be.
    candidates_df = top_per_group(distinct_df, [stratum], ["_first_time"], size)
    arrivals_df = candidates_df.withColumn(
        "_time", F.explode(_first_arrival_times(size))
    )
    weight = F.col("_total") / F.least("_total", F.lit(size))
    return (
        top_per_group(arrivals_df, [stratum], ["_time"], size)
        .join(totals_df, "_stratum")
        .select(*columns, weight.alias("sample_weight"))
    )


def _contenders(
    hashed_df: DataFrame, totals_df: DataFrame, size: int, seed: int
) -> DataFrame:
    """Return the hashes of candidate rows. Their count is nearly independent of stratum size.

    The time cutoff is chosen so that over twice the required rows are expected to arrive before
    it. A row meets the cutoff if its first variate divided by its copy count is within it. Each
    copy passes the filter independently, at a rate that keeps the probability of missing all
    copies of such a row below exp(-_TAIL_BOUND_EXPONENT).
    """
    fraction = F.least(
        2 * (size + 2 * _TAIL_BOUND_EXPONENT) / F.col("_total"), F.lit(1.0)
    )
    cutoff = F.coalesce(-F.log1p(-fraction), F.lit(float("inf")))
    is_candidate = (
        F.rand(seed) * _exponential_variate(F.lit(0)) <= _TAIL_BOUND_EXPONENT * cutoff
    )
    with_totals_df = join_lookup(
        hashed_df.select("_hash", "_stratum"), totals_df, ["_stratum"]
    )
    return checkpoint_df(with_totals_df.filter(is_candidate).select("_hash").distinct())


def _exponential_variate(draw_index: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64("_hash", draw_index.cast("bigint")), 11)
    return -F.log((bits + 1) / 2.0**53)


def _interarrival_time(draw_index: Column) -> Column:
    """Return the time until a row's next copy: exponential with rate k when k copies remain."""
    return _exponential_variate(draw_index) / (F.col("_copies") - draw_index)


def _first_arrival_times(size: int) -> Column:
    """Return arrival times for only a row's first `size` copies, bounding the cost of duplicates."""
    initial_times = F.array("_first_time")
    num_draws = F.least("_copies", F.lit(size))
    arrival_times = F.aggregate(
        F.sequence(F.lit(1), num_draws - 1),
        initial_times,
        lambda acc, i: F.array_append(
            acc, F.element_at(acc, -1) + _interarrival_time(i)
        ),
    )
    return F.when(num_draws > 1, arrival_times).otherwise(initial_times)
