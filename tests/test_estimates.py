"""Compare sketches, samples and fitted effects with exact results computed in plain Python."""

from collections import Counter
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from punctual.operators import joins
from punctual.reports import estimates, queries
from punctual.reports.sampling import stratified_sample
from punctual.schemas import FLIGHT_KEY, ROUTE, SERVICE
from tests.compare import assert_rows, values
from tests.samples import grouped, filter_finite


def carrier_month(row):
    return row["fl_date"].year, row["fl_date"].month, row["op_carrier"]


def assert_quantiles(result, delays):
    sorted_delays = sorted(delays)
    assert result.departures == len(sorted_delays)
    for quantile, estimate in zip((0.5, 0.9, 0.99), result[-3:], strict=True):
        ranks = [
            rank for rank, delay in enumerate(sorted_delays, 1) if delay == estimate
        ]
        rank_error = min(abs(rank - quantile * len(sorted_delays)) for rank in ranks)
        assert rank_error <= 0.005 * len(sorted_delays) + 1


@pytest.fixture
def one_busy_carrier(spark):
    """Generate one carrier with too many flights and services for the sketches to be exact."""
    return spark.range(0, 120_000, 1, 5).select(
        F.lit(date(2018, 6, 1)).alias("fl_date"),
        F.lit("AA").alias("op_carrier"),
        F.expr("string(id % 60000) AS op_carrier_fl_num"),
        F.expr("string(id % 200) AS origin"),
        F.expr("string(id % 60000 DIV 400) AS dest"),
        F.expr("double(id * 7919 % 120000) AS dep_delay"),
    )


def test_approx_carrier_delay_percentiles(spark, history):
    groups = grouped(
        filter_finite(history.rows, "fl_date", "op_carrier", "dep_delay"), carrier_month
    )
    results = queries.approx_carrier_delay_percentiles(spark, history.folder).collect()
    assert sorted(result[:3] for result in results) == sorted(groups)
    for result in results:
        assert_quantiles(result, [row["dep_delay"] for row in groups[result[:3]]])


def test_approx_distinct_services_is_exact_for_small_counts(spark, history):
    grains = {
        "month": lambda row: (
            row["op_carrier"],
            row["fl_date"].year,
            row["fl_date"].month,
        ),
        "year": lambda row: (row["op_carrier"], row["fl_date"].year, None),
        "carrier": lambda row: (row["op_carrier"], None, None),
    }
    expected = [
        (grain, *key, len(rows), len(grouped(rows, ROUTE)), len(grouped(rows, SERVICE)))
        for grain, key_func in grains.items()
        for key, rows in grouped(
            filter_finite(history.rows, *FLIGHT_KEY), key_func
        ).items()
    ]
    assert_rows(queries.approx_distinct_services(spark, history.folder), expected)


def test_sketches_stay_within_error_bounds_for_large_group(one_busy_carrier):
    assert_quantiles(
        estimates.departure_delay_quantiles(one_busy_carrier).first(), range(120_000)
    )
    for result in estimates.distinct_services(one_busy_carrier).collect():
        assert result[-3:] == pytest.approx((120_000, 30_000, 60_000), rel=0.05)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_adjusted_carrier_delay(spark, history, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    arrivals = filter_finite(history.rows, "fl_date", "op_carrier", *ROUTE, "arr_delay")
    expected = []
    for year, year_rows in grouped(arrivals, lambda row: row["fl_date"].year).items():
        rows = [row | {"carrier": 0.0} for row in year_rows]
        by_route = grouped(rows, ROUTE)
        by_carrier = grouped(rows, ["op_carrier"])
        backfit_steps = [
            (by_route, "route", "carrier"),
            (by_carrier, "carrier", "route"),
        ]
        for groups, effect, other_effect in backfit_steps * 10:
            for group in groups.values():
                mean_residual = fmean(
                    row["arr_delay"] - row[other_effect] for row in group
                )
                for row in group:
                    row[effect] = mean_residual
        overall_mean = fmean(row["arr_delay"] for row in rows)
        for (carrier,), carrier_rows in by_carrier.items():
            raw_mean = fmean(row["arr_delay"] for row in carrier_rows)
            expected.append(
                (
                    year,
                    carrier,
                    len(carrier_rows),
                    raw_mean,
                    overall_mean + carrier_rows[0]["carrier"],
                )
            )
    assert_rows(queries.adjusted_carrier_delay(spark, history.folder), expected)


def test_carrier_stratified_sample(spark, history):
    sample_df = queries.carrier_stratified_sample(
        spark, history.folder, rows_per_carrier=90
    )
    sampled_rows = sample_df.collect()
    population = Counter(
        tuple(repr(row[n]) for n in sample_df.columns[:-1]) for row in history.rows
    )
    assert Counter(tuple(map(repr, row[:-1])) for row in sampled_rows) <= population
    stratum_sizes = Counter(row["op_carrier"] for row in history.rows)
    expected = {
        (carrier, size / min(size, 90)): min(size, 90)
        for carrier, size in stratum_sizes.items()
    }
    assert (
        Counter((row.op_carrier, row.sample_weight) for row in sampled_rows) == expected
    )


def test_sample_is_deterministic_per_seed_and_includes_duplicates_proportionally(spark):
    df = spark.range(30_000).selectExpr(
        "'AA' AS carrier", "if(id < 10000, -1, id) AS flight"
    )

    def sample_flights(source_df, seed):
        return values(stratified_sample(source_df, "carrier", 500, seed), "flight")

    sample = sample_flights(df, seed=1)
    assert sample == sample_flights(df.orderBy(F.desc("flight")).repartition(7), seed=1)
    assert sample != sample_flights(df, seed=2)
    bucket_counts = Counter(max(flight, 0) // 10_000 for flight in sample)
    assert [bucket_counts[i] / 500 for i in range(3)] == pytest.approx(
        [1 / 3] * 3, abs=0.07
    )
