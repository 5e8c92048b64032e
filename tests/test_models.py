"""Model tests: holdout accuracy, no leakage of future data, and scoring of edge-case rows."""

import math
from datetime import date
from random import Random
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from punctual.models import queries
from punctual.models.air_time import AirTimeModel
from punctual.models.clusters import FEATURES, route_clusters
from punctual.models.deliveries import unusual_deliveries
from punctual.schemas import BRONZE, FLIGHT_COLUMNS, ROUTE
from tests.compare import assert_rows, values
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.samples import jan_timestamp, make_flight, grouped, silver, filter_finite

HOLDOUT_START_DATE = date(queries.HELD_OUT_YEAR, 1, 1)
MODEL_PREDICTION_RANGES = {
    queries.late_arrival_model: ("late_probability", 0, 1),
    queries.cancellation_risk_model: ("cancel_probability", 0, 1),
    queries.air_time_model: ("expected_minutes", 0, math.inf),
    queries.carrier_month_forecast: ("forecast_delay", -math.inf, math.inf),
}


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def training(large):
    flights = pd.read_parquet(f"{large}/silver_flights.parquet").dropna(
        subset="fl_date"
    )
    return flights[flights.fl_date < HOLDOUT_START_DATE]


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def test_late_arrival_model_auc_calibration_and_determinism(spark, large):
    first_run, second_run = (
        queries.late_arrival_model(spark, large).toArrow() for _ in range(2)
    )
    assert first_run["late_probability"] == second_run["late_probability"]
    result = first_run.to_pandas()
    assert area_under_roc(result.is_late, result.late_probability) >= 0.63
    assert result.late_probability.mean() == pytest.approx(
        result.is_late.mean(), abs=0.03
    )


def test_cancellation_risk_model_auc_and_calibration(spark, large):
    result = queries.cancellation_risk_model(spark, large).toArrow().to_pandas()
    assert area_under_roc(result.is_cancelled, result.cancel_probability) >= 0.6
    assert 0.5 <= result.cancel_probability.mean() / result.is_cancelled.mean() <= 2


def test_air_time_mae_is_at_most_one_fifth_of_mean_baseline(spark, large, training):
    result = queries.air_time_model(spark, large).toArrow().to_pandas()
    actual = result.reported_minutes
    baseline = pd.to_numeric(training.air_time, "coerce").mean()
    assert (actual - result.expected_minutes).abs().mean() <= (
        actual - baseline
    ).abs().mean() / 5
    assert actual.isna().any()
    assert result.filled_minutes.equals(actual.fillna(result.expected_minutes))


def test_air_time_model_fits_long_flights_and_is_robust_to_outliers(spark):
    long_flights = [
        make_flight(distance=f"{miles}", air_time=f"{miles / 8}")
        for miles in range(13_000, 14_100)
    ]
    outliers = [
        make_flight(distance="1e300", air_time="2"),
        make_flight(distance="9", air_time="1e300"),
    ] * 9
    model = AirTimeModel.fit(silver(spark, long_flights + outliers))
    unseen_flight = make_flight(origin="QZZ", distance="800", air_time="100")
    imputed_df = model.fill(silver(spark, [*long_flights, unseen_flight]))
    assert all(
        abs(row.expected_minutes - row.reported_minutes) < 9
        for row in imputed_df.collect()
    )


def test_forecast_outperforms_mean_baseline(spark, large, training):
    result = queries.carrier_month_forecast(spark, large).toArrow().to_pandas()
    assert len(result) == 12 * training.dropna(subset="dep_delay").op_carrier.nunique()

    def weighted_abs_error(forecast):
        return ((result.actual_delay - forecast).abs() * result.departures).sum()

    assert weighted_abs_error(result.forecast_delay) <= 0.75 * weighted_abs_error(
        training.dep_delay.mean()
    )


@pytest.mark.parametrize(
    "model", MODEL_PREDICTION_RANGES, ids=lambda model: model.__name__
)
def test_scores_edge_case_rows_without_target_leakage(spark, tmp_path_factory, model):
    def predict(rows):
        snapshot = write_snapshot(
            tmp_path_factory.mktemp("history"), {"silver_flights": rows}
        )
        return values(model(spark, str(snapshot)), prediction_col)

    prediction_col, lower_bound, upper_bound = MODEL_PREDICTION_RANGES[model]
    splits = grouped(
        filter_finite(generate_edge_case_tables()["silver_flights"], "fl_date"),
        lambda row: row["fl_date"] < HOLDOUT_START_DATE,
    )
    train_rows = splits[True]
    holdout_rows = [*splits[False], make_flight(op_carrier="NEW", origin="NEW")]
    on_time_rows = [
        row | {"dep_delay": 0.0, "arr_delay": 0.0, "air_time": "9"}
        for row in holdout_rows
    ]
    delayed_rows = [
        row | {"dep_delay": 99.0, "arr_delay": 99.0, "air_time": None}
        for row in holdout_rows
    ]
    predictions = predict(train_rows + on_time_rows)
    assert predictions and predictions == predict(train_rows + delayed_rows)
    assert all(
        lower_bound < value < upper_bound
        for value in predictions + predict(holdout_rows)
    )


def test_route_clusters_are_compact_ordered_and_deterministic(spark, large):
    clusters_df = queries.route_reliability_clusters(spark, large)
    assert_rows(clusters_df, queries.route_reliability_clusters(spark, large))
    result = clusters_df.toArrow().to_pandas()
    features = result[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.cluster_no).transform("mean")
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.35 * np.square(scaled.to_numpy()).sum()
    )
    late_shares = result.groupby("cluster_no").late_share.mean()
    assert (
        list(late_shares.index) == [1, 2, 3, 4] and late_shares.is_monotonic_increasing
    )


def test_route_features(spark, history):
    valid_rows = filter_finite(history.rows, *ROUTE, "dep_delay", "arr_delay")
    expected = [
        (
            *route,
            len(rows),
            fmean(row["dep_delay"] for row in rows),
            fmean(row["arr_delay"] for row in rows),
            fmean(row["arr_delay"] >= 15 for row in rows),
        )
        for route, rows in grouped(valid_rows, ROUTE).items()
        if len(rows) >= 10
    ]
    clusters_df = queries.route_reliability_clusters(spark, history.folder)
    assert_rows(clusters_df.drop("cluster_no"), expected)


@pytest.mark.parametrize(
    ("delays", "clusters"),
    [([0, 0, 50], [1, 1, 2]), ([0] * 30 + [1, 100, 200, 300], [1] * 31 + [2, 3, 4])],
)
def test_identical_features_share_cluster_and_no_cluster_is_empty(
    spark, delays, clusters
):
    rows = [
        make_flight(dest=f"{n:02}", arr_delay=float(delay))
        for n, delay in enumerate(delays)
    ]
    clusters_df = route_clusters(silver(spark, rows), min_flights=1).orderBy("dest")
    assert [route.cluster_no for route in clusters_df.collect()] == clusters


def test_flags_only_deliveries_with_injected_anomalies(spark):
    rng = Random(7)

    def make_delivery(file_name, num_rows=300, **overrides):
        delays = [rng.expovariate(1 / 12) - 5 for _ in range(num_rows)]
        return [
            make_flight(_source_file=file_name, dep_delay=d, arr_delay=d) | overrides
            for d in delays
        ]

    baseline_rows = [
        row
        for n in range(30)
        for row in make_delivery(f"{n}.csv", rng.randint(200, 400))
    ]
    # These anomalies are injected for the test.
    new_rows = [
        *make_delivery("normal.csv"),
        *make_delivery("cut short.csv", num_rows=8),
        *make_delivery("twice.csv"),
        *make_delivery("twice.csv", _ingested_at=jan_timestamp(2)),
        *make_delivery("no carrier.csv", op_carrier=None),
        *make_delivery("in seconds.csv", dep_delay=420.0),
    ]
    bronze_casts = {
        name: F.col(name).cast(BRONZE[name].dataType) for name in FLIGHT_COLUMNS
    }
    result_df = unusual_deliveries(
        silver(spark, new_rows).withColumns(bronze_casts), silver(spark, baseline_rows)
    )
    assert_rows(
        result_df.select("file_name", "is_unusual", "unusual_measures"),
        [
            ("normal.csv", False, ""),
            ("cut short.csv", True, "log_rows"),
            ("twice.csv", True, "loaded_again"),
            ("no carrier.csv", True, "op_carrier_nulls"),
            ("in seconds.csv", True, "departure_delay"),
        ],
    )
