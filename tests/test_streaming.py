"""Tests for streaming queries across micro-batches, covering restarts, late data and failures."""

import json
from datetime import date

import pytest
from punctual.plans import gold
from punctual.schemas import BRONZE, FILE_LOG, MESSAGES
from punctual.session import default_settings
from punctual.sources.live import KAFKA_CLIENT_PREFIX, KAFKA_SERVERS_SETTING, get_topic
from punctual.streaming import layers, monitors
from tests.compare import assert_rows, values
from tests.samples import StreamFixture, jan_timestamp, make_message, silver


@pytest.fixture
def feed(spark, tmp_path):
    return lambda schema: StreamFixture(spark, tmp_path / schema.names[0], schema)


def make_file_listing_row(file_id, name, day):
    return {
        "file_id": file_id,
        "file_name": name,
        "source_path": f"/{file_id}/{name}",
        "file_size": 0,
        "modified_at": jan_timestamp(1),
        "listed_at": jan_timestamp(day),
    }


def test_silver_stream_processes_rows_exactly_once_across_restarts(feed, folder):
    bronze = feed(BRONZE)
    for delay in ("1", "2"):
        bronze.add(
            {"dep_delay": delay}, {"dep_delay": delay}, {"dep_delay": f"{delay},5"}
        )
        (query := layers.start_silver(bronze.stream, folder)).awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    accepted_df, rejected_df = layers.read_streamed_silver(folder, BRONZE)
    assert values(accepted_df, "dep_delay") == [1, 1, 2, 2]
    assert values(rejected_df, "dep_delay") == ["1,5", "2,5"]


def test_settings_are_passed_to_kafka_client(warehouse):
    settings = {
        KAFKA_SERVERS_SETTING: "broker:9092",
        f"{KAFKA_CLIENT_PREFIX}group.id": "loaders",
    }
    with default_settings(warehouse.spark, settings):
        assert get_topic(warehouse).options == {"kafka.group.id": "loaders"}


def test_late_message_is_counted_in_its_event_time_window(feed, folder):
    window_start = int(jan_timestamp().timestamp())
    messages = feed(MESSAGES)
    monitor = monitors.HourlyTraffic(folder)
    messages.add(
        make_message(1, "a.csv", 1, created_at=window_start),
        make_message(2, "b.csv", 60),
    )
    messages.add(make_message(3, "a.csv", 10**5, created_at=window_start + 3599))
    monitor.start(messages.stream).awaitTermination()
    report_df = monitor.report().selectExpr("hour(hour_start)", "* EXCEPT (hour_start)")
    assert_rows(report_df, [(0, 2, 1, 1, 6 * 10**6 - 3599), (1, 1, 1, 1, 0)])


def test_millisecond_timestamp_is_interpreted_as_epoch_seconds(feed, folder):
    messages = feed(MESSAGES)
    monitor = monitors.HourlyTraffic(folder)
    messages.add(make_message(1, "a.csv", created_at=1_700_000_000_000))
    monitor.start(messages.stream).awaitTermination()
    report_df = monitor.report().selectExpr(
        "unix_seconds(hour_start)", "max_lag_seconds"
    )
    assert_rows(report_df, [(1_699_999_999_200, 1_704_067_200 - 1_700_000_000_000)])


def test_late_message_can_merge_two_resend_bursts(feed, folder):
    messages = feed(MESSAGES)
    monitor = monitors.ResendBursts(folder)
    for minutes, expected_sizes in [([0, 0, 20, 30, 40.01], [2, 2]), ([10], [5])]:
        messages.add(*[make_message(0, "a.csv", minute) for minute in minutes])
        monitor.start(messages.stream).awaitTermination()
        assert values(monitor.report(), "messages") == expected_sizes


def test_overdue_load_status_updates_when_log_entry_arrives(feed, folder):
    messages = feed(MESSAGES)
    file_log = feed(FILE_LOG)
    monitor = monitors.OverdueLoads(folder)
    events_df = monitors.union_requests_and_loads(messages.stream, file_log.stream)
    messages.add(*[make_message(0, f"/in/{name}") for name in "abcd"])
    monitor.start(events_df).awaitTermination()
    assert values(monitor.report(), "status") == ["not_loaded"] * 4
    load_times = {"a": jan_timestamp(1, 40), "b": jan_timestamp(1, 40.01), "c": None}
    file_log.add(
        *[
            {"file_name": name, "processed_at": timestamp}
            for name, timestamp in load_times.items()
        ]
    )
    monitor.start(events_df).awaitTermination()
    overdue_df = monitor.report().select("file_name", "status")
    assert_rows(overdue_df, [("b", "late"), ("d", "not_loaded")])
