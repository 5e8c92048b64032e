"""Queries that replay a snapshot through the streaming jobs.

Each query takes a Spark session and a snapshot directory, runs the production streaming job until
all of the snapshot's input has been processed, and returns the job's persisted output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from punctual.operators.aggregates import CARRIERS, ROUTES
from punctual.schemas import SILVER
from punctual.session import create_scratch_folder
from punctual.sources.folders import Folder
from punctual.sources.snapshot import RUN_TIME, Snapshot
from punctual.sources.topics import FolderTopic
from punctual.streaming import layers, monitors


def _create_stream_folder(spark: SparkSession) -> Folder:
    return Folder(spark, create_scratch_folder(spark, "stream"))


def _stream_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return Snapshot(spark, snapshot_dir).stream("ingest_requests")


def stream_silver_clean(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Clean the bronze stream and return the resulting silver table."""
    folder = _create_stream_folder(spark)
    bronze_df = Snapshot(spark, snapshot_dir).stream("bronze_flights")
    layers.start_silver(bronze_df, folder, run_time=RUN_TIME).awaitTermination()
    silver_df, _ = layers.read_streamed_silver(folder, bronze_df.schema)
    return silver_df.selectExpr(*SILVER.names)


def _run_monitor(monitor: monitors.Monitor, stream_df: DataFrame) -> DataFrame:
    monitor.start(stream_df).awaitTermination()
    return monitor.report()


def stream_request_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return message, event and file counts and the maximum delivery lag per event-time hour."""
    return _run_monitor(
        monitors.HourlyTraffic(_create_stream_folder(spark)),
        _stream_messages(spark, snapshot_dir),
    )


def stream_request_bursts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return resend bursts: consecutive events for the same file at most ten minutes apart."""
    return _run_monitor(
        monitors.ResendBursts(_create_stream_folder(spark)),
        _stream_messages(spark, snapshot_dir),
    )


def stream_overdue_loads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return requested files that were not loaded into bronze within forty minutes."""
    snapshot = Snapshot(spark, snapshot_dir)
    requests_and_loads_df = monitors.union_requests_and_loads(
        snapshot.stream("ingest_requests"), snapshot.stream("bronze_files_log")
    )
    return _run_monitor(
        monitors.OverdueLoads(_create_stream_folder(spark)), requests_and_loads_df
    )
