"""Streaming monitors for the topic: hourly traffic, resend bursts and overdue loads.

Late messages must never be dropped, so a watermark cannot be used to evict rows from Spark's state
store. Each monitor keeps its state in a partitioned summary table instead. Every micro-batch is
pre-aggregated and then merged into the affected partitions.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from punctual.functions.dates import floor_to_period
from punctual.functions.events import file_requests, valid_events
from punctual.operators.joins import union_all
from punctual.schemas import BIGINT, BOOLEAN, INT, STRING, TIMESTAMP, schema_of
from punctual.session import cached
from punctual.sources.folders import Folder
from punctual.sources.tables import KeyedTable
from punctual.streaming.runner import for_each_batch

BURST_GAP = timedelta(minutes=10)
LOAD_LIMIT = timedelta(minutes=40)

_NAME_BUCKETS = 16
_HOUR_SECONDS = 3600
_MONTH_SECONDS = 30 * 24 * _HOUR_SECONDS


class Monitor(ABC):
    """Base class for monitors that persist a stream summary, with one row per key in `keys`."""

    schema: StructType
    keys: tuple[str, ...]

    def __init__(self, folder: Folder):
        self.folder = folder
        table_schema = StructType(list(self.schema)).add("bucket", INT)
        self._table = KeyedTable(folder / "summary", table_schema, self.keys, "bucket")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(stream_df, self.add, self.folder, trigger_interval)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch into the summary table."""

        def add_bucket(df: DataFrame) -> DataFrame:
            return df.withColumn("bucket", self._bucket().cast("int"))

        with cached(add_bucket(self._summarise(batch_df))) as updates_df:
            self._table.merge(
                updates_df, lambda df: add_bucket(self._combine(df)), batch_id
            )

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the report for all data processed so far."""

    @abstractmethod
    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into summary rows."""

    @abstractmethod
    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into a single summary."""

    def _bucket(self) -> Column:
        """Return the partition key. Rows that may be combined must share a partition."""
        return F.pmod(F.xxhash64("file_name"), F.lit(_NAME_BUCKETS))


class HourlyTraffic(Monitor):
    """Track messages, distinct events and files, and maximum delivery lag per event-time hour."""

    schema = schema_of(
        hour=BIGINT,
        event_id=STRING,
        file_name=STRING,
        messages=BIGINT,
        max_lag_seconds=BIGINT,
    )
    keys = ("hour", "event_id", "file_name")

    def report(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy(F.timestamp_seconds("hour").alias("hour_start"))
            .agg(
                F.sum("messages").alias("messages"),
                F.count_distinct("event_id").alias("events"),
                F.count_distinct("file_name").alias("files"),
                F.max("max_lag_seconds").alias("max_lag_seconds"),
            )
        )

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        arrival_time = F.unix_seconds("msg_time")
        event_time = F.coalesce("created_at", arrival_time)
        events_df = valid_events(batch_df).withColumns(
            {
                "hour": floor_to_period(event_time, _HOUR_SECONDS),
                "messages": F.lit(1),
                "max_lag_seconds": arrival_time - event_time,
            }
        )
        return self._combine(events_df)

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*self.keys).agg(
            F.sum("messages").alias("messages"),
            F.max("max_lag_seconds").alias("max_lag_seconds"),
        )

    def _bucket(self) -> Column:
        return F.floor(F.col("hour") / _MONTH_SECONDS)


class ResendBursts(Monitor):
    """Detect sessions of two or more messages per file, each within `gap` of the previous one."""

    schema = schema_of(
        file_name=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, messages=BIGINT
    )
    keys = ("file_name", "first_at")

    def __init__(self, folder: Folder, gap: timedelta = BURST_GAP):
        super().__init__(folder)
        self._gap_micros = gap // timedelta(microseconds=1)

    def report(self) -> DataFrame:
        return self._table.read().filter("messages >= 2").drop("bucket")

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate by gap-sized tumbling window, whose messages always share a session."""
        events_df = valid_events(batch_df).selectExpr(
            "file_name", "msg_time AS first_at", "msg_time AS last_at", "1 AS messages"
        )
        return self._spans(
            events_df, floor_to_period(F.unix_micros("first_at"), self._gap_micros)
        )

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        file_window = Window.partitionBy("file_name").orderBy("first_at")
        previous_end = F.max("last_at").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("first_at") - F.unix_micros(previous_end)
        flagged_df = summaries_df.withColumn(
            "after_pause", idle_micros > self._gap_micros
        )
        return self._spans(flagged_df, F.count_if("after_pause").over(file_window))

    @staticmethod
    def _spans(df: DataFrame, span_id: Column) -> DataFrame:
        return (
            df.withColumn("span", span_id)
            .groupBy("file_name", "span")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("messages").alias("messages"),
            )
            .drop("span")
        )


def union_requests_and_loads(
    messages_df: DataFrame, bronze_log_df: DataFrame
) -> DataFrame:
    """Union both streams into the input for OverdueLoads, avoiding a stream-stream join."""
    return union_all(
        [file_requests(messages_df), bronze_log_df.withColumn("logged", F.lit(True))]
    )


class OverdueLoads(Monitor):
    """Detect requested files missing from bronze or loaded over `limit` after their first event."""

    schema = schema_of(
        file_name=STRING, requested_at=TIMESTAMP, processed_at=TIMESTAMP, logged=BOOLEAN
    )
    keys = ("file_name",)

    def __init__(self, folder: Folder, limit: timedelta = LOAD_LIMIT):
        super().__init__(folder)
        self._limit_micros = limit // timedelta(microseconds=1)

    def report(self) -> DataFrame:
        latency = F.unix_micros("processed_at") - F.unix_micros("requested_at")
        status = F.when(F.isnull("logged"), "not_loaded").when(
            latency > self._limit_micros, "late"
        )
        return (
            self._table.read()
            .select("file_name", "requested_at", "processed_at", status.alias("status"))
            .filter("requested_at IS NOT NULL AND status IS NOT NULL")
        )

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        return self._combine(batch_df)

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("file_name").agg(
            F.min("requested_at").alias("requested_at"),
            F.min("processed_at").alias("processed_at"),
            F.bool_or("logged").alias("logged"),
        )
