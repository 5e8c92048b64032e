"""The file event topic, backed by either Kafka or a folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from punctual.schemas import MESSAGES
from punctual.session import create_empty_df, file_stream_reader
from punctual.sources.folders import Folder, literal_path
from punctual.sources.tables import (
    BATCH_COLUMN,
    append_idempotent,
    list_committed_batches,
)

DEFAULT_TOPIC = "flights.ingest.request"
BATCH_MESSAGES_SETTING = "spark.punctual.stream.maxMessagesPerBatch"


class Topic(Protocol):
    def messages(self) -> DataFrame:
        """Stream (msg_offset, msg_time, payload) rows, starting from the earliest offset."""

    def history(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""

    def publish(self, events_df: DataFrame, batch_id: int) -> None:
        """Publish the `payload` of each row in a micro-batch with at-least-once delivery."""


def decode_kafka_records(records_df: DataFrame) -> DataFrame:
    """Decode Kafka records into messages, replacing invalid UTF-8 bytes instead of failing."""
    return records_df.selectExpr(
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "make_valid_utf8(CAST(value AS STRING)) AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A single-partition topic, so offsets order all messages. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def messages(self) -> DataFrame:
        max_messages = self.spark.conf.get(BATCH_MESSAGES_SETTING, "1000000")
        return self._read(
            self.spark.readStream.options(maxOffsetsPerTrigger=max_messages)
        )

    def history(self) -> DataFrame:
        return self._read(self.spark.read)

    def publish(self, events_df: DataFrame, batch_id: int) -> None:
        writer = events_df.selectExpr("payload AS value").write.options(topic=self.name)
        writer.options(**self._connection()).save(format="kafka")

    def _read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader.options(
            subscribe=self.name, startingOffsets="earliest", **self._connection()
        )
        return decode_kafka_records(reader.load(format="kafka"))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


class FolderTopic:
    """A single-producer topic stored as JSON Lines. Messages in a micro-batch share one offset."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def messages(self) -> DataFrame:
        return self._read(file_stream_reader(self.folder.spark))

    def history(self) -> DataFrame:
        if not list_committed_batches(self.folder):
            return create_empty_df(self.folder.spark, MESSAGES)
        return self._read(self.folder.spark.read)

    def publish(self, events_df: DataFrame, batch_id: int) -> None:
        append_idempotent(events_df.select("payload"), self.folder, batch_id, "text")

    def _read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        pattern = f"{literal_path(self.folder.path)}/{BATCH_COLUMN}=*"
        batch_expr = f"substring_index(_metadata.file_path, '/{BATCH_COLUMN}=', -1)"
        return reader.text(pattern).selectExpr(
            f"bigint(substring_index({batch_expr}, '_', 1)) AS msg_offset",
            "_metadata.file_modification_time AS msg_time",
            "value AS payload",
        )
