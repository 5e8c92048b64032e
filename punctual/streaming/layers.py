"""Streaming jobs that build silver and gold from row streams, without using the file logs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from punctual.operators.aggregates import GOLD_MODELS, GoldModel, with_aggregated_at
from punctual.operators.cleaning import (
    VERDICT_EXPRS,
    accepted_part,
    validate_rows,
    extract_rejected_rows,
)
from punctual.session import cached, create_empty_df
from punctual.sources.folders import Folder, literal_path
from punctual.sources.warehouse import Warehouse
from punctual.streaming.runner import for_each_batch, start

_CLEANED_TABLE = "cleaned"


def start_silver(
    bronze_df: DataFrame,
    folder: Folder,
    trigger_interval: str | None = None,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Validate rows and append them to the accepted or rejected Parquet partition in `folder`.

    Spark's file sink commits each micro-batch exactly once, atomically across both partitions.
    """
    writer = (
        validate_rows(bronze_df, run_time)
        .writeStream.format("parquet")
        .partitionBy(*VERDICT_EXPRS)
    )
    return start(
        writer.option("path", (folder / _CLEANED_TABLE).path),
        folder / "progress",
        trigger_interval,
    )


def read_streamed_silver(
    folder: Folder, bronze_schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read the silver and quarantined rows written by `start_silver`, given its input schema."""
    schema = validate_rows(create_empty_df(folder.spark, bronze_schema), None).schema
    validated_df = folder.spark.read.schema(schema).parquet(
        literal_path((folder / _CLEANED_TABLE).path)
    )
    return accepted_part(validated_df), extract_rejected_rows(validated_df)


def start_gold(
    silver_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    models: Sequence[GoldModel] = GOLD_MODELS,
) -> list[StreamingQuery]:
    """Incrementally update the gold tables so that they match a full rebuild from the stream.

    Running totals are kept in Spark's state store, one small row per gold key. There is no
    watermark, so late corrections to any period are applied without rereading history.
    """
    return [
        _start_gold_table(silver_df, warehouse, model, trigger_interval)
        for model in models
    ]


def _start_gold_table(
    silver_df: DataFrame,
    warehouse: Warehouse,
    model: GoldModel,
    trigger_interval: str | None,
) -> StreamingQuery:
    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        # The rows are totals rather than increments, so the write is idempotent.
        with cached(batch_df) as totals_df:
            updates_df = with_aggregated_at(totals_df, datetime.now(UTC))
            warehouse.gold_table(model).replace_keys(
                totals_df.select(*model.keys), updates_df
            )

    checkpoint_folder = warehouse.gold.folder / "progress" / model.name
    return for_each_batch(
        model.aggregate(silver_df),
        upsert,
        checkpoint_folder,
        trigger_interval,
        "update",
    )
