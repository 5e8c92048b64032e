"""Restore missing entries in the file logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.aggregates import GOLD_MODELS
from punctual.operators.joins import union_all
from punctual.plans import gold
from punctual.plans.silver import store_cleaned, store_marked
from punctual.session import checkpoint_df
from punctual.sources.layers import Layer
from punctual.sources.warehouse import FLIGHTS, Warehouse


def repair_logs(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Backfill each layer's log with files already processed downstream, so they aren't reloaded.

    Rows are only visible through their log entry, so restoring an entry also restores its rows:
    from the load that still contains them or, for silver, from bronze as a fallback. Affected gold
    keys are recomputed. A file with no rows in either location is logged as an empty file.

    Returns the three logs as (layer, file_name, processed_at, added).
    """
    warehouse.create()
    layers = {
        "bronze": warehouse.bronze,
        "silver": warehouse.silver,
        "gold": warehouse.gold,
    }
    old_logs = {name: layer.log() for name, layer in layers.items()}
    gold_log = old_logs["gold"].union(warehouse.per_file_gold.log())
    _restore_bronze_log(warehouse.bronze, old_logs["silver"].union(gold_log), run_time)
    _restore_silver_log(warehouse, gold_log, run_time)
    return union_all(
        _flag_added_entries(name, layer.log(), old_logs[name])
        for name, layer in layers.items()
    )


def _find_unlogged_files(layer: Layer, downstream_log: DataFrame) -> DataFrame:
    return (
        downstream_log.select("file_name")
        .join(layer.log(), "file_name", "left_anti")
        .distinct()
    )


def _get_source_files(df: DataFrame) -> DataFrame:
    return checkpoint_df(df.selectExpr("_source_file AS file_name").distinct())


def _backfill_log(layer: Layer, downstream_log: DataFrame, run_time: datetime) -> None:
    if not (unlogged_files := _find_unlogged_files(layer, downstream_log)).isEmpty():
        layer.add_to_log(unlogged_files, run_time)


def _restore_bronze_log(
    bronze: Layer, downstream_log: DataFrame, run_time: datetime
) -> None:
    if (unlogged_files := _find_unlogged_files(bronze, downstream_log)).isEmpty():
        return
    if (orphaned_rows := bronze.stranded(FLIGHTS, unlogged_files)) is not None:
        with bronze.load(
            _get_source_files(orphaned_rows), run_time, reload=True
        ) as store:
            store({FLIGHTS: orphaned_rows})
    _backfill_log(bronze, downstream_log, run_time)


def _restore_silver_log(
    warehouse: Warehouse, downstream_log: DataFrame, run_time: datetime
) -> None:
    silver = warehouse.silver
    if (unlogged_files := _find_unlogged_files(silver, downstream_log)).isEmpty():
        return
    if (orphaned_rows := silver.stranded(FLIGHTS, unlogged_files)) is not None:
        with silver.load(
            _get_source_files(orphaned_rows), run_time, reload=True
        ) as store:
            store_marked(store, orphaned_rows)
    raw = warehouse.bronze.rows_of(
        FLIGHTS, warehouse.bronze.locate(_find_unlogged_files(silver, downstream_log))
    )
    if not raw.isEmpty():
        with silver.load(_get_source_files(raw), run_time, reload=True) as store:
            store_cleaned(store, raw, run_time)
    _backfill_log(silver, downstream_log, run_time)

    # Any refresh that ran while the entries were missing excluded these rows from its aggregates.
    restored = silver.rows_of(FLIGHTS, silver.locate(unlogged_files))
    for model in GOLD_MODELS:
        if warehouse.gold_table(model).exists():
            gold.refresh(
                warehouse,
                model,
                silver.read(FLIGHTS),
                run_time,
                model.keys_of(restored),
            )


def _flag_added_entries(
    layer_name: str, log: DataFrame, old_log: DataFrame
) -> DataFrame:
    existing_files = old_log.selectExpr("file_name", "true AS known")
    return log.join(existing_files, "file_name", "left").select(
        F.lit(layer_name).alias("layer"),
        "file_name",
        "processed_at",
        F.isnull("known").alias("added"),
    )
