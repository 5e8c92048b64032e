"""Reload source files modified after ingestion, which the name-based file logs would skip."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.aggregates import GOLD_MODELS, GoldModel
from punctual.operators.joins import union_all
from punctual.operators.ranking import first_per_group
from punctual.plans import bronze, gold, per_file
from punctual.plans.silver import store_cleaned
from punctual.schemas import SILVER
from punctual.session import checkpoint_df, create_empty_df, run_in_parallel
from punctual.sources.landing import Landing
from punctual.sources.warehouse import FLIGHTS, Warehouse


def find_changed_files(listing: DataFrame, silver_log: DataFrame) -> DataFrame:
    """Return the latest file for each name, if modified after silver processed that name."""
    latest_files = first_per_group(
        listing, ["file_name"], [F.desc("modified_at"), "file_id"]
    )
    changed_files = latest_files.join(silver_log, "file_name").filter(
        "processed_at < modified_at"
    )
    return changed_files.drop("processed_at")


def reload_modified_files(
    warehouse: Warehouse,
    landing: Landing,
    run_time: datetime,
    models: Sequence[GoldModel] = GOLD_MODELS,
) -> dict[str, DataFrame]:
    """Replace the rows of changed files in bronze and silver, and propagate the changes to gold.

    Gold keys with no remaining source rows are deleted. The silver log is updated last, so a retry
    after a failure picks up the same files. Returns the affected keys by gold table name.
    """
    changed_files = checkpoint_df(
        find_changed_files(landing.files(), warehouse.silver.log())
    )
    before_dfs = [warehouse.gold_table(model).read() for model in models]
    if bronze.load_files(warehouse, landing, changed_files, run_time, reload=True):
        affected_keys = _replace_downstream(
            warehouse, changed_files.select("file_name"), run_time, models
        )
    else:
        affected_keys = [
            model.keys_of(create_empty_df(warehouse.spark, SILVER)) for model in models
        ]
    return {
        model.name: _classify_key_changes(
            model, keys, before_df, warehouse.gold_table(model).read()
        )
        for model, keys, before_df in zip(
            models, affected_keys, before_dfs, strict=True
        )
    }


def _replace_downstream(
    warehouse: Warehouse,
    file_names: DataFrame,
    run_time: datetime,
    models: Sequence[GoldModel],
) -> list[DataFrame]:
    """Replace the files' rows in silver, refresh gold, and return each model's affected keys."""
    silver_df = warehouse.silver.read(FLIGHTS)
    silver_files = warehouse.silver.locate(file_names)
    removed_df = warehouse.silver.rows_of(FLIGHTS, silver_files)
    bronze_df = warehouse.bronze.rows_of(FLIGHTS, warehouse.bronze.locate(file_names))
    with warehouse.silver.load(file_names, run_time, reload=True) as store:
        added_df = store_cleaned(store, bronze_df, run_time)
        per_file.restate_files(warehouse, file_names, added_df, run_time)
        updated_silver_df = union_all([silver_files.others(silver_df), added_df])

        def refresh_table(model: GoldModel) -> DataFrame:
            affected_keys = checkpoint_df(
                model.keys_of(union_all([removed_df, added_df]))
            )
            gold.refresh(
                warehouse, model, updated_silver_df, run_time, also_keys=affected_keys
            )
            return affected_keys

        return run_in_parallel(warehouse.spark, refresh_table, models)


def _classify_key_changes(
    model: GoldModel,
    affected_keys: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
) -> DataFrame:
    count_column = model.count_column
    other_measures = [
        name
        for name in after_df.columns
        if name not in (*model.keys, count_column, "_aggregated_at")
    ]
    previous_counts = before_df.selectExpr(
        *model.keys, f"{count_column} AS flights_before"
    )
    change_type = (
        F.when(F.col("flights_before") == 0, "inserted")
        .when(F.col(count_column) == 0, "deleted")
        .otherwise("replaced")
    )
    return (
        affected_keys.join(previous_counts, model.keys, "left")
        .join(after_df, model.keys, "left")
        .fillna(0, ["flights_before", count_column])
        .select(
            *model.keys,
            change_type.alias("change_type"),
            "flights_before",
            count_column,
            *other_measures,
        )
    )
