"""Deduplicate processed files that retries or trial runs loaded repeatedly into bronze or silver."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.aggregates import GOLD_MODELS, GoldModel
from punctual.operators.files import aggregate_by_file
from punctual.operators.joins import join_lookup, union_all
from punctual.plans import gold
from punctual.plans.per_file import restate_files
from punctual.session import checkpoint_df, run_in_parallel
from punctual.sources.layers import FileSet, Layer
from punctual.sources.warehouse import FLIGHTS, REJECTS, Warehouse


class _DuplicateLoads:
    """A layer's logged files with multiple load timestamps, split into latest and earlier rows."""

    def __init__(self, layer: Layer, *timestamp_columns: str):
        load_key = F.struct(*timestamp_columns)
        loads = aggregate_by_file(
            layer.read(FLIGHTS), _first_load=F.min(load_key), _last_load=F.max(load_key)
        )
        duplicates = layer.entries().join(
            loads.filter("_first_load != _last_load"), "file_name"
        )
        self.entries = checkpoint_df(duplicates)
        self.files = FileSet.of(self.entries)
        last_loads = self.entries.selectExpr("file_name AS _source_file", "_last_load")
        flights = join_lookup(
            layer.rows_of(FLIGHTS, self.files), last_loads, ["_source_file"]
        )
        self.latest = flights.filter(load_key == F.col("_last_load")).drop("_last_load")
        self.earlier = flights.filter(load_key != F.col("_last_load")).drop(
            "_last_load"
        )


def deduplicate_loads(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Keep each logged file's latest load, refresh gold and return the rows removed from silver.

    Duplicates within a load, unlogged files and log timestamps are left unchanged. Silver is
    committed last, so a retry after an interrupted run detects the same files.
    """
    bronze_duplicates = _DuplicateLoads(warehouse.bronze, "_ingested_at")
    if bronze_duplicates.files.count:
        with warehouse.bronze.load(
            bronze_duplicates.entries, run_time, reload=True
        ) as store:
            store({FLIGHTS: bronze_duplicates.latest})

    silver = warehouse.silver
    silver_duplicates = _DuplicateLoads(silver, "_transformed_at", "_ingested_at")
    if silver_duplicates.files.count:
        unaffected = silver_duplicates.files.others(silver.read(FLIGHTS))
        rejects = silver.rows_of(REJECTS, silver_duplicates.files)
        with silver.load(silver_duplicates.entries, run_time, reload=True) as store:
            deduplicated = store({FLIGHTS: silver_duplicates.latest, REJECTS: rejects})[
                FLIGHTS
            ]
            restate_files(
                warehouse, silver_duplicates.files.names, deduplicated, run_time
            )

            def refresh_table(model: GoldModel) -> None:
                keys = model.keys_of(silver_duplicates.earlier)
                gold.refresh(
                    warehouse,
                    model,
                    union_all([unaffected, deduplicated]),
                    run_time,
                    keys,
                )

            run_in_parallel(warehouse.spark, refresh_table, GOLD_MODELS)
    return silver_duplicates.earlier
