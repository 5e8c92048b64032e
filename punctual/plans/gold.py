"""Incrementally refresh the gold aggregates by recomputing only the keys whose rows changed.

A changed key is recomputed from all of its rows, old and new, so a refresh is idempotent and always
matches a full rebuild.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.flights import with_periods
from punctual.operators.aggregates import GOLD_MODELS, GoldModel, with_aggregated_at
from punctual.operators.joins import fits_broadcast, total_bytes
from punctual.operators.quality import KeyedRows, gate, not_null_tests
from punctual.schemas import require_silver_columns
from punctual.session import checkpoint_df, run_in_parallel
from punctual.sources.layers import FileSet
from punctual.sources.warehouse import FLIGHTS, Warehouse

logger = logging.getLogger(__name__)

# Default watermark for an empty table, earlier than every silver row.
NO_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)


def build(
    warehouse: Warehouse, model: GoldModel, silver: DataFrame, run_time: datetime
) -> None:
    """Build the table from all of `silver`, overwriting any existing data."""
    warehouse.gold_table(model).rebuild(
        with_aggregated_at(model.aggregate(silver), run_time)
    )
    logger.info("gold: built %s", model.name)


def rebuild(
    warehouse: Warehouse,
    run_time: datetime,
    models: Sequence[GoldModel] = GOLD_MODELS,
    as_of: datetime | None = None,
) -> None:
    """Fully rebuild the tables from silver, optionally using only rows transformed up to `as_of`."""
    silver = warehouse.silver.read(FLIGHTS)
    if as_of is not None:
        silver = silver.filter(F.col("_transformed_at") <= as_of)
    run_in_parallel(
        warehouse.spark, lambda model: build(warehouse, model, silver, run_time), models
    )


def get_watermark(warehouse: Warehouse, model: GoldModel) -> datetime:
    """Return the time of the last refresh that changed the table."""
    return get_latest_timestamp(warehouse.gold_table(model).read())


def get_latest_timestamp(df: DataFrame) -> datetime:
    (micros,) = df.agg(F.unix_micros(F.max("_aggregated_at"))).first()
    if micros is None:
        return NO_WATERMARK
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def refresh(
    warehouse: Warehouse,
    model: GoldModel,
    silver: DataFrame,
    run_time: datetime,
    also_keys: DataFrame | None = None,
) -> None:
    """Recompute the keys with rows transformed after the watermark, plus `also_keys`.

    Falls back to a full build if the table doesn't exist yet.
    """
    if not warehouse.gold_table(model).exists():
        build(warehouse, model, silver, run_time)
        return
    require_silver_columns(silver, ["_transformed_at"])
    keys = model.keys_of(
        silver.filter(F.col("_transformed_at") > get_watermark(warehouse, model))
    )
    if also_keys is not None:
        keys = keys.unionByName(also_keys)
    recompute(warehouse, model, silver, keys, run_time)


class Recomputation(NamedTuple):
    """The gold keys to replace, their years, and new aggregates for the keys that have source rows."""

    keys: DataFrame
    years: set[int]
    figures: DataFrame

    @classmethod
    def of(cls, model: GoldModel, silver: DataFrame, keys: DataFrame) -> Self | None:
        """Recompute `keys`, scanning only their periods. Return None if there are no keys."""
        keys = checkpoint_df(keys)
        measures = F.count("*").alias("keys"), total_bytes(keys)
        periods = keys.groupBy(*model.period).agg(*measures).collect()
        key_count = sum(period["keys"] for period in periods)
        logger.info("gold: recomputing %d keys of %s", key_count, model.name)
        if not key_count:
            return None
        flights = with_periods(silver).filter(
            _build_period_filter(row[: len(model.period)] for row in periods)
        )
        if fits_broadcast(sum(period.bytes for period in periods)):
            keys = F.broadcast(keys)
            aggregates = model.aggregate(flights.join(keys, model.keys, "left_semi"))
        else:
            # Aggregate first so the join shuffles only one row per key, regardless of skew.
            aggregates = model.aggregate(flights).join(keys, model.keys, "left_semi")
        return cls(keys, {period.flight_year for period in periods}, aggregates)


def recompute(
    warehouse: Warehouse,
    model: GoldModel,
    silver: DataFrame,
    keys: DataFrame,
    run_time: datetime,
) -> None:
    """Overwrite `keys` with new aggregates from `silver`. Keys with no source rows are deleted."""
    if update := Recomputation.of(model, silver, keys):
        aggregates = with_aggregated_at(update.figures, run_time)
        warehouse.gold_table(model).replace_keys(update.keys, aggregates, update.years)


def _build_period_filter(periods: Iterable[tuple[int, ...]]) -> str:
    """Build a predicate on (year,) or (year, month) periods that prunes partitions and row groups."""
    predicates = []
    for year, year_periods in groupby(sorted(periods), key=lambda period: period[0]):
        months = [month for period in year_periods for month in period[1:]] or [1, 12]
        start_date = f"make_date({year}, {months[0]}, 1)"
        end_date = f"last_day(make_date({year}, {months[-1]}, 1))"
        predicates.append(
            f"(flight_year = {year} AND fl_date BETWEEN {start_date} AND {end_date})"
        )
    return " OR ".join(predicates)


def refresh_by_watermark(
    warehouse: Warehouse, run_time: datetime, models: Sequence[GoldModel] = GOLD_MODELS
) -> None:
    """Refresh each table from the silver rows transformed after that table's watermark.

    This misses a silver load that started before the previous refresh and committed after it. Use
    `refresh_by_file_log` if silver and gold may run concurrently.
    """
    silver = warehouse.silver.read(FLIGHTS)
    run_in_parallel(
        warehouse.spark,
        lambda model: refresh(warehouse, model, silver, run_time),
        models,
    )


def refresh_by_file_log(
    warehouse: Warehouse, run_time: datetime, models: Sequence[GoldModel] = GOLD_MODELS
) -> None:
    """Refresh the tables from files logged in silver but not in gold, then log them in gold.

    This doesn't rely on timestamps, so slow loads are never missed and uncommitted loads are
    never counted.
    """
    new_files = FileSet.of(warehouse.silver.missing_from(warehouse.gold))
    committed_files = warehouse.gold.log().select("file_name").union(new_files.names)
    silver = warehouse.silver.read(FLIGHTS, base_files=committed_files)
    new_rows = warehouse.silver.rows_of(FLIGHTS, new_files)

    def refresh_table(model: GoldModel) -> None:
        if not warehouse.gold_table(model).exists():
            build(warehouse, model, silver, run_time)
        elif new_files.count:
            recompute(warehouse, model, silver, model.keys_of(new_rows), run_time)

    run_in_parallel(warehouse.spark, refresh_table, models)
    if new_files.count:
        warehouse.gold.add_to_log(new_files.names, run_time)


def check_keys(warehouse: Warehouse) -> None:
    """Raise QualityError if a key column of a stored gold table contains a null."""
    tables = [
        KeyedRows(model.name, warehouse.gold_table(model).read(), model.keys)
        for model in GOLD_MODELS
    ]
    gate(not_null_tests(tables))
