"""Demo profile: run silver and gold on a small sample, isolated from the production tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from punctual.operators.cleaning import get_valid_rows
from punctual.plans.per_file import per_file_figures
from punctual.session import run_in_parallel
from punctual.sources.layers import FileSet
from punctual.sources.tables import ReplacedTable
from punctual.sources.warehouse import FLIGHTS, Warehouse

DEMO_ROWS = 500


def demo_table(warehouse: Warehouse, name: str) -> ReplacedTable:
    """Return the demo table for the flight sample or for a per-file gold aggregate."""
    return ReplacedTable(warehouse.folder / "demo" / name)


def run_demo(
    warehouse: Warehouse, run_time: datetime, sample_size: int = DEMO_ROWS
) -> DataFrame:
    """Clean and aggregate a sample of the first file pending for silver, and return the sample.

    The file logs are not updated, so the file stays pending. Each run overwrites the previous one.
    """
    first_file = FileSet.of(
        warehouse.bronze.missing_from(warehouse.silver, max_files=1)
    )
    accepted = get_valid_rows(warehouse.bronze.rows_of(FLIGHTS, first_file), run_time)
    sample = demo_table(warehouse, FLIGHTS).replace(accepted.limit(sample_size))
    aggregates = per_file_figures(sample, run_time)
    run_in_parallel(
        warehouse.spark,
        lambda name: demo_table(warehouse, name).replace(aggregates[name]),
        aggregates,
    )
    return sample
