"""Read-only snapshots of a warehouse, its landing zone and its topic, exported as Parquet tables.

The snapshot folder contains a `<name>.parquet` file or folder for each name in TABLES. Jobs
replayed against it write to a scratch folder and use fixed timestamps, so that runs are
reproducible and comparable.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from punctual.schemas import BRONZE, FILE_LOG, LINES, LISTING, MESSAGES, SILVER
from punctual.session import file_stream_reader, create_scratch_folder
from punctual.sources.archive import LandingArchive
from punctual.sources.folders import literal_path
from punctual.sources.warehouse import Warehouse

# Fixed timestamps for a replayed job and for the gold build that preceded it.
RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)
PREVIOUS_RUN_TIME = datetime(2024, 1, 15, tzinfo=UTC)

TABLES = {
    "landing_files": LISTING,
    "landing_lines": LINES,
    "bronze_flights": BRONZE,
    "silver_flights": SILVER,
    "bronze_files_log": FILE_LOG,
    "silver_files_log": FILE_LOG,
    "gold_files_log": FILE_LOG,
    "ingest_requests": MESSAGES,
}


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a Spark job for schema inference."""
        return self.spark.read.schema(TABLES[name]).parquet(self._path_of(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. The file source only accepts a single file through a glob."""
        reader = file_stream_reader(self.spark).schema(self._as_stored(name).schema)
        return reader.parquet(self._path_of(f"{{{name}}}"))

    def landing(self) -> LandingArchive:
        return LandingArchive(*self.tables("landing_files", "landing_lines"))

    def warehouse(self, *names: str) -> Warehouse:
        """Return a warehouse in a scratch folder with only the named tables as its base."""
        base = {name: self._as_stored(name) for name in names}
        return Warehouse(
            self.spark, create_scratch_folder(self.spark, "warehouse"), base
        )

    def _as_stored(self, name: str) -> DataFrame:
        """Read a table, inferring flight table schemas to keep columns added by source files."""
        if name.endswith("_flights"):
            return self.spark.read.parquet(self._path_of(name))
        return self.table(name)

    def _path_of(self, name: str) -> str:
        return f"{literal_path(self.path)}/{name}.parquet"
