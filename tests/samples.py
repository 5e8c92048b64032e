"""Helpers for building small test inputs. All flights, files and events are synthetic."""

import json
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from punctual.schemas import CAUSE_DELAYS, SILVER
from punctual.sources.landing import LandingFolder

NAN = float("nan")
INF = float("inf")
HEADER = "FL_DATE,OP_CARRIER,ORIGIN,DEST,DEP_DELAY"


def jan_timestamp(day: int = 1, minutes: float = 0) -> datetime:
    """Return midnight UTC on the given day of January 2024, offset by `minutes`."""
    return datetime(2024, 1, day, tzinfo=UTC) + timedelta(minutes=minutes)


def make_flight(**overrides: object) -> dict:
    """Build a silver row for an on-time flight, with optional column overrides."""
    defaults = {
        "fl_date": date(2018, 6, 1),
        "op_carrier": "AA",
        "op_carrier_fl_num": "1",
        "origin": "QAA",
        "dest": "QBB",
        "dep_delay": 0.0,
        "arr_delay": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "_source_file": "a.csv",
        "_ingested_at": jan_timestamp(),
        "_transformed_at": jan_timestamp(),
    }
    return defaults | dict.fromkeys(CAUSE_DELAYS, 0.0) | overrides


def make_message(
    offset: int, file_name: str, minutes: float = 0, **fields: object
) -> dict:
    """Build a valid message for the ingest request topic."""
    event = {"event_id": f"{file_name}:1:1", "file_name": file_name} | fields
    return {
        "msg_offset": offset,
        "msg_time": jan_timestamp(1, minutes),
        "payload": json.dumps(event),
    }


def _table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from row mappings, filling missing columns with null."""
    return spark.createDataFrame(_table(schema, rows), schema)


def silver(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, SILVER, rows)


def write_table(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    pq.write_table(_table(schema, rows), path)


def filter_finite(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Return the rows with no null, NaN or infinite values in the given columns."""

    def is_valid(value: object) -> bool:
        return math.isfinite(value) if isinstance(value, float) else value is not None

    return [row for row in rows if all(is_valid(row[column]) for column in columns)]


def grouped(
    rows: Iterable[dict], key: Sequence[str] | Callable
) -> dict[object, list[dict]]:
    """Group rows by a sequence of columns or by a key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            key(row) if callable(key) else tuple(row[column] for column in key)
        ].append(row)
    return groups


def list_files_recursive(path: str | Path) -> set[Path]:
    return {file for file in Path(path).rglob("*") if file.is_file()}


class LandingFixture(LandingFolder):
    """A landing folder that tests can write input files to."""

    def __init__(self, spark: SparkSession, path: Path):
        path.mkdir(parents=True)
        super().__init__(spark, str(path))
        self.path = path

    def deliver(self, name: str, *lines: str, header: str | None = HEADER) -> Path:
        content = lines if header is None else (header, *lines)
        (self.path / name).write_text(
            "".join(f"{line}\n" for line in content), encoding="utf-8"
        )
        return self.path / name


class StreamFixture:
    """A file stream source for tests. Each call to `add` produces a separate micro-batch."""

    def __init__(self, spark: SparkSession, path: Path, schema: StructType):
        path.mkdir()
        self._path = path
        self._schema = schema
        self._batches = 0
        self.stream = spark.readStream.schema(schema).load(
            str(path), maxFilesPerTrigger=1
        )

    def add(self, *rows: Mapping) -> None:
        self._batches += 1
        path = self._path / f"{self._batches}.parquet"
        write_table(path, self._schema, rows)
        # The file source processes files in order of modification time.
        set_mtime(path, jan_timestamp(1, self._batches))


def set_mtime(path: Path, modified_at: datetime) -> None:
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))


class InjectedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def inject_failure(target: object, function_name: str) -> AbstractContextManager:
    """Return a context manager that patches the given function to raise `InjectedFailure`."""
    return mock.patch.object(
        target, function_name, side_effect=InjectedFailure("stopped on purpose")
    )
