"""List and read source CSV files in landing areas.

A CSV scan maps fields by position, which would silently misalign the columns of a file with a
different header. Files are therefore grouped by header, and each group is scanned separately.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from punctual.functions.text import csv_fields, is_blank
from punctual.operators.joins import union_all
from punctual.operators.ranking import add_row_numbers
from punctual.schemas import (
    BIGINT,
    FLIGHT_COLUMNS,
    JUNK_COLUMN,
    JUNK_HEADER,
    LINES,
    LISTING,
    MONTH,
    STRING,
    TIMESTAMP,
    schema_of,
)
from punctual.session import (
    create_empty_df,
    limit_listing_parallelism,
    create_local_df,
    create_scratch_folder,
)
from punctual.sources.folders import (
    LISTING_PAGE_SIZE,
    Folder,
    copy_file,
    is_file,
    list_files,
    literal_path,
)

# Prefix added to header names that could collide with the warehouse's own columns.
_ESCAPE_PREFIX = "csv:"
_RESERVED_COLUMNS = (JUNK_COLUMN, "bad_columns", *MONTH)

# Avoid small output files: Spark spreads even small inputs over all cores, writing a file per task.
_MIN_TASK_BYTES = 2**20

# Spark's readers skip hidden and in-progress files, and fail on names that contain a colon.
_UNSUPPORTED_NAME_PATTERN = re.compile(r"^[_.]|:|\._COPYING_$")
_VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"

type Header = tuple[str, ...]


class CsvPath(NamedTuple):
    """Location and metadata of one source CSV, stored as a file or a folder of part files.

    `label` distinguishes its rows from those of other paths in the same scan.
    """

    file_id: int
    path: str
    label: str
    size: int
    header: Header
    longest_line: int
    has_control_lines: bool = False


def _is_control_line(line: Column) -> Column:
    """Match non-blank lines of only control characters and spaces, which the CSV reader skips."""
    return (F.ascii(line) <= 32) & ~is_blank(line) & ~line.rlike(_VISIBLE_CHAR_PATTERN)


def column_of_header(name: str) -> str:
    """Map a CSV header name to its bronze column name."""
    name = name.lower()
    if name == JUNK_HEADER:
        return JUNK_COLUMN
    return (
        _ESCAPE_PREFIX + name
        if name in _RESERVED_COLUMNS or name.startswith(("_", _ESCAPE_PREFIX))
        else name
    )


def column_to_header(column: str) -> str:
    """Map a bronze column name back to its lowercase CSV header name."""
    return JUNK_HEADER if column == JUNK_COLUMN else column.removeprefix(_ESCAPE_PREFIX)


def _header_to_columns(header: Header) -> list[str]:
    """Map header fields to column names, using positional names for empty or duplicate fields."""
    columns: list[str] = []
    for position, name in enumerate(map(column_of_header, header)):
        columns.append(
            name if name and name not in columns else f"{_ESCAPE_PREFIX}#{position}"
        )
    return columns


class Landing(ABC):
    """Base class for listing and reading the source files in a landing area."""

    _paths_hold_header = True

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file, with the LISTING schema."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the lines of all files, with the LINES schema, for pre-load validation."""

    def find(self, target: str) -> DataFrame:
        """Return the files whose full path or name exactly matches `target`."""
        return self.files().filter(
            F.lit(target).isin(F.col("source_path"), F.col("file_name"))
        )

    def read(self, files: Sequence[Row]) -> DataFrame:
        """Read listed files as string columns using each file's header, and add `_source_file`.

        Empty and missing fields become null, fields beyond the header are dropped, and unexpected
        columns are kept. `files` is held in memory and broadcast, so callers must limit its size.
        """
        by_header = defaultdict(list)
        csvs = self._csv_paths(files)
        for csv in csvs:
            by_header[csv.header].append(csv)
        with limit_listing_parallelism(self.spark):
            scans = [
                self._scan(header, by_header[header]) for header in sorted(by_header)
            ]
        expected_schema = schema_of(
            _label=STRING, **dict.fromkeys(FLIGHT_COLUMNS, STRING)
        )
        file_names = {file.file_id: file.file_name for file in files}
        file_names_df = create_local_df(
            self.spark,
            [(csv.label, file_names[csv.file_id]) for csv in csvs],
            schema_of(_label=STRING, _source_file=STRING),
        )
        df = union_all([create_empty_df(self.spark, expected_schema), *scans])
        return df.join(F.broadcast(file_names_df), "_label").drop("_label")

    @abstractmethod
    def _csv_paths(self, files: Sequence[Row]) -> list[CsvPath]:
        """Return the CSV paths to scan for the given files, skipping empty files."""

    @abstractmethod
    def _scanned_label(self) -> Column:
        """Return an expression for the label of each scanned row's source path."""

    def _scan(self, header: Header, csvs: list[CsvPath]) -> DataFrame:
        paths = [literal_path(csv.path) for csv in csvs]
        # Read the junk column under its header name to avoid a header mismatch warning per file.
        columns = [
            JUNK_HEADER if name == JUNK_COLUMN else name
            for name in _header_to_columns(header)
        ]
        schema = schema_of(**dict.fromkeys(columns, STRING))
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        # maxColumns must also cover extra fields. In the worst case, every character is a comma.
        reader.options(maxColumns=max(csv.longest_line for csv in csvs) + 2, escape='"')
        csv_df = reader.csv(paths, schema, header=self._paths_hold_header)
        scans = [csv_df.withColumn("_label", self._scanned_label())]
        if control_line_paths := [
            literal_path(csv.path) for csv in csvs if csv.has_control_lines
        ]:
            text_df = reader.schema("value string").text(control_line_paths)
            skipped_df = text_df.filter(_is_control_line(text_df.value))
            scans.append(
                skipped_df.select("value", self._scanned_label()).toDF(
                    columns[0], "_label"
                )
            )
        return (
            union_all(scans)
            .withColumnRenamed(JUNK_HEADER, JUNK_COLUMN)
            .coalesce(1 + sum(csv.size for csv in csvs) // _MIN_TASK_BYTES)
        )


class LandingFolder(Landing):
    """A landing area backed by all files in a folder, regardless of name. Ignores subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.folder = Folder(spark, path)

    def files(self) -> DataFrame:
        return self._list(self.folder.path)

    def lines(self) -> DataFrame:
        non_empty_files = self.files().filter("file_size > 0").toLocalIterator()
        scans = [
            self._lines_of(page) for page in batched(non_empty_files, LISTING_PAGE_SIZE)
        ]
        if not scans:
            return create_empty_df(self.spark, LINES)
        lines_df = add_row_numbers(
            union_all(scans), ["file_id"], "split", ["position"], "line_no"
        )
        return lines_df.select(LINES.names)

    def find(self, target: str) -> DataFrame:
        """Find a file by its full path (even outside the folder) or a folder-relative path."""
        is_full_path = target.startswith("/") or ":/" in target
        path = target if is_full_path else (self.folder / target).path
        return (
            self._list(path)
            if is_file(self.spark, path)
            else create_empty_df(self.spark, LISTING)
        )

    def _list(self, path: str) -> DataFrame:
        schema = schema_of(source_path=STRING, file_size=BIGINT, modified_at=TIMESTAMP)
        pages = (
            create_local_df(self.spark, page, schema)
            for page in list_files(self.spark, path)
        )
        metadata_columns = {
            "file_id": F.xxhash64("source_path"),
            "file_name": F.substring_index("source_path", "/", -1),
            "listed_at": F.lit(datetime.now(UTC)),
        }
        files_df = union_all([create_empty_df(self.spark, schema), *pages])
        return files_df.withColumns(metadata_columns).select(LISTING.names)

    def _readable_path(self, file: Row) -> str:
        """Return a readable path, copying the file to scratch space if its name is unsupported."""
        if not _UNSUPPORTED_NAME_PATTERN.search(file.file_name):
            return file.source_path
        copy_path = (
            f"{create_scratch_folder(self.spark, 'landing')}/{uuid.uuid4().hex}.csv"
        )
        copy_file(self.spark, file.source_path, copy_path)
        return copy_path

    def _text_of(self, files: Sequence[Row]) -> tuple[DataFrame, dict[str, int]]:
        """Return the files' lines and a map of scanned name to file_id. Names must be unique."""
        ids_by_path = {self._readable_path(file): file.file_id for file in files}
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        with limit_listing_parallelism(self.spark):
            text_df = reader.text(list(map(literal_path, ids_by_path))).select(
                "_metadata.file_path",
                "_metadata.file_name",
                "_metadata.file_size",
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("position"),
                F.col("value").alias("line_text"),
            )
        return text_df, {
            path.rpartition("/")[2]: file_id for path, file_id in ids_by_path.items()
        }

    def _lines_of(self, files: Sequence[Row]) -> DataFrame:
        text_df, file_ids = self._text_of(files)
        ids_df = create_local_df(
            self.spark, file_ids.items(), schema_of(name=STRING, file_id=BIGINT)
        )
        decoded_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
        return text_df.withColumn("name", decoded_name).join(
            F.broadcast(ids_df), "name"
        )

    def _csv_paths(self, files: Sequence[Row]) -> list[CsvPath]:
        non_empty_files = [file for file in files if file.file_size]
        if not non_empty_files:
            return []
        text_df, file_ids = self._text_of(non_empty_files)
        # Like the CSV reader, use the first non-whitespace line of the first split as the header.
        is_header_candidate = (F.col("split") == 0) & F.col("line_text").rlike(
            _VISIBLE_CHAR_PATTERN
        )
        header = csv_fields(
            F.min_by("line_text", F.when(is_header_candidate, F.col("position")))
        )
        file_stats_df = text_df.groupBy("file_path", "file_name", "file_size").agg(
            header,
            F.max(F.octet_length("line_text")),
            F.bool_or(_is_control_line(text_df.line_text)),
        )
        return [
            CsvPath(
                file_ids[unquote(name)],
                unquote(uri),
                name,
                size,
                tuple(fields),
                *line_stats,
            )
            for uri, name, size, fields, *line_stats in file_stats_df.collect()
            if fields
        ]

    def _scanned_label(self) -> Column:
        return F.col("_metadata.file_name")
