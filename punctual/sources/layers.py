"""A warehouse layer: tables loaded incrementally by source file, plus a log of processed files."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from punctual.operators.joins import join_lookup, total_bytes, union_all
from punctual.schemas import FILE_LOG, STRING
from punctual.session import (
    checkpoint_df,
    default_settings,
    create_empty_df,
    file_stream_reader,
    run_in_parallel,
)
from punctual.sources.folders import Folder, literal_path
from punctual.sources.tables import (
    BATCH_COLUMN,
    batch_number,
    list_committed_batches,
    next_batch_name,
    read_batch,
    read_batches,
    write_batch,
)

LOG_TABLE = "files_log"
_RELOAD = "_reload"
_UNLOGGED = "_unlogged"
# Stored log entries also record the ID of the load that wrote them.
_LOG_ENTRY_SCHEMA = StructType(list(FILE_LOG)).add("load", STRING)
# Compact the log every N writes so that readers open at most N subfolders. Readers use this value
# to locate the latest compaction, so it can't be changed for an existing warehouse.
LOG_COMPACTION_INTERVAL = 16

_WRITE_SETTINGS = {
    # Spark's default timestamp type has no statistics, so a watermark filter would need a full scan.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Source files vary widely in size. With a 4 MB open cost, the large ones would share a task.
    "spark.sql.files.openCostInBytes": 32 * 2**10,
}

type StoreTables = Callable[[Mapping[str, DataFrame]], dict[str, DataFrame]]


def _get_load_id(batch: str) -> str:
    """Return the BATCH_COLUMN value for a batch subfolder name."""
    return batch.removeprefix(f"{BATCH_COLUMN}=")


def _join_file_names(
    df: DataFrame, files_df: DataFrame, how: str, size_bytes: int | None = None
) -> DataFrame:
    lookup_df = files_df.selectExpr("file_name AS _source_file")
    return join_lookup(df, lookup_df, ["_source_file"], how, size_bytes)


@dataclass(frozen=True)
class TableLayout:
    """A table's minimum schema and the SQL expressions for its partition columns.

    A `sparse` table gets few rows per task, so it is rebalanced on write to avoid small files.
    `hidden` columns are also stored, and `view` is applied to the stored rows on read.
    """

    schema: StructType
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sparse: bool = False
    hidden: Sequence[StructField] = ()
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def with_partition_columns(self, df: DataFrame) -> DataFrame:
        for column in self.hidden:
            if column.name not in df.columns:
                df = df.withColumn(column.name, F.lit(None).cast(column.dataType))
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.partition_by.items()}
        )


@dataclass(frozen=True)
class FileSet:
    """A subset of a layer's logged files: names, count, size of the names in bytes and load IDs."""

    names: DataFrame
    count: int
    names_size: int
    loads: frozenset[str]

    @classmethod
    def of(cls, entries_df: DataFrame) -> "FileSet":
        """Build a FileSet from a subset of `Layer.entries`."""
        files_df = entries_df.select("file_name")
        agg_exprs = F.count("*"), total_bytes(files_df), F.collect_set(BATCH_COLUMN)
        count, size_bytes, load_ids = entries_df.agg(*agg_exprs).first()
        return cls(files_df, count, size_bytes, frozenset(load_ids))

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose source file is in this set."""
        return _join_file_names(df, self.names, "left_semi", self.names_size)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose source file is not in this set."""
        return _join_file_names(df, self.names, "left_anti", self.names_size)


class Layer:
    """A group of tables that have a `_source_file` column and share one file log.

    A load writes its rows to a new subfolder of each table and then logs its files under the same
    subfolder name. The log entry is the commit: rows from uncommitted loads are never read, so a
    restart can't create duplicates.

    `base` holds the read-only tables that the layer starts from, with their log under `LOG_TABLE`.
    They are not copied. Loading a file into this layer supersedes any base rows from that file.
    """

    def __init__(
        self,
        folder: Folder,
        tables: Mapping[str, TableLayout],
        base: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.tables = tables
        self._base = dict(base or {})
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return (self.folder / LOG_TABLE).exists()

    def create(self) -> None:
        """Create the layer and its log if they don't exist."""
        (self.folder / LOG_TABLE).create()

    def is_in_use(self) -> bool:
        """Return whether the layer has a base log or any committed log batches."""
        return LOG_TABLE in self._base or bool(
            list_committed_batches(self.folder / LOG_TABLE)
        )

    def log(self) -> DataFrame:
        """Return one row per processed file. A missing log is empty; an unreadable one raises."""
        return self.entries().select(*FILE_LOG.names)

    def log_stream(self) -> DataFrame:
        """Stream log entries as they are written. The stream may contain duplicates."""
        pattern = f"{literal_path((self.folder / LOG_TABLE).path)}/{BATCH_COLUMN}=*"
        return file_stream_reader(self.spark).schema(FILE_LOG).parquet(pattern)

    def entries(self) -> DataFrame:
        """Return the current log entries with their load IDs."""
        batches = list_committed_batches(self.folder / LOG_TABLE)
        entries_df = self._base_rows(LOG_TABLE, FILE_LOG).withColumn(
            BATCH_COLUMN, F.lit("")
        )
        if batches:
            entries_df = entries_df.unionByName(self._own_entries())
        return self._without_reloaded(entries_df, "file_name", batches)

    def missing_from(self, other: "Layer", max_files: int | None = None) -> DataFrame:
        """Return the entries `other` hasn't processed, optionally the first `max_files` by name."""
        pending_df = self.entries().join(other.log(), "file_name", "left_anti")
        return (
            pending_df
            if max_files is None
            else pending_df.orderBy("file_name").limit(max_files)
        )

    def locate(self, files_df: DataFrame) -> FileSet:
        """Look up the loads that contain the given logged files. File names must be unique."""
        file_set = FileSet.of(self.entries().join(files_df, "file_name", "left_semi"))
        return replace(file_set, names=files_df)

    def read(self, table: str, base_files: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, restricting base rows to `base_files` if given."""
        return self._read(table, None, base_files)

    def rows_of(self, table: str, file_set: FileSet) -> DataFrame:
        """Read the rows from the given files, scanning only the loads that contain them."""
        return file_set.only(self._read(table, file_set.loads, None))

    @contextmanager
    def load(
        self, files_df: DataFrame, run_time: datetime, reload: bool = False
    ) -> Iterator[StoreTables]:
        """Start a load, and commit `files_df` to the log if the block exits without an error.

        Yields a function that takes DataFrames by table name, writes them and reads them back.
        File names must be unique. Already logged files require `reload`, which replaces their rows
        and log entries. Entries use `run_time` unless `files_df` has a `processed_at` column.
        """
        batch = next_batch_name(self.folder / LOG_TABLE) + (_RELOAD if reload else "")

        def write_tables(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            with default_settings(self.spark, _WRITE_SETTINGS):
                stored_dfs = run_in_parallel(
                    self.spark, lambda table: self._write(table, batch, dfs[table]), dfs
                )
            return dict(zip(dfs, stored_dfs, strict=True))

        yield write_tables
        self._write_log(files_df, run_time, batch)

    def add_to_log(self, files_df: DataFrame, run_time: datetime) -> None:
        """Log files without writing any data. File names must be unique and not yet logged."""
        self._write_log(files_df, run_time, next_batch_name(self.folder / LOG_TABLE))

    def keep_unlogged(self, table: str, df: DataFrame, run_time: datetime) -> DataFrame:
        """Write rows from unlogged files, replacing any previous unlogged rows.

        Like base rows, they stay visible until their file is loaded. Returns the stored rows.
        """
        batch = next_batch_name(self.folder / LOG_TABLE) + _UNLOGGED
        with default_settings(self.spark, _WRITE_SETTINGS):
            stored_df = self._write(table, batch, df)
        self._write_log(create_empty_df(self.spark, FILE_LOG), run_time, batch)
        return stored_df

    def stranded(self, table: str, files_df: DataFrame) -> DataFrame | None:
        """Return the stored rows of files whose log entry is missing, or None if no loads exist.

        Each file's rows come from its latest load that finished writing this table.
        """
        written_batches = list_committed_batches(self.folder / table)
        if not (
            batches := [
                batch for batch in written_batches if not batch.endswith(_UNLOGGED)
            ]
        ):
            return None
        # Loads missing from the log may have a different schema, so read each one separately.
        logged_batches = [batch for batch in self._loads_of(table) if batch in batches]
        groups = [
            logged_batches,
            *([batch] for batch in batches if batch not in logged_batches),
        ]
        dfs = [
            self._open(table, group, self._schema_of(table, group))
            for group in groups
            if group
        ]
        df = _join_file_names(union_all(dfs), files_df, "left_semi")
        latest_df = df.groupBy("_source_file").agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        return join_lookup(df, checkpoint_df(latest_df), latest_df.columns).drop(
            BATCH_COLUMN
        )

    def schema(self, table: str) -> StructType:
        """Return the schema of the latest non-empty load, which includes all earlier columns."""
        return self._schema_of(table, self._loads_of(table))

    def _schema_of(self, table: str, batches: Sequence[str]) -> StructType:
        layout = self.tables[table]
        for batch in reversed(batches):
            folder = self.folder / table / batch
            if folder.path not in self._schemas and folder.glob("[^_.]*"):
                self._schemas[folder.path] = read_batch(folder).schema
            if folder.path in self._schemas:
                return self._schemas[folder.path]
        return layout.with_partition_columns(
            create_empty_df(self.spark, layout.schema)
        ).schema

    def _write(self, table: str, batch: str, df: DataFrame) -> DataFrame:
        layout = self.tables[table]
        folder = self.folder / table / batch
        empty_df = create_empty_df(self.spark, self.schema(table))
        aligned_df = empty_df.unionByName(
            layout.with_partition_columns(df), allowMissingColumns=True
        )
        output_df = aligned_df.hint("rebalance") if layout.sparse else aligned_df
        write_batch(output_df, folder, list(layout.partition_by))
        self._schemas[folder.path] = aligned_df.schema
        return read_batch(folder, aligned_df.schema)

    def _write_log(self, files_df: DataFrame, run_time: datetime, batch: str) -> None:
        processed_at = (
            F.col("processed_at")
            if "processed_at" in files_df.columns
            else F.lit(run_time)
        )
        load_id = F.lit(_get_load_id(batch))
        entries_df = files_df.select(
            "file_name", processed_at.cast("timestamp"), load_id
        ).toDF(*_LOG_ENTRY_SCHEMA.names)
        if batch_number(batch) and batch_number(batch) % LOG_COMPACTION_INTERVAL == 0:
            entries_df = entries_df.union(self._own_entries()).hint("rebalance")
        write_batch(entries_df, self.folder / LOG_TABLE / batch)

    def _own_entries(self) -> DataFrame:
        """Read the full log history, excluding the base log. Requires a committed batch."""
        batches = list_committed_batches(self.folder / LOG_TABLE)
        numbers = [batch_number(batch) for batch in batches]
        compaction_indices = [
            i
            for i, number in enumerate(numbers)
            if number % LOG_COMPACTION_INTERVAL == 0
        ]
        entries_df = read_batches(
            self.folder / LOG_TABLE,
            batches[max(compaction_indices, default=0) :],
            _LOG_ENTRY_SCHEMA,
        )
        # Loads whose log batch is missing aren't read, so drop their compacted entries too.
        if missing_numbers := set(range(numbers[-1])) - set(numbers):
            entries_df = entries_df.filter(
                ~F.substring_index("load", "_", 1).cast("long").isin(missing_numbers)
            )
        return entries_df.selectExpr(*FILE_LOG.names, f"load AS {BATCH_COLUMN}")

    def _base_rows(self, table: str, schema: StructType) -> DataFrame:
        return (
            self._base[table]
            if table in self._base
            else create_empty_df(self.spark, schema)
        )

    def _loads_of(self, table: str) -> list[str]:
        table_batches = {
            batch for (batch,) in (self.folder / table).glob(f"{BATCH_COLUMN}=*")
        }
        return [
            batch
            for batch in list_committed_batches(self.folder / LOG_TABLE)
            if batch in table_batches
        ]

    def _read(
        self, table: str, load_ids: Collection[str] | None, base_files: DataFrame | None
    ) -> DataFrame:
        layout, batches = self.tables[table], self._loads_of(table)
        df = layout.with_partition_columns(self._base_rows(table, layout.schema))
        if unlogged_batches := [
            batch for batch in batches if batch.endswith(_UNLOGGED)
        ]:
            unlogged_df = self._open(table, unlogged_batches[-1:], self.schema(table))
            df = union_all([df, unlogged_df.drop(BATCH_COLUMN)])
            batches = [batch for batch in batches if batch not in unlogged_batches]
        has_base = table in self._base or bool(unlogged_batches)
        if has_base and base_files is not None:
            df = _join_file_names(df, base_files, "left_semi")
        if has_base and batches:
            loaded_files_df = self._own_entries().filter(
                F.col(BATCH_COLUMN).isin(*map(_get_load_id, batches))
            )
            df = _join_file_names(df, loaded_files_df, "left_anti")
        selected_batches = [
            batch
            for batch in batches
            if load_ids is None or _get_load_id(batch) in load_ids
        ]
        if selected_batches:
            loaded_df = self._open(
                table, selected_batches, self._schema_of(table, batches)
            )
            loaded_df = self._without_reloaded(loaded_df, "_source_file", batches)
            df = union_all([df, loaded_df.drop(BATCH_COLUMN)])
        return layout.view(df)

    def _open(
        self, table: str, batches: Collection[str], schema: StructType
    ) -> DataFrame:
        read_schema = StructType(list(schema)).add(BATCH_COLUMN, STRING)
        return read_batches(self.folder / table, batches, read_schema)

    def _without_reloaded(
        self, df: DataFrame, file_column: str, batches: list[str]
    ) -> DataFrame:
        if not any(batch.endswith(_RELOAD) for batch in batches):
            return df
        reloaded_df = (
            self._own_entries()
            .filter(F.col(BATCH_COLUMN).endswith(_RELOAD))
            .selectExpr(
                "file_name AS _reloaded_file", f"{BATCH_COLUMN} AS _reloaded_in"
            )
        )
        is_superseded = F.expr(
            f"{file_column} = _reloaded_file AND {BATCH_COLUMN} < _reloaded_in"
        )
        return df.join(reloaded_df, is_superseded, "left_anti")
