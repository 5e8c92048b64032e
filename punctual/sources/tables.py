"""Parquet tables with atomic writes.

Every write goes to a new numbered subfolder, and readers only see subfolders that contain Spark's
_SUCCESS marker. As a result, a partial write has no effect, a DataFrame keeps reading the version
it was opened on, and stored files are never overwritten or deleted. Each table supports one
writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctual.operators.joins import fits_broadcast, join_lookup, total_bytes, union_all
from punctual.operators.ranking import reduce_hot_keys
from punctual.session import (
    checkpoint_df,
    default_settings,
    create_empty_df,
    limit_listing_parallelism,
)
from punctual.sources.folders import Folder, literal_path

BATCH_COLUMN = "_batch"
# An append table is compacted into a single subfolder after this many micro-batches.
APPEND_ROLL_UP = 16


def list_committed_batches(folder: Folder) -> list[str]:
    """List the batch subfolders that have a _SUCCESS marker, oldest first."""
    return [batch for batch, _ in folder.glob(f"{BATCH_COLUMN}=*", "_SUCCESS")]


def batch_number(batch: str) -> int:
    return int(batch.removeprefix(f"{BATCH_COLUMN}=").split("_")[0])


def _list_started_batch_numbers(folder: Folder) -> list[int]:
    return sorted(
        {batch_number(batch) for (batch,) in folder.glob(f"{BATCH_COLUMN}=*")}
    )


def list_batches_by_number(folder: Folder, numbers: Collection[int]) -> list[str]:
    """List the committed batches with the given numbers, without opening other subfolders."""
    return [batch for batch, _ in _glob_batches(folder, numbers, "_SUCCESS")]


def _glob_batches(
    folder: Folder, numbers: Collection[int], pattern: str
) -> list[tuple]:
    alternatives = ",".join(f"{number:010d}" for number in numbers)
    return (
        folder.glob(f"{BATCH_COLUMN}={{{alternatives}}}_*", pattern) if numbers else []
    )


def new_batch_name(number: int) -> str:
    """Generate a batch name that sorts by number and is unique to this write attempt."""
    return f"{BATCH_COLUMN}={number:010d}_{uuid.uuid4().hex[:8]}"


def _next_batch_number(batches: Iterable[str]) -> int:
    return max(map(batch_number, batches), default=-1) + 1


def next_batch_name(folder: Folder) -> str:
    return new_batch_name(_next_batch_number(list_committed_batches(folder)))


def write_batch(
    rows: DataFrame,
    target: Folder,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write `rows` to a new subfolder, with a _SUCCESS marker even if the cluster disables it."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).save(
        target.path, format=file_format, mode="append"
    )


def _range_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply settings that keep sort-and-write tasks small in a range-partitioned write."""
    num_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        # Range partitions skew more than hash partitions, so use more. AQE coalesces small ones.
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        # A key range spans few table partitions. One open writer for each avoids a second sort.
        "spark.sql.maxConcurrentOutputFileWriters": 8,
    }
    return default_settings(spark, settings)


def append_idempotent(
    rows: DataFrame, folder: Folder, batch_id: int, file_format: str = "parquet"
) -> Folder:
    """Write a micro-batch unless it is already committed, and return its subfolder."""
    if committed_batches := list_batches_by_number(folder, [batch_id]):
        return folder / committed_batches[0]
    target = folder / new_batch_name(batch_id)
    write_batch(rows, target, file_format=file_format)
    return target


def read_batches(
    folder: Folder, names: Iterable[str], schema: StructType | None
) -> DataFrame:
    """Read the named batch subfolders. Corrupt or missing files always fail the read."""
    reader = folder.spark.read.options(
        basePath=folder.path, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    paths = [literal_path((folder / name).path) for name in names]
    with limit_listing_parallelism(folder.spark):
        return reader.load(paths, format="parquet", schema=schema)


def read_batch(target: Folder, schema: StructType | None = None) -> DataFrame:
    """Read a single batch written by `write_batch`."""
    return read_batches(target, [""], schema)


class AppendTable:
    """An idempotent, append-only sink for one stream: a replayed micro-batch is stored only once.

    Readers open only the latest compaction and the micro-batches after it, regardless of stream age.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema
        self._roll_ups = folder / "rolled_up"

    def read(self) -> DataFrame:
        latest_compaction, uncompacted = self._current()
        dfs = [create_empty_df(self.folder.spark, self.schema)]
        for folder, batches in (
            (self._roll_ups, latest_compaction),
            (self.folder, uncompacted),
        ):
            if batches:
                dfs.append(
                    read_batches(folder, batches, self.schema).drop(BATCH_COLUMN)
                )
        return union_all(dfs)

    def holds(self, batch_id: int) -> bool:
        return bool(list_batches_by_number(self.folder, [batch_id]))

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch unless it is already committed, and return its stored rows."""
        target = append_idempotent(
            rows.selectExpr(*self.schema.names), self.folder, batch_id
        )
        _, uncompacted = self._current()
        if len(uncompacted) >= APPEND_ROLL_UP:
            compaction_target = self._roll_ups / new_batch_name(
                batch_number(uncompacted[-1])
            )
            write_batch(self.read().hint("rebalance"), compaction_target)
        return read_batch(target, self.schema)

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the latest compacted batch, if any, and the micro-batches committed after it."""
        attempts = reversed(_list_started_batch_numbers(self._roll_ups))
        compactions = (
            list_batches_by_number(self._roll_ups, [number]) for number in attempts
        )
        latest_compaction = next(filter(None, compactions), [])[-1:]
        compacted_through = (
            batch_number(latest_compaction[0]) if latest_compaction else -1
        )
        new_numbers = [
            number
            for number in _list_started_batch_numbers(self.folder)
            if number > compacted_through
        ]
        return latest_compaction, list_batches_by_number(self.folder, new_numbers)


class ReplacedTable:
    """A small table that is fully replaced on every write."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self) -> DataFrame:
        batches = list_committed_batches(self.folder)
        if not batches:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return read_batch(self.folder / batches[-1])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored rows."""
        target = self.folder / next_batch_name(self.folder)
        write_batch(rows, target)
        return read_batch(target, rows.schema)


class KeyedTable:
    """A table with one row per key, partitioned by an integer column derived from the key.

    Updates are copy-on-write: each creates new versions of only the affected partitions. Readers
    use the latest version of each partition.
    """

    def __init__(
        self, folder: Folder, schema: StructType, keys: Sequence[str], partition: str
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.partition = partition
        self._known_writes: dict[str, list[str]] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally from only the given partitions."""
        latest = dict(self._versions())
        paths = [
            latest[part] for part in latest if partitions is None or part in partitions
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return read_batches(self.folder, paths, self.schema).selectExpr(
            *self.schema.names
        )

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the entire table with `rows`."""
        self._write(rows, dict(self._versions()))

    def replace_keys(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Atomically delete the rows matching `keys_df` and insert `rows`.

        Pass the `partitions` of the keys if they are known, to save a query.
        """
        if not self.exists():
            self._write(rows)
            return
        if partitions is None:
            partitions = self._partitions_of(keys_df)
        if partitions:
            unchanged_df = self.read(partitions).join(keys_df, self.keys, "left_anti")
            self._write(unchanged_df.unionByName(rows), partitions)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Merge `rows` into their partitions, using `combine` to reduce to one row per key.

        Streaming callers pass `batch_id` so that a replayed micro-batch is merged only once.
        """
        if batch_id is not None and batch_id < self._next_number():
            return
        if not self.exists():
            self._write(combine(rows), number=batch_id)
        elif partitions := self._partitions_of(rows):
            self._write(
                combine(self.read(partitions).unionByName(rows)), number=batch_id
            )

    def upsert(
        self, rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert like `merge`, but use one shuffle to both group by key and lay out the files.

        The shuffle is range-partitioned, so table partitions should follow the first key's order.
        `deduplicate` selects one row per key and may be reapplied to its own output. In partitions
        with few new rows, unmatched existing rows are copied without a shuffle.
        """
        keys_df = rows.select(*dict.fromkeys([self.partition, *self.keys]))
        affected_df = unchanged_df = create_empty_df(self.folder.spark, self.schema)
        if self.exists():
            keys_df = checkpoint_df(keys_df)
            if keys_df.isEmpty():
                return
            affected_df, unchanged_df = self._split_stored(keys_df)
        candidates_df = affected_df.unionByName(
            reduce_hot_keys(rows, keys_df, deduplicate)
        )
        deduped_df = deduplicate(
            candidates_df.repartitionByRange(*self.keys)
        ).selectExpr(*self.schema.names)
        with _range_write_settings(self.folder.spark):
            self._write(deduped_df.unionByName(unchanged_df), rebalance=False)

    def superseded_paths(self) -> list[str]:
        """List partition versions that new readers no longer use, for a retention policy to expire."""
        versions = self._versions()
        latest = dict(versions)
        return [
            (self.folder / path).path for part, path in versions if path != latest[part]
        ]

    def _split_stored(self, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the affected partitions into rows that may match `keys_df` and rows that don't.

        Partitions with more existing rows than new ones are split by a join, while their keys fit
        in one broadcast. All rows of the other partitions count as possible matches, since a join
        would move at least as many rows.
        """
        partition_stats = (
            keys_df.groupBy(self.partition)
            .agg(F.count("*"), total_bytes(keys_df))
            .collect()
        )
        affected_partitions = {part for part, _, _ in partition_stats}
        existing_counts = dict(
            self.read(affected_partitions).groupBy(self.partition).count().collect()
        )
        join_partitions, broadcast_bytes = set(), 0
        for part, new_count, key_bytes in sorted(
            partition_stats, key=lambda row: row.bytes
        ):
            if new_count < existing_counts.get(part, 0) and fits_broadcast(
                broadcast_bytes + key_bytes
            ):
                join_partitions.add(part)
                broadcast_bytes += key_bytes
        lookup_df = keys_df.filter(F.col(self.partition).isin(join_partitions))
        matched_df, unmatched_df = (
            join_lookup(
                self.read(join_partitions),
                lookup_df,
                keys_df.columns,
                how,
                broadcast_bytes,
            )
            for how in ("left_semi", "left_anti")
        )
        return (
            matched_df.unionByName(self.read(affected_partitions - join_partitions)),
            unmatched_df,
        )

    def _partitions_of(self, rows: DataFrame) -> set[int]:
        return {part for (part,) in rows.select(self.partition).distinct().collect()}

    def _writes(self) -> dict[str, list[str]]:
        """Return the partition folders of each committed batch.

        Committed batches are immutable, so each is listed once and then cached.
        """
        cached_numbers = set(map(batch_number, self._known_writes))
        new_numbers = [
            number
            for number in _list_started_batch_numbers(self.folder)
            if number not in cached_numbers
        ]
        new_writes = {
            batch: [] for batch in list_batches_by_number(self.folder, new_numbers)
        }
        for batch, part in _glob_batches(
            self.folder, new_numbers, f"{self.partition}=*"
        ):
            if batch in new_writes:
                new_writes[batch].append(part)
        self._known_writes = self._known_writes | new_writes
        return self._known_writes

    def _next_number(self) -> int:
        return _next_batch_number(self._writes())

    def _versions(self) -> list[tuple[int, str]]:
        return [
            (int(part.removeprefix(f"{self.partition}=")), f"{batch}/{part}")
            for batch, parts in sorted(self._writes().items())
            for part in parts
        ]

    def _write(
        self,
        rows: DataFrame,
        replaced_partitions: Iterable[int] = (),
        number: int | None = None,
        rebalance: bool = True,
    ) -> None:
        target = self.folder / new_batch_name(
            self._next_number() if number is None else number
        )
        # A partition that becomes empty still needs a new version, which Spark wouldn't write.
        for part in replaced_partitions:
            (target / f"{self.partition}={part}").create()
        rows = rows.selectExpr(*self.schema.names)
        # Rebalancing writes one file per small partition and splits the large ones.
        if rebalance:
            rows = rows.hint("rebalance", self.partition)
        write_batch(rows, target, [self.partition])
