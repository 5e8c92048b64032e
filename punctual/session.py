"""Spark session setup and helpers for scratch space, checkpoints and parallel actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from punctual.functions.text import quoted
from punctual.sources.folders import Folder, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.punctual.stream.maxBytesPerBatch"

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Resource sizing is left to the cluster config or `settings`."""
    builder = SparkSession.builder.appName("punctual")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A load spans few partitions, so keep a writer open for each to avoid sorting all rows.
        "spark.sql.maxConcurrentOutputFileWriters": "8",
        # One warehouse run generates more classes than the default codegen cache keeps for reuse.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the call site of every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the settings whose keys start with `prefix`, with the prefix stripped."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode has a default."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="punctual-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique subfolder of the shared folder, deleted when the application exits."""
    folder = (
        Folder(spark, get_shared_folder(spark))
        / f"punctual-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Like `checkpoint_df`, but use Parquet for compression, size statistics and column pruning."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(literal_path(path))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply settings for the duration of the block, without overriding those set by the user.

    Settings are reference-counted across threads: the first block to enter sets the value, and
    the last to exit unsets it.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        acquired_keys = [
            key
            for key in settings
            if key in unset_keys or (spark, key) in _settings_ref_counts
        ]
        _settings_ref_counts.update((spark, key) for key in acquired_keys)
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism so that readers don't launch one task per input path."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(spark, {setting: spark.sparkContext.defaultParallelism})


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that defers files beyond BATCH_BYTES_SETTING to later batches."""
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(64 * 2**30))
    return spark.readStream.options(maxBytesPerTrigger=max_bytes)


def run_in_parallel[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, waiting for all before raising an error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
