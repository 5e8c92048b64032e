"""Data profiling for raw columns in the bronze layer."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.dates import has_iso_format
from punctual.functions.numbers import all_numbers, is_decimal
from punctual.functions.text import is_blank, quoted
from punctual.operators.cleaning import invalid_value_map, is_parseable
from punctual.operators.joins import find_hot_keys
from punctual.schemas import (
    BIGINT,
    FLIGHT_COLUMNS,
    INT,
    JUNK_COLUMN,
    JUNK_HEADER,
    STRING,
    schema_of,
)
from punctual.shipping import ship_package
from punctual.sources.landing import column_to_header

_CELL = ("_source_file", "column_name")
_COUNTS = schema_of(_source_file=STRING, position=INT, value=STRING, copies=BIGINT)

# Each task keeps its distinct values in memory. Spark sizes partitions by compressed bytes,
# which is a poor estimate of that memory use, so size them by input cell count instead.
CELLS_PER_TASK = 2_000_000
ROWS_PER_SALT = 10_000


def _count_values_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch value counts (_COUNTS schema). Input is the file name, then value columns."""
    for batch in batches:
        files = batch[0].dictionary_encode()
        for position, values in enumerate(batch.columns[1:]):
            table = pa.table({"file": files.indices, "value": values})
            groups = table.group_by(["file", "value"], use_threads=False)
            for counts in groups.aggregate([([], "count_all")]).to_batches():
                file_names = files.dictionary.take(counts["file"])
                positions = pa.repeat(pa.scalar(position, pa.int32()), len(counts))
                arrays = [file_names, positions, counts["value"], counts["count_all"]]
                yield pa.record_batch(arrays, _COUNTS.names)


def _value_counts(
    bronze: DataFrame, columns: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Count occurrences of each value, including null, per file and column.

    The scan pre-aggregates one batch at a time, so its memory use is independent of input size.
    Counts for large files are then salted by value, so a very large file is spread across all
    tasks. Downstream expressions are evaluated once per distinct value.
    """
    ship_package()
    str_cols = [
        F.col(quoted(name)).cast("string").alias(f"_{i}")
        for i, name in enumerate(columns)
    ]
    large_files = find_hot_keys(bronze, "_source_file", ROWS_PER_SALT)
    salt = F.pmod(F.xxhash64("position", "value"), F.coalesce("_salts", F.lit(1)))
    label = F.get(F.lit(list(labels)).cast("array<string>"), "position")
    return (
        bronze.select("_source_file", *str_cols)
        .mapInArrow(_count_values_per_batch, _COUNTS)
        .join(F.broadcast(large_files), "_source_file", "left")
        .withColumn("_salt", salt)
        .repartition(
            1 + bronze.count() * len(columns) // CELLS_PER_TASK, "_source_file", "_salt"
        )
        .groupBy("_source_file", "_salt", "position", "value")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("column_name", label)
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Return row, null, distinct and numeric counts and the max length per file and raw column."""
    columns = [*FLIGHT_COLUMNS, JUNK_COLUMN]
    value, frequency = F.col("value"), F.col("copies")
    return (
        _value_counts(bronze, columns, columns)
        .groupBy(*_CELL)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(is_decimal(value), frequency).otherwise(0)).alias(
                "number_count"
            ),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def fault_summary(bronze: DataFrame) -> DataFrame:
    """Count the invalid values that cause rows to be quarantined, per file, column and error type.

    `example` is the smallest such value in code point order. A row counts once per invalid column.
    """
    value = F.col("value")
    is_date = F.col("column_name") == "fl_date"
    error_type = (
        F.when(is_blank(value), "blank")
        .when(is_date & has_iso_format(value), "no_such_day")
        .when(is_date, "date_format")
        .when(all_numbers(["value"]), "not_finite")
        .when(is_decimal(F.translate(value, ",", ".")), "decimal_comma")
        .otherwise("not_a_number")
    )
    return (
        bronze.filter(~is_parseable())
        .select(
            "_source_file", F.explode(invalid_value_map()).alias("column_name", "value")
        )
        .groupBy(*_CELL, error_type.alias("fault"))
        .agg(F.count("*").alias("bad_values"), F.min(value).alias("example"))
    )


def new_column_values(bronze: DataFrame, headers: DataFrame) -> DataFrame:
    """Profile the bronze values in each file's unexpected columns.

    `headers` has each file's file_name and header `names`. It distinguishes a column that is
    present but empty in a file from one that exists only in other files.
    """
    known_columns = [*FLIGHT_COLUMNS, JUNK_COLUMN, "_source_file", "_ingested_at"]
    extra_columns = [name for name in bronze.columns if name not in known_columns]
    stats = (
        _value_counts(
            bronze, extra_columns, [column_to_header(name) for name in extra_columns]
        )
        .filter("value IS NOT NULL")
        .groupBy(*_CELL)
        .agg(
            F.sum("copies").alias("filled_rows"),
            F.count("*").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    unexpected_names = F.array_except(
        "names", F.lit([*FLIGHT_COLUMNS, JUNK_HEADER, ""])
    )
    file_columns = headers.select(F.col("file_name"), F.explode(unexpected_names)).toDF(
        *_CELL
    )
    return file_columns.join(stats, list(_CELL), "left").fillna(
        0, ["filled_rows", "distinct_values"]
    )
