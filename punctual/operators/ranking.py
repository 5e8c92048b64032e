"""Ranking and row numbering within groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

type Order = Sequence[Column | str]

_RANK_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024
_NUM_KEY_BUCKETS = 1024
# A hash bucket is hot if its row count exceeds the average by more than this.
_SKEW_EXCESS_ROWS = 10_000


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `place`.

    Spark pushes a small limit below the shuffle, so each group shuffles only a few rows per input
    partition. For larger limits, the groups are salted and the limit is first applied per salt.
    """

    def take_top_n(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", row_number).filter(f"place <= {limit:d}")

    if limit > int(df.sparkSession.conf.get(_RANK_LIMIT_SETTING)):
        salted = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
        df = take_top_n(salted, [*group_keys, "_salt"]).drop("_salt", "place")
    return take_top_n(df, group_keys)


def first_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order
) -> DataFrame:
    return top_per_group(df, group_keys, order_by, 1).drop("place")


def reduce_hot_keys(
    df: DataFrame, keys: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn` to rows with hot keys and pass the other rows through unchanged.

    `keys` holds the key of each row. Keys are counted per hash bucket to minimize the shuffle, so
    the few non-skewed keys that share a bucket with a hot key are also reduced.
    """
    bucket = F.pmod(F.xxhash64(*keys.columns), F.lit(_NUM_KEY_BUCKETS))
    counts = dict(keys.groupBy(bucket).count().collect())
    average = sum(counts.values()) / _NUM_KEY_BUCKETS
    hot_buckets = [
        bucket_id
        for bucket_id, count in counts.items()
        if count > average + _SKEW_EXCESS_ROWS
    ]
    if not hot_buckets:
        return df
    return df.filter(~bucket.isin(hot_buckets)).unionByName(
        reduce_fn(df.filter(bucket.isin(hot_buckets)))
    )


def add_row_numbers(
    df: DataFrame,
    group_keys: Sequence[str],
    bucket_column: str,
    order_by: Order,
    output_column: str,
    weight_column: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group without shuffling a whole group to one task.

    `bucket_column` must split each group into buckets of bounded size and be non-decreasing along
    `order_by`. Rows are numbered per bucket, then offset by the size of the preceding buckets. With
    `weight_column`, each row counts as that many rows, so its number is the cumulative weight.
    """
    bucket_keys = [*group_keys, bucket_column]
    size = F.sum(weight_column) if weight_column else F.count("*")
    running_total = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy(bucket_column)
    )
    offsets = (
        df.groupBy(*bucket_keys)
        .agg(size.alias("_size"))
        .select(*bucket_keys, (running_total - F.col("_size")).alias("_offset"))
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_number = F.col("_offset") + size.over(window)
    return (
        df.join(offsets, bucket_keys)
        .withColumn(output_column, row_number)
        .drop("_offset")
    )
