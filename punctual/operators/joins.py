"""Join and union helpers that handle data skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.text import quoted
from punctual.session import create_local_df

BROADCAST_BYTES = 64 * 2**20

# A key outside the N most frequent can account for at most 1/N of a table's rows.
_MAX_HOT_KEYS = 20_000
_MAX_SALTS = 4096

# Upper bound on the size of a field in a Spark row, excluding string data.
_FIELD_BYTES = 16


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of flat rows, including string data."""
    string_columns = [
        quoted(name) for name, data_type in rows.dtypes if data_type == "string"
    ]
    string_sizes = [f"coalesce(octet_length({column}), 0)" for column in string_columns]
    fixed_size = f"{_FIELD_BYTES * len(rows.columns)}L"
    return F.expr(
        f"coalesce(sum({' + '.join([fixed_size, *string_sizes])}), 0) AS bytes"
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Evaluate `total_bytes` and return the estimated size."""
    return rows.agg(total_bytes(rows)).first().bytes


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_size: int | None = None,
) -> DataFrame:
    """Join a large table to a lookup table. Supports inner, left, left_semi and left_anti joins.

    The lookup's size is estimated unless `lookup_size` gives an upper bound in bytes. A small
    lookup is broadcast to avoid shuffling the large side. Otherwise both sides are shuffled and
    Spark splits skewed partitions. The columns of `rows` come first, in their original order.
    """
    if fits_broadcast(
        estimate_size_bytes(lookup) if lookup_size is None else lookup_size
    ):
        lookup = F.broadcast(lookup)
    joined = rows.join(lookup, list(join_keys), how)
    columns = list(dict.fromkeys([*rows.columns, *joined.columns]))
    return (
        joined
        if columns == joined.columns
        else joined.selectExpr(*map(quoted, columns))
    )


def find_hot_keys(rows: DataFrame, key: str, rows_per_salt: int = 500) -> DataFrame:
    """Return up to `_MAX_HOT_KEYS` of the hottest keys, each with its salt count in `_salts`."""
    num_salts = F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(_MAX_SALTS)).alias(
        "_salts"
    )
    hot = rows.groupBy(key).agg(num_salts).filter("_salts > 1")
    return create_local_df(
        rows.sparkSession, hot.orderBy(F.desc("_salts")).take(_MAX_HOT_KEYS), hot.schema
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, salt_expr: Column
) -> DataFrame:
    """Join to a wide lookup, salting the keys from `find_hot_keys` by the numeric `salt_expr`.

    Spark detects skew from a join's input size, so it misses keys with many narrow input rows that
    each produce a wide output row. Only the lookup rows of hot keys are replicated.
    """
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.pmod(salt_expr, num_salts)
    )
    replicated_lookup = lookup.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"]).drop("_salt", "_salts")


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key for joining back to `rows`, as a skew-safe alternative to a window.

    Grouping by a struct of the keys forces the join to reshuffle the result. Spark only splits
    skewed partitions when both sides of a join come directly from a shuffle.
    """
    grouped = rows.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *grouped.columns[1:])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )
