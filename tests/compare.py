"""Helpers for comparing Spark query results with reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from punctual.expected import expected_sql


def connect_duckdb(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each snapshot table registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(snapshot_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors don't reorder rows."""
    exact_key = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_key = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_key, float_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _rows(table: pa.Table) -> Iterable[tuple]:
    columns = [
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return zip(*[column.to_pylist() for column in columns], strict=True)


def assert_matches_sql(
    result_df: DataFrame, sql: str, snapshot_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the DuckDB result for `sql`."""
    actual = result_df.toArrow()
    expected = pa.table(connect_duckdb(snapshot_dir).sql(sql))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows(_rows(actual), _rows(expected))


def check_query(
    query: Callable,
    spark: SparkSession,
    folder: str | Path,
    snapshot_dir: Path | None = None,
    **parameters: object,
) -> None:
    """Compare a query's result with its reference SQL.

    Queries without reference SQL are only smoke-tested; their own test modules check the values.
    """
    result_df = query(spark, str(folder), **parameters)
    if sql := expected_sql(query):
        assert_matches_sql(result_df, sql, snapshot_dir or folder)
    else:
        result_df.collect()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def values(df: DataFrame, column: str) -> list:
    """Collect a column into a sorted list. The column must not contain nulls."""
    return sorted(value for (value,) in df.select(column).collect())
