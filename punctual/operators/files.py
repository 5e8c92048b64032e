"""Per-file aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.text import is_blank


def aggregate_by_file(rows: DataFrame, **measures: Column) -> DataFrame:
    """Compute `measures` for each non-empty source file, keyed by `file_name` as in the logs."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return rows.groupBy(F.col("_source_file").alias("file_name")).agg(*agg_exprs)


def count_rows_by_file(rows: DataFrame, count_column: str) -> DataFrame:
    return aggregate_by_file(rows, **{count_column: F.count("*")})


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line, if any, as (file_id, header_no, header).

    `size` is the total bytes of the non-blank lines after it. `longest_line` is also in bytes.
    """
    return (
        lines.filter(~is_blank(F.col("line_text")))
        .groupBy("file_id")
        .agg(
            F.expr("min(line_no) AS header_no"),
            F.expr("min_by(line_text, line_no) AS header"),
            F.expr("sum(octet_length(line_text)) AS size"),
            F.expr("max(octet_length(line_text)) AS longest_line"),
        )
        .withColumn("size", F.expr("size - octet_length(header)"))
    )
