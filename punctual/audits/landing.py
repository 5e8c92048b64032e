"""Pre-ingestion checks for landing files.

Each check takes a file listing (file_id, file_name) and the lines (file_id, line_no, line_text).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.text import csv_field_count, csv_fields, is_blank
from punctual.operators.files import extract_headers
from punctual.operators.joins import join_lookup, estimate_size_bytes
from punctual.operators.ranking import add_row_numbers
from punctual.schemas import FLIGHT_COLUMNS, JUNK_HEADER
from punctual.session import checkpoint_df

LINES_PER_SECTION = 250_000
# SHA-256 digests are aggregated as four words of 15 hex digits, so each word fits in a bigint.
_DIGEST_WORDS = {f"digest_{word}": 1 + 15 * word for word in range(4)}


def header_names(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file with its lowercase header `names`, which is null if it has no header."""
    return files.join(extract_headers(lines), "file_id", "left").select(
        "file_id", "file_name", csv_fields(F.lower("header")).alias("names")
    )


def schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Detect missing, extra and reordered columns in each file's header."""
    actual = F.col("names")
    expected = F.lit(list(FLIGHT_COLUMNS))
    extra = F.filter(
        actual, lambda name: ~F.array_contains(expected, name) & (name != JUNK_HEADER)
    )
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    return header_names(files, lines).select(
        "file_id",
        "file_name",
        F.coalesce(F.array_size(actual), F.lit(0)).alias("column_count"),
        F.array_contains(actual, JUNK_HEADER).alias("has_junk"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        is_reordered.alias("reordered"),
    )


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines that repeat their file's header or don't match its field count."""
    headers = checkpoint_df(
        files.select("file_id", "file_name")
        .join(extract_headers(lines), "file_id")
        .withColumn("header_fields", csv_field_count(F.col("header")))
    )
    text = F.col("line_text")
    field_count = F.col("field_count")
    error_type = (
        F.when(text == F.col("header"), "repeated_header")
        .when(field_count < F.col("header_fields"), "too_few_fields")
        .when(field_count > F.col("header_fields"), "too_many_fields")
    )
    nonblank_lines = lines.filter(~is_blank(text)).withColumn(
        "field_count", csv_field_count(text)
    )
    location_cols = ["file_id", "line_no", "file_name"]
    return (
        join_lookup(nonblank_lines, headers, ["file_id"])
        .withColumn("problem", error_type)
        .filter("line_no > header_no AND problem IS NOT NULL")
        .select(*location_cols, "problem", "field_count", "header_fields", "line_text")
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files of two or more lines that duplicate the content of a file with a lower file_id.

    An order-independent checksum rules out most files without shuffling lines. Only files with
    matching checksums have their lines numbered and hashed with SHA-256.
    """
    file_names = files.select("file_id", "file_name")
    checksums = checkpoint_df(_checksums(lines).join(file_names, "file_id"))
    # Upper bound: no lookup below has more rows than this table or more than twice its columns.
    max_bytes = 2 * estimate_size_bytes(checksums)
    duplicate_checksums = checksums.groupBy("checksum").count().filter("count > 1")
    candidates = join_lookup(
        checksums, duplicate_checksums, ["checksum"], "left_semi", max_bytes
    )
    digests = _ordered_digests(
        join_lookup(lines, candidates, ["file_id"], "left_semi", max_bytes)
    )
    fingerprints = checkpoint_df(
        join_lookup(digests, checksums, ["file_id"], lookup_size=max_bytes)
    )
    content_key = ["line_count", *_DIGEST_WORDS]
    originals = fingerprints.groupBy(*content_key).agg(
        F.min("file_id").alias("original_file_id"),
        F.min_by("file_name", "file_id").alias("original_file_name"),
    )
    return (
        join_lookup(fingerprints, originals, content_key, lookup_size=max_bytes)
        .filter("file_id > original_file_id")
        .select(
            "file_id",
            "file_name",
            "original_file_id",
            "original_file_name",
            "line_count",
        )
    )


def _checksums(lines: DataFrame) -> DataFrame:
    checksum = F.sum(F.xxhash64("line_text").cast("decimal(38, 0)")).alias("checksum")
    totals = lines.groupBy("file_id").agg(F.count("*").alias("line_count"), checksum)
    return totals.filter("line_count >= 2")


def _ordered_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive file digest: hash each line with its position, then XOR."""
    line_digests = lines.selectExpr(
        "file_id",
        "line_no",
        f"line_no DIV {LINES_PER_SECTION} AS section",
        "sha2(line_text, 256) AS line_digest",
    )
    numbered = add_row_numbers(
        line_digests, ["file_id"], "section", ["line_no"], "position"
    )
    xor_exprs = [
        F.expr(f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10))) AS {name}")
        for name, start in _DIGEST_WORDS.items()
    ]
    return (
        numbered.selectExpr(
            "file_id", "sha2(concat(line_digest, position), 256) AS digest"
        )
        .groupBy("file_id")
        .agg(*xor_exprs)
    )
