"""Read a landing area that was archived as tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from punctual.functions.text import csv_fields, is_blank
from punctual.operators.files import extract_headers
from punctual.schemas import BIGINT, schema_of
from punctual.session import create_local_df, create_scratch_folder
from punctual.sources.landing import CsvPath, Landing


class LandingArchive(Landing):
    """A landing area backed by a file listing and a table of (file_id, line_no, line_text).

    Requested files are extracted to CSV in the shared folder and then read like any other source
    file. Each header is kept separately, since it applies to all of that file's part files. Line
    order therefore doesn't matter, and each task writes the lines it reads without a shuffle.
    """

    _paths_hold_header = False

    def __init__(self, listing_df: DataFrame, lines_df: DataFrame):
        super().__init__(listing_df.sparkSession)
        self._listing = listing_df
        self._lines = lines_df

    def files(self) -> DataFrame:
        return self._listing

    def lines(self) -> DataFrame:
        return self._lines

    def _csv_paths(self, files: Sequence[Row]) -> list[CsvPath]:
        file_ids = [file.file_id for file in files]
        file_ids_df = create_local_df(
            self.spark, zip(file_ids), schema_of(file_id=BIGINT)
        )
        in_range = F.col("file_id").between(min(file_ids), max(file_ids))
        lines_df = self._lines.filter(in_range & ~is_blank(F.col("line_text")))
        headers = (
            extract_headers(
                lines_df.join(F.broadcast(file_ids_df), "file_id", "left_semi")
            )
            .filter("size > 0")
            .select(
                "file_id",
                "header_no",
                "size",
                csv_fields(F.col("header")),
                "longest_line",
            )
            .collect()
        )
        header_positions_df = create_local_df(
            self.spark,
            [row[:2] for row in headers],
            schema_of(file_id=BIGINT, header_no=BIGINT),
        )
        folder = create_scratch_folder(self.spark, "landing")
        extract_data_lines(lines_df, header_positions_df).write.partitionBy(
            "file_id"
        ).mode("append").text(folder)
        return [
            CsvPath(
                file_id,
                f"{folder}/file_id={file_id}",
                str(file_id),
                size,
                tuple(names),
                max_length,
            )
            for file_id, _, size, names, max_length in headers
        ]

    def _scanned_label(self) -> Column:
        return F.substring_index(
            F.substring_index("_metadata.file_path", "/file_id=", -1), "/", 1
        )


def extract_data_lines(
    lines_df: DataFrame, header_positions_df: DataFrame
) -> DataFrame:
    """Return the lines after `header_no` for a batch of files, escaped for the CSV reader."""
    line = F.col("line_text")
    first_field = F.substring_index(line, ",", 1)
    rest = F.substr(line, F.length(first_field) + 1)
    quoted_line = F.concat(
        F.lit('"'), F.replace(first_field, F.lit('"'), F.lit('""')), F.lit('"'), rest
    )
    # The reader drops lines of only whitespace or control characters, and a part's leading BOM.
    escaped_line = (
        F.when(F.ascii(line) <= 32, F.concat(line, F.lit(",")))
        .when(line.startswith("\ufeff"), quoted_line)
        .otherwise(line)
    )
    data_df = lines_df.join(F.broadcast(header_positions_df), "file_id").filter(
        "line_no > header_no"
    )
    return data_df.select("file_id", escaped_line.alias("line_text"))
