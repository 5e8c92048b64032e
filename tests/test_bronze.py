"""Test CSV ingestion into the bronze layer. The malformed files are synthetic."""

import pytest

from punctual.audits.landing import find_malformed_lines
from punctual.schemas import LINES, LISTING
from punctual.session import checkpoint_df, default_settings
from punctual.sources.archive import LandingArchive
from punctual.sources.warehouse import FLIGHTS, Warehouse
from tests.compare import assert_rows, values
from tests.samples import jan_timestamp, make_df

CSV_LINE = "2018-06-01,AA,QAA,QBB,5"


def read_stored_rows(warehouse, *columns):
    """Read bronze flights through a new Warehouse, as a later process with only the path would."""
    return (
        Warehouse(warehouse.spark, warehouse.folder.path)
        .bronze.read(FLIGHTS)
        .select(*columns)
    )


def test_archive_extraction_preserves_lines_across_part_files(spark):
    first_fields = ["é", "\t", "\ufeff", "\ufeffQBB", '\ufeffsay "hi"']
    content = [
        " ",
        "DEST,ORIGIN",
        *first_fields,
        *[f"{field},QAA" for field in first_fields],
        "x," * 21_000,
    ]
    lines = [
        {"file_id": 7, "line_no": n, "line_text": text}
        for n, text in enumerate(content, 1)
    ]
    listing_df = make_df(spark, LISTING, [{"file_id": 7, "file_name": "a.csv"}])
    partitioned_lines_df = make_df(spark, LINES, lines).repartitionByRange(
        len(lines), "line_no"
    )
    result_df = LandingArchive(listing_df, checkpoint_df(partitioned_lines_df)).read(
        listing_df.collect()
    )
    assert len(result_df.inputFiles()) == len(content) - 2
    expected = [(field, origin) for field in first_fields for origin in (None, "QAA")]
    assert_rows(result_df.select("dest", "origin"), [*expected, ("x", "x")])
