"""Document keys and component ids for tables whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.operators.joins import aggregate_by_key

DOCUMENT_KEY = ["doc_order", "text_hash"]


def sanitise_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> list[Column]:
    """Return two non-null key columns that are equal for rows with the same doc_id and text.

    The first sorts documents by doc_id, nulls last.
    """
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_order.alias("doc_order"), F.xxhash64("text").alias("text_hash")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting the input columns in a `row` struct to avoid name clashes."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component_id`, the component's minimum `least_id`, to each (node, component) row."""
    members = components.join(nodes.select("node", "least_id"), "node")
    component_ids = aggregate_by_key(
        members, ["component"], F.min("least_id").alias("component_id")
    )
    return members.join(component_ids, "component").select(
        "node", "component", "component_id"
    )
