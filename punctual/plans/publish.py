"""Validate, document and publish the carrier table as a data product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import whole_number
from punctual.operators.aggregates import CARRIERS
from punctual.operators.quality import KeyedRows, QualityError, quality_metrics
from punctual.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    SchemaError,
    schema_differences,
    schema_of,
)
from punctual.sources.tables import ReplacedTable
from punctual.sources.warehouse import Warehouse

# Data contract for consumers of the carrier table. It is defined separately from the gold model
# so that a model change can't silently alter the contract.
PRODUCT_SCHEMA = schema_of(
    flight_year=INT,
    flight_month=INT,
    op_carrier=STRING,
    total_flights=BIGINT,
    cancelled_flights=BIGINT,
    avg_departure_delay=DOUBLE,
    total_weather_delay_mins=DOUBLE,
    _aggregated_at=TIMESTAMP,
)
# The contract's column descriptions and consumer-facing type names.
PRODUCT_DESCRIPTIONS = {
    "flight_year": "The calendar year",
    "flight_month": "The month of operation",
    "op_carrier": "The Operating Carrier (code)",
    "total_flights": "Total number of flights operated by that carrier in that month",
    "cancelled_flights": "Number of scheduled flights that were cancelled",
    "avg_departure_delay": "Average departure delay in minutes",
    "total_weather_delay_mins": "Total minutes of delay specifically attributed to weather",
    "_aggregated_at": "Metadata timestamp showing when this row was calculated",
}
_TYPE_NAMES = {
    INT: "integer",
    BIGINT: "bigint",
    DOUBLE: "double",
    STRING: "text",
    TIMESTAMP: "timestamp",
}


def product_table(warehouse: Warehouse) -> ReplacedTable:
    return ReplacedTable(warehouse.folder / "product" / CARRIERS.name)


def validate_product(product: DataFrame) -> None:
    """Enforce the data contract: raise SchemaError listing each mismatch, or QualityError."""
    differences = schema_differences(product.schema, PRODUCT_SCHEMA)
    if differences:
        raise SchemaError("data product", differences)
    metrics = quality_metrics(
        [KeyedRows(CARRIERS.name, product, CARRIERS.keys)]
    ).first()
    if not metrics.meets_threshold:
        raise QualityError(
            f"data product: {metrics.completeness_pct}% of the keys are complete "
            f"and {metrics.uniqueness_pct}% are unique"
        )


def publish_product(warehouse: Warehouse) -> DataFrame:
    """Validate and publish the gold carrier table. If validation fails, the last version is kept.

    The descriptions are stored as column comments in the product's data files.
    """
    carriers = warehouse.gold_table(CARRIERS).read()
    product = carriers.withColumn(
        "cancelled_flights", whole_number(F.col("cancelled_flights"))
    )
    validate_product(product)
    for name, description in PRODUCT_DESCRIPTIONS.items():
        product = product.withMetadata(name, {"comment": description})
    return product_table(warehouse).replace(product)


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return the type, description and completeness of each column in the published product."""
    product = product_table(warehouse).read()
    entries = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(column.name).alias("column_name"),
            F.lit(_TYPE_NAMES[column.dataType]).alias("data_type"),
            F.lit(column.metadata["comment"]).alias("description"),
            F.count("*").alias("total_rows"),
            F.count(column.name).alias("filled_rows"),
            F.min(column.name).cast("string").alias("example"),
        )
        for position, column in enumerate(product.schema, start=1)
    ]
    return product.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
