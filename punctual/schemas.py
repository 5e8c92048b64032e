"""Column lists, schemas and schema validation for the warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Minutes of arrival delay that the carrier attributes to each of the five causes.
CAUSE_DELAYS = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Source CSV columns, in file order.
FLIGHT_COLUMNS = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "distance",
    *CAUSE_DELAYS,
)

# CSV header name and bronze column name of the empty trailing column in most source files.
JUNK_HEADER = "unnamed: 27"
JUNK_COLUMN = "unnamed_27"

NUMBER_COLUMNS = ("dep_delay", "arr_delay", "cancelled", "diverted", *CAUSE_DELAYS)

ROUTE = ("origin", "dest")
SERVICE = ("op_carrier", "op_carrier_fl_num", *ROUTE)
FLIGHT_KEY = ("fl_date", *SERVICE)
MONTH = ("flight_year", "flight_month")
CARRIER_MONTH = (*MONTH, "op_carrier")
ROUTE_YEAR = ("flight_year", *ROUTE)

_RAW_TYPES = dict.fromkeys(FLIGHT_COLUMNS, STRING)
_SILVER_TYPES = _RAW_TYPES | {"fl_date": DATE} | dict.fromkeys(NUMBER_COLUMNS, DOUBLE)
_LINEAGE_TYPES = {"_source_file": STRING, "_ingested_at": TIMESTAMP}

BRONZE = schema_of(**_RAW_TYPES, **{JUNK_COLUMN: STRING}, **_LINEAGE_TYPES)
SILVER = schema_of(**_SILVER_TYPES, **_LINEAGE_TYPES, _transformed_at=TIMESTAMP)
QUARANTINE = schema_of(**_RAW_TYPES, **_LINEAGE_TYPES, bad_columns=STRING)

# The values reported for a flight, with their source file and transformation timestamp.
REPORTED_COLUMNS = ("dep_delay", "arr_delay", "cancelled", "diverted")
REPORT = StructType(
    [
        SILVER[name]
        for name in (*FLIGHT_KEY, *REPORTED_COLUMNS, "_source_file", "_transformed_at")
    ]
)

FILE_LOG = schema_of(file_name=STRING, processed_at=TIMESTAMP)

# Landing area schemas: file listing, file contents and file notification messages.
LISTING = schema_of(
    file_id=BIGINT,
    source_path=STRING,
    file_name=STRING,
    file_size=BIGINT,
    modified_at=TIMESTAMP,
    listed_at=TIMESTAMP,
)
LINES = schema_of(file_id=BIGINT, line_no=BIGINT, line_text=STRING)
MESSAGES = schema_of(msg_offset=BIGINT, msg_time=TIMESTAMP, payload=STRING)


class SchemaError(ValueError):
    """Raised when a table lacks the columns or types that a job requires."""

    def __init__(self, dataset_name: str, differences: list[str]):
        super().__init__(f"{dataset_name}: {'; '.join(differences)}")
        self.differences = differences


def find_column_mismatches(
    actual: StructType, expected: Iterable[StructField]
) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    differences = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            differences.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            differences.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return differences


def schema_differences(actual: StructType, expected: StructType) -> list[str]:
    """Return all differences from the expected schema in column names, types and order."""
    differences = find_column_mismatches(actual, expected)
    differences += [
        f"column {name} is not expected"
        for name in actual.names
        if name not in expected.names
    ]
    common_columns = [name for name in actual.names if name in expected.names]
    if common_columns != [name for name in expected.names if name in common_columns]:
        differences.append(f"columns are out of order: {', '.join(common_columns)}")
    return differences


def require_silver_columns(flights_df: DataFrame, columns: Iterable[str]) -> None:
    """Raise SchemaError unless the given columns exist with their silver types."""
    differences = find_column_mismatches(
        flights_df.schema, [SILVER[name] for name in columns]
    )
    if differences:
        raise SchemaError("silver flights", differences)
