"""String helpers for CSV lines, file names and column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its leading comma: either double-quoted, or everything up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since headers may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quoted commas and stripping the enclosing quotes."""
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def csv_field_count(line: Column) -> Column:
    """Count the fields that `csv_fields` would return, without building the array."""
    separator_count = F.when(
        line.contains('"'),
        F.regexp_count(F.concat(F.lit(","), line), F.lit(_FIELD)) - 1,
    ).otherwise(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))))
    return separator_count + 1


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)


def is_csv_name(file_name: Column) -> Column:
    """Return whether a landing file is auto-discovered: it must end in `.csv` (case-sensitive)."""
    return file_name.endswith(".csv")


def base_name(path: Column) -> Column:
    """Trim surrounding spaces from a path and return its last component."""
    return F.substring_index(F.trim(path), "/", -1)
