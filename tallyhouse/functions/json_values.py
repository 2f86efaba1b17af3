"""Strict parsing of schemaless JSON using Spark's variant type.

A struct schema cannot distinguish a missing field from an explicit null, and it coerces numbers
to strings in string fields. A variant preserves both distinctions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import is_variant_null, schema_of_variant, trim, when

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.values import first_matching_label


def is_blank(line: ColumnOrName) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def parse_json_object(value: Column) -> Column:
    """Return a JSON object as a map of its fields, or null for other types."""
    return value.try_cast("map<string, variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return value.try_cast("array<variant>")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def int_value(value: Column) -> Column:
    """Return the value of a JSON integer that fits in 32 bits, or null otherwise."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def is_missing_or_null(value: Column) -> Column:
    """Check whether the field is missing or an explicit JSON null."""
    return value.isNull() | is_variant_null(value)


def json_type(value: ColumnOrName) -> Column:
    """Return the type: ``object``, ``array``, ``null``, ``string``, ``boolean`` or ``number``."""
    value = as_column(value)
    scalar_type = schema_of_variant(value)
    return first_matching_label(
        object=parse_json_object(value).isNotNull(),
        array=elements(value).isNotNull(),
        null=is_variant_null(value),
        string=scalar_type == "STRING",
        boolean=scalar_type == "BOOLEAN",
        number=value.isNotNull(),
    )
