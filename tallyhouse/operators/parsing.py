"""Helpers that parse text only once per row.

Catalyst inlines a column's expression into every filter on that column, so parsing and then
filtering out the failures would parse each row at least twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

# Accept only standard JSON, with numbers and strings of any length. The parser is recursive, so
# nesting depth is capped well below what would overflow an executor's stack.
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": "1500",
}


def with_parsed(df: DataFrame, output_column: str, parse_expr: Column) -> DataFrame:
    """Set ``output_column`` to ``parse_expr``, using a generator to block predicate pushdown."""
    return df.withColumn(output_column, explode(array(parse_expr)))


def with_json_object(
    df: DataFrame, json_column: str, output_column: str, schema: DataType
) -> DataFrame:
    """Parse ``json_column`` into a struct or map of ``schema``, or null if not one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash as a checksum. The checksum is the second element
    only if the text is exactly one value.

    For duplicate keys, the last value is used. Spark supports this only through a session setting
    that is read at execution time, so this function enables it and does not restore it. Spark's
    parser rejects keys over 50,000 characters and nesting beyond the ``PARSER_OPTIONS`` limit.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    checksum = xxhash64(json_column)
    wrapped_json = concat(
        lit("["), json_column, lit(","), checksum.cast("string"), lit("]")
    )
    is_single_value = get("_sealed", 1).try_cast("long") == checksum
    json_object = try_variant_get(get("_sealed", 0), "$", schema.simpleString())
    parsed = df.withColumn(
        "_sealed", from_json(wrapped_json, "array<variant>", PARSER_OPTIONS)
    )
    return parsed.withColumn(output_column, when(is_single_value, json_object)).drop(
        "_sealed"
    )
