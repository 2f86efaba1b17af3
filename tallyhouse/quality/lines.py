"""Validation and schema profiling of raw JSON lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    map_entries,
    struct,
    transform,
)

from tallyhouse.functions.json_values import json_type, parse_json_object
from tallyhouse.plans.lines import (
    violates_strict_rules,
    verdict,
    with_envelope,
    with_fields,
)
from tallyhouse.schemas import JSON_OBJECT


def audit_lines(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with a ``verdict`` column holding its strict validation result."""
    strict_verdict = verdict(violates_strict_rules())
    return with_envelope(lines).select(
        *lines.drop("line").columns, strict_verdict.alias("verdict")
    )


def build_field_inventory(lines: DataFrame) -> DataFrame:
    """Count lines by event type, field path and JSON type, up to two levels deep."""

    def describe_field(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), json_type(value).alias("json_type"))

    def describe_field_and_children(parent: Column) -> Column:
        child_fields = transform(
            coalesce(map_entries(parse_json_object(parent["value"])), array()),
            lambda child: describe_field(
                concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        return concat(
            array(describe_field(parent["key"], parent["value"])), child_fields
        )

    # The key "a.b" and the field "b" nested in "a" share a path; deduplicate to count the line once.
    fields = array_distinct(
        flatten(transform(map_entries("fields"), describe_field_and_children))
    )
    return (
        with_fields(lines, JSON_OBJECT)
        .select("line_id", "event_type", inline(fields))
        .groupBy("event_type", "path", "json_type")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
