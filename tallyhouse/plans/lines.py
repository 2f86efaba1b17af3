"""Parse JSON lines into flattened events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, struct, when
from pyspark.sql.types import DataType

from tallyhouse import schemas
from tallyhouse.functions.json_values import (
    elements,
    is_missing_or_null,
    int_value,
    is_blank,
    string_value,
)
from tallyhouse.functions.times import hour_start, parse_event_time
from tallyhouse.functions.values import (
    branch_name,
    first_matching_label,
    list_length,
    coalesce_empty,
)
from tallyhouse.operators.parsing import with_json_object, with_parsed
from tallyhouse.periods import Hours
from tallyhouse.plans.facts import FACT_TYPES, PUSH

OK = "ok"

# Lines with these verdicts need no repair: they are valid or have nothing to load.
NON_ERROR_VERDICTS = [OK, "blank", "other_type"]

PAYLOAD_READERS = {
    "ref": string_value,
    "commits": elements,
    "number": int_value,
    "action": string_value,
}


def with_fields(
    lines: DataFrame, schema: DataType = schemas.JSON_DOCUMENT
) -> DataFrame:
    """Add ``fields`` (the line's parsed JSON object, or null) and ``event_type``."""
    parsed = with_json_object(lines, "line", "fields", schema)
    return parsed.withColumn("event_type", string_value(col("fields")["type"]))


def with_envelope(lines: DataFrame) -> DataFrame:
    """Add the fields common to all events. Each is null if it is missing or of the wrong type."""
    fields = col("fields")
    return with_fields(lines).withColumns(
        {
            "created_at": parse_event_time(string_value(fields["created_at"])),
            "actor": string_value(fields["actor"]["login"]),
            "repo": string_value(fields["repo"]["name"]),
            "payload": fields["payload"],
        }
    )


def verdict(is_payload_invalid: Column) -> Column:
    """Return the first check that a line from :func:`with_envelope` fails, or ``ok``."""
    return first_matching_label(
        blank=is_blank("line"),
        not_an_object=isnull("fields"),
        other_type=~coalesce_empty("event_type").isin(FACT_TYPES),
        bad_time=isnull("created_at"),
        bad_key=isnull("actor") | isnull("repo"),
        bad_payload=isnull("payload") | is_payload_invalid,
    ).otherwise(OK)


def is_mistyped(raw_value: Column, typed_value: Column) -> Column:
    """Check whether a JSON field has a non-null value of the wrong type."""
    return ~is_missing_or_null(raw_value) & typed_value.isNull()


def violates_strict_rules() -> Column:
    """Flag payloads that fail the strict rules, which distinguish missing from explicit null.

    For a push, ``ref`` may be omitted but must not be null. For a pull request, ``action`` and
    ``number`` may be null but must be present.
    """
    payload = col("payload")
    ref, commits = payload["ref"], payload["commits"]
    invalid_ref = ref.isNotNull() & string_value(ref).isNull()
    invalid_push = invalid_ref | is_mistyped(commits, elements(commits))
    invalid_pr = payload["action"].isNull() | payload["number"].isNull()
    return when(col("event_type") == PUSH.event_type, invalid_push).otherwise(
        invalid_pr
    )


def parse_line_events(lines: DataFrame) -> DataFrame:
    """Parse each line into a flattened event and ``verdict``, keeping raw text only for errors."""
    validated = _with_payload(lines).withColumn(
        "verdict", verdict(_any_mistyped(*PAYLOAD_READERS))
    )
    invalid_line = when(~col("verdict").isin(NON_ERROR_VERDICTS), col("line")).alias(
        "line"
    )
    return validated.select(
        *_flat_event_columns(), "verdict", "file_name", invalid_line
    )


def parse_strict_events(lines: DataFrame, hours: Hours) -> DataFrame:
    """Like :func:`~tallyhouse.plans.events.get_events_in_hours`, for strictly validated lines.

    A pull request's ``action`` and ``number`` are also type-checked. ``line_id`` becomes ``seq``.
    """
    is_push = col("event_type") == PUSH.event_type
    is_payload_invalid = violates_strict_rules() | (
        ~is_push & _any_mistyped("action", "number")
    )
    event = struct(
        col("line_id").alias("seq"),
        *_flat_event_columns(),
        (verdict(is_payload_invalid) != OK).alias("is_broken"),
        hour_start("created_at").alias("hour_start"),
    )
    events = with_parsed(_with_payload(lines), "event", event).select("event.*")
    return events.filter(
        col("event_type").isin(FACT_TYPES) & hours.cover(col("created_at"))
    )


def _with_payload(lines: DataFrame) -> DataFrame:
    typed_cols = {
        name: reader(col("payload")[name]) for name, reader in PAYLOAD_READERS.items()
    }
    return with_envelope(lines).withColumns(typed_cols)


def _any_mistyped(*names: str) -> Column:
    return greatest(*(is_mistyped(col("payload")[name], col(name)) for name in names))


def _flat_event_columns() -> list[Column | str]:
    return [
        "event_type",
        "created_at",
        "actor",
        "repo",
        branch_name("ref").alias("ref"),
        list_length("commits").alias("commit_count"),
        col("number").alias("pr_number"),
        "action",
    ]
