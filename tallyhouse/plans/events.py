"""Flatten nested event documents and validate them for loading.

There are two validation policies. The hourly load is all-or-nothing: one invalid document rejects
the entire hour for its event type, so an hour is never silently incomplete. Late batches and
streams never see a complete hour, so they load every valid document and quarantine the rest.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from tallyhouse.functions.times import hour_start, parse_event_time, time_literal
from tallyhouse.functions.values import branch_name, first_matching_label, list_length
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.parsing import with_parsed
from tallyhouse.periods import ALL_HISTORY, HISTORY_START, Hours
from tallyhouse.plans.facts import FACT_KINDS, FactKind
from tallyhouse.runtime.scratch import materialize

HOUR_KEY = ["event_type", "hour_start"]
LOADED, FAILED = "loaded", "failed"


def filter_by_kinds(
    documents: DataFrame, kinds: Sequence[FactKind] = FACT_KINDS
) -> DataFrame:
    return documents.filter(col("type").isin([kind.event_type for kind in kinds]))


def missing_field_reason() -> Column:
    """Return ``no_actor``, ``no_repo`` or ``no_payload`` for the first missing field, else null."""
    return first_matching_label(
        no_actor=isnull("actor.login"),
        no_repo=isnull("repo.name"),
        no_payload=isnull("payload"),
    )


def rejection_reason(start: datetime | None = None) -> Column:
    """Return the reason a document cannot be loaded as a fact, or null if it is valid."""
    timestamp = parse_event_time("created_at")
    time_error = first_matching_label(
        no_time=isnull("created_at"), bad_time=timestamp.isNull()
    )
    if start is not None:
        time_error = time_error.when(timestamp < time_literal(start), "before_start")
    return coalesce(time_error, missing_field_reason())


def flatten(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten each document into the columns of both fact tables, plus any ``extra_cols``."""
    flattened = documents.select(
        "seq",
        col("type").alias("event_type"),
        "created_at",
        col("actor.login").alias("actor"),
        col("repo.name").alias("repo"),
        branch_name("payload.ref").alias("ref"),
        list_length("payload.commits").alias("commit_count"),
        col("payload.number").alias("pr_number"),
        "payload.action",
        *extra_cols,
    )
    return with_parsed(flattened, "created_at", parse_event_time("created_at"))


def get_timestamped_events(
    documents: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return flattened events for the documents that have a valid timestamp."""
    return flatten(documents, *extra_cols).filter(isnotnull("created_at"))


def get_valid_events(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return flattened events for the valid push and pull request documents."""
    return get_timestamped_events(
        filter_by_kinds(documents).filter(missing_field_reason().isNull()), *extra_cols
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Validate push and pull request documents in a single pass.

    Split the result with :func:`taken` and :func:`get_rejected_documents`. Only rejected rows
    retain the full document, which keeps the result narrow.
    """
    validated = filter_by_kinds(documents).withColumn("reason", rejection_reason())
    rejected = when(col("reason").isNotNull(), struct(*validated.columns))
    return flatten(validated, rejected.alias("rejected"))


def taken(validated: DataFrame) -> DataFrame:
    return validated.filter(isnull("rejected.reason")).drop("rejected")


def get_rejected_documents(validated: DataFrame) -> DataFrame:
    return validated.filter(isnotnull("rejected.reason")).select("rejected.*")


def get_events_in_hours(
    documents: DataFrame,
    hours: Hours = ALL_HISTORY,
    kinds: Sequence[FactKind] = FACT_KINDS,
) -> DataFrame:
    """Return the flattened events in ``hours``, with ``hour_start`` and an ``is_broken`` flag."""
    filtered = filter_by_kinds(documents, kinds).filter(
        hours.cover_text(col("created_at"))
    )
    events = get_timestamped_events(
        filtered, missing_field_reason().isNotNull().alias("is_broken")
    )
    return events.withColumn("hour_start", hour_start("created_at"))


def compute_hour_outcomes(events: DataFrame) -> DataFrame:
    """Compute ``documents`` and ``broken`` counts and a load ``status`` per event type and hour."""
    counts = events.groupBy(*HOUR_KEY).agg(
        count("*").alias("documents"), count_if("is_broken").alias("broken")
    )
    return counts.withColumn(
        "status", when(col("broken") > 0, FAILED).otherwise(LOADED)
    )


def get_failed_hours(events: DataFrame) -> DataFrame:
    """Return the (type, hour) pairs with an invalid event, materialized for cheap size checks."""
    return materialize(events.filter("is_broken").select(*HOUR_KEY).distinct())


def exclude_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Drop the events whose type and hour appear in ``hours``."""
    return events.join(
        broadcast_if_small(hours.select(*HOUR_KEY)), HOUR_KEY, "left_anti"
    )


def filter_to_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Keep only the events whose type and hour appear in ``hours``."""
    return events.join(
        broadcast_if_small(hours.select(*HOUR_KEY)), HOUR_KEY, "left_semi"
    )


def get_hourly_facts(documents: DataFrame, kind: FactKind, hours: Hours) -> DataFrame:
    """Return the deduplicated facts for the hourly load, excluding failed hours."""
    events = get_events_in_hours(documents, hours, [kind])
    return kind.facts(exclude_hours(events, get_failed_hours(events)))


def get_hourly_rejects(
    documents: DataFrame, start: datetime = HISTORY_START
) -> DataFrame:
    """Return the full documents rejected by the hourly load, each with its ``reason``."""
    failed_hours = broadcast_if_small(
        get_failed_hours(get_events_in_hours(documents, Hours(start)))
    )
    same_hour = hour_start(parse_event_time("created_at")) == col("hour_start")
    reason = coalesce(
        rejection_reason(start), when(isnotnull("hour_start"), "failed_hour")
    )
    return (
        filter_by_kinds(documents)
        .join(failed_hours, (col("type") == col("event_type")) & same_hour, "left")
        .select(*documents.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def select_envelopes(documents: DataFrame) -> DataFrame:
    """Select the unparsed fields common to all event types."""
    return documents.selectExpr(
        "seq",
        "type AS event_type",
        "created_at",
        "actor.login AS actor",
        "repo.name AS repo",
    )


def preview_documents(documents: DataFrame, limit: int = 1) -> DataFrame:
    """Return the first envelopes by ``seq`` as a deterministic preview of the source."""
    return select_envelopes(documents).orderBy("seq").limit(limit)
