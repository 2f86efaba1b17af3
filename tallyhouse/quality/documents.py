"""Ingestion quality checks: rejected documents, upsert previews, key collisions and late data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by, struct, when

from tallyhouse.functions.times import day_of, hour_start, minutes, seconds_between
from tallyhouse.functions.values import first_matching_label
from tallyhouse.operators.percentiles import count_values, percentile_table
from tallyhouse.periods import HISTORY_START, Hours
from tallyhouse.plans.events import (
    get_hourly_rejects,
    filter_by_kinds,
    get_valid_events,
    get_timestamped_events,
)
from tallyhouse.plans.facts import PUSH, FactKind
from tallyhouse.warehouse import Warehouse, layout
from tallyhouse.warehouse.layout import FACT_KEY


def quarantine_hourly_rejects(
    documents: DataFrame, warehouse: Warehouse, start: datetime = HISTORY_START
) -> DataFrame:
    """Quarantine the full documents rejected by the hourly load and return the written batch."""
    quarantine = warehouse.open(layout.REJECTED_DOCUMENTS)
    batch_id = f"hourly-{Hours(start).label}"
    quarantine.write_batch(batch_id, get_hourly_rejects(documents, start))
    return quarantine.read_batch(batch_id)


def preview_upsert(
    documents: DataFrame, existing_df: DataFrame, kind: FactKind
) -> DataFrame:
    """Dry-run an upsert, returning the ``outcome`` and the old and new values for each key."""

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*FACT_KEY, struct(*kind.values).alias(side))

    old, new = col("old"), col("new")
    # Struct equality is null-safe per field: nulls equal each other, but not '' or 0.
    outcome = first_matching_label(
        insert=old.isNull(), kept=new.isNull(), same=old == new
    )
    value_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in kind.values
        for side in ("old", "new")
    ]
    return (
        pack_values(existing_df, "old")
        .join(
            pack_values(kind.facts(get_valid_events(documents)), "new"),
            list(FACT_KEY),
            "full",
        )
        .select(*FACT_KEY, outcome.otherwise("update").alias("outcome"), *value_columns)
    )


def find_key_collisions(documents: DataFrame) -> DataFrame:
    """Return the fact keys shared by distinct events and the commit count lost to deduplication.

    Documents with the same ``event_id`` are duplicate deliveries; each null ID is a distinct event.
    """
    key_columns = ["event_type", *FACT_KEY]
    events = (
        get_valid_events(documents, "event_id")
        .groupBy(
            *key_columns,
            "event_id",
            when(isnull("event_id"), col("seq")).alias("anonymous"),
        )
        .agg(
            count("*").alias("documents"),
            F.max("seq").alias("seq"),
            max_by("commit_count", "seq").alias("commits"),
        )
    )
    lost_commits = F.sum("commits") - max_by("commits", "seq")
    return (
        events.groupBy(*key_columns)
        .agg(
            F.sum("documents").alias("documents"),
            count("*").alias("distinct_events"),
            F.max("seq").alias("winner_seq"),
            when(col("event_type") == PUSH.event_type, lost_commits).alias(
                "lost_commits"
            ),
        )
        .filter(col("distinct_events") > 1)
    )


def count_late_arrivals(documents: DataFrame) -> DataFrame:
    """Count documents that arrived after the hourly or daily cutoff, per event type and hour."""
    received_at = col("received_at")
    return (
        get_timestamped_events(filter_by_kinds(documents), "received_at")
        .withColumn("hour_start", hour_start("created_at"))
        .groupBy("event_type", "hour_start")
        .agg(
            count("*").alias("documents"),
            count_if(received_at >= col("hour_start") + minutes(60)).alias(
                "missed_hour"
            ),
            count_if(day_of(received_at) > day_of("created_at")).alias("missed_day"),
            count_if(received_at.isNull()).alias("unknown_arrival"),
            F.max(seconds_between("created_at", received_at)).alias(
                "max_delay_seconds"
            ),
        )
    )


def compute_arrival_delays(
    documents: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles, showing how long a run must wait for late data."""
    delay = seconds_between("created_at", "received_at").alias("delay_seconds")
    delays_df = get_timestamped_events(
        filter_by_kinds(documents), "received_at"
    ).select(delay)
    percentiles_df = percentile_table(
        count_values(delays_df, [], "delay_seconds"), "delay_seconds", percentiles
    )
    return percentiles_df.withColumnRenamed("weight", "documents")
