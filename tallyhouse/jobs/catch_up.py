"""Resumable catch-up of hourly loads, with progress tracked in a ledger table.

Each hour gets two ledger entries. The first records its counts and is written before the fact
tables change, while inserts can still be distinguished from updates. The second marks the hour as
committed. A resumed job reloads uncommitted hours and preserves their recorded counts. A committed
hour is reprocessed only if its total or broken document count has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.values import coalesce_zero
from tallyhouse.jobs.fact_tables import FactTables
from tallyhouse.jobs.hourly_load import report_failed_hours
from tallyhouse.operators.keyed import latest_by_key
from tallyhouse.periods import ALL_HISTORY, Days, Hours
from tallyhouse.plans.events import (
    HOUR_KEY,
    LOADED,
    get_events_in_hours,
    compute_hour_outcomes,
    filter_to_hours,
)
from tallyhouse.plans.facts import Facts
from tallyhouse.runtime.parallel import run_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.sources import Source
from tallyhouse.warehouse import Warehouse, layout

COUNT_COLUMNS = ["inserted", "updated"]


def catch_up(
    source: Source, warehouse: Warehouse, hours: Hours = ALL_HISTORY
) -> DataFrame:
    """Load the pending hours and return the latest ledger entries for all of ``hours``."""
    spark = warehouse.spark
    ledger = warehouse.open(layout.HOUR_LEDGER)
    documents = source.read(spark, schemas.SLIM_DOCUMENT)
    with ScratchSpace(spark, "catch-up") as scratch:

        def extract_pending() -> tuple[DataFrame, DataFrame]:
            events = scratch.keep(get_events_in_hours(documents, hours))
            pending = scratch.keep(
                _get_pending_hours(
                    compute_hour_outcomes(events),
                    _get_latest_ledger_entries(ledger.read()),
                )
            )
            report_failed_hours(pending)
            return (
                filter_to_hours(events, pending.filter(col("status") == LOADED)),
                pending,
            )

        tables, (events, pending) = run_parallel(
            spark, lambda: FactTables(warehouse), extract_pending
        )
        days = Days.found_in(pending, "hour_start")
        if days.only:
            entries = scratch.keep(
                _build_ledger_entries(
                    pending, _count_inserts_and_updates(events, tables.read(days))
                )
            )
            ledger.append(entries.withColumn("committed", lit(False)))
            tables.upsert(events)
            ledger.append(entries.withColumn("committed", lit(True)))

    latest_entries = _get_latest_ledger_entries(
        ledger.read().filter(hours.cover(col("hour_start")))
    )
    return latest_entries.drop("attempt", "committed")


def _get_latest_ledger_entries(ledger: DataFrame) -> DataFrame:
    return latest_by_key(ledger, HOUR_KEY, ["attempt", "committed"])


def _get_pending_hours(outcomes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return new, changed or uncommitted hours, with the previous ledger entry if unchanged."""
    entry = col("entry")
    unchanged = (entry["documents"] == col("documents")) & (
        entry["broken"] == col("broken")
    )
    return (
        outcomes.join(
            entries.select(*HOUR_KEY, struct("*").alias("entry")), HOUR_KEY, "left"
        )
        .filter(entry.isNull() | ~(unchanged & entry["committed"]))
        .select(
            *outcomes.columns,
            (coalesce_zero(entry["attempt"]) + 1).alias("attempt"),
            when(unchanged, entry).alias("entered"),
        )
    )


def _count_inserts_and_updates(events: DataFrame, existing_facts: Facts) -> DataFrame:
    """Count distinct new keys (inserts) and existing keys (updates) per event type and hour."""
    join_keys = ["event_type", *layout.FACT_KEY]
    existing_keys = existing_facts.tagged().select(
        *join_keys, lit(True).alias("is_stored")
    )
    return (
        events.select(*join_keys, "hour_start")
        .distinct()
        .join(existing_keys, join_keys, "left")
        .groupBy(*HOUR_KEY)
        .agg(
            count_if(isnull("is_stored")).alias("inserted"),
            count("is_stored").alias("updated"),
        )
    )


def _build_ledger_entries(pending: DataFrame, key_counts: DataFrame) -> DataFrame:
    counts = {name: coalesce(f"entered.{name}", name, lit(0)) for name in COUNT_COLUMNS}
    return (
        pending.join(key_counts, HOUR_KEY, "left").withColumns(counts).drop("entered")
    )
