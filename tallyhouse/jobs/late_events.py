"""Upsert late-arriving documents into the facts and rebuild only the affected mart partitions."""

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions.times import day_of
from tallyhouse.jobs.daily_marts import publish_marts
from tallyhouse.jobs.fact_tables import FactTables
from tallyhouse.periods import Days
from tallyhouse.plans.events import get_rejected_documents, taken, validate_documents
from tallyhouse.runtime.parallel import run_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.sources import Source
from tallyhouse.warehouse import Warehouse, layout
from tallyhouse.warehouse.tables import TableSpec


def load_late_documents(
    source: Source, warehouse: Warehouse
) -> dict[TableSpec, DataFrame]:
    """Upsert valid documents, quarantine invalid ones, then refresh and return the marts.

    Affected days are recorded before the facts change and cleared after both marts are published,
    so after an interruption the next run refreshes them even if its input is different.
    """
    spark = warehouse.spark
    pending_days = warehouse.open(layout.DAYS_TO_REFRESH)
    with ScratchSpace(spark, "late-events") as scratch:

        def stage_events() -> DataFrame:
            validated = scratch.keep(
                validate_documents(source.read(spark, schemas.DOCUMENT))
            )
            warehouse.open(layout.REJECTED_DOCUMENTS).add(
                get_rejected_documents(validated)
            )
            events = taken(validated)
            pending_days.append(
                events.select(day_of("created_at").alias("event_date")).distinct()
            )
            return events

        tables, events = run_parallel(
            spark, lambda: FactTables(warehouse), stage_events
        )
        tables.upsert(events)

    marts = publish_marts(tables.read(), warehouse, Days.found_in(pending_days.read()))
    pending_days.clear()
    return marts
