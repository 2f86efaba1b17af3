"""Stream event documents into fact tables, marts and hourly event counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from tallyhouse import schemas
from tallyhouse.functions.times import day_of, hour_start
from tallyhouse.jobs.daily_marts import MART_PLANS
from tallyhouse.jobs.fact_tables import FactTables
from tallyhouse.plans.events import (
    get_rejected_documents,
    taken,
    get_timestamped_events,
    validate_documents,
)
from tallyhouse.plans.facts import Facts
from tallyhouse.runtime.parallel import map_parallel, run_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.sources import Source
from tallyhouse.streaming.runner import Progress
from tallyhouse.warehouse import Warehouse, layout
from tallyhouse.warehouse.tables import DailyTable, TableSpec


def ingest_documents(
    source: Source,
    warehouse: Warehouse,
    progress: Progress,
    marts: Sequence[TableSpec] = (),
) -> Facts:
    """Upsert into both fact tables, refresh the given marts and quarantine invalid documents.

    The fact tables are the only state. They store each row's ``seq``, so the row with the highest
    ``seq`` is retained regardless of arrival order. Updating a fact can lower a sum or maximum, so
    affected mart rows are recomputed from the facts rather than incremented.
    """
    spark = warehouse.spark
    fact_tables = FactTables(warehouse)
    quarantine = warehouse.open(layout.REJECTED_DOCUMENTS)
    mart_tables = [warehouse.open(mart) for mart in marts]

    def process_batch(batch_name: str, validated_df: DataFrame) -> None:
        _, affected_days = run_parallel(
            spark,
            lambda: quarantine.write_batch(
                batch_name, get_rejected_documents(validated_df)
            ),
            lambda: fact_tables.upsert(taken(validated_df), keep_newer=True),
        )
        refresh_mart = partial(
            _refresh_mart_rows, taken(validated_df), fact_tables.read(affected_days)
        )
        map_parallel(spark, refresh_mart, mart_tables)

    progress.run_kept(
        validate_documents(source.stream(spark, schemas.DOCUMENT)), process_batch
    )
    return fact_tables.read()


def _refresh_mart_rows(events: DataFrame, facts: Facts, mart: DailyTable) -> None:
    """Recompute and upsert the mart rows whose keys appear in ``events``."""
    keys = (
        events.withColumn("event_date", day_of("created_at"))
        .select(*mart.spec.key)
        .distinct()
    )
    with ScratchSpace(mart.spark, "mart-rows") as scratch:
        mart.upsert(scratch.keep(MART_PLANS[mart.spec](facts.matching(keys))))


def count_events_by_hour(
    source: Source, warehouse: Warehouse, progress: Progress
) -> DataFrame:
    """Count events by hour and type, deduplicating those that have an ``event_id``.

    The state store tracks previously seen events, and each batch appends only its hourly deltas.
    """
    increments = warehouse.open(layout.HOURLY_EVENT_INCREMENTS)
    events = get_timestamped_events(
        source.stream(warehouse.spark, schemas.SLIM_DOCUMENT), "event_id"
    )
    events = events.select("event_id", "event_type", "created_at")
    has_event_id = isnotnull("event_id")
    deduplicated_df = (
        events.filter(has_event_id).distinct().unionByName(events.filter(~has_event_id))
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        by_hour = batch_df.groupBy(
            hour_start("created_at").alias("hour_start"), "event_type"
        )
        increments.write_batch(batch_name, by_hour.agg(count("*").alias("event_count")))

    progress.run(deduplicated_df, process_batch)
    by_hour = increments.read().groupBy("hour_start", "event_type")
    return by_hour.agg(F.sum("event_count").alias("event_count"))
