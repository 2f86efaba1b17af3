"""Track the current state of each pull request, handling late and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

from tallyhouse import schemas
from tallyhouse.analytics.pull_requests import (
    PULL_REQUEST_KEY,
    state_after,
    filter_state_changes,
)
from tallyhouse.functions.times import day_of
from tallyhouse.functions.values import min_where
from tallyhouse.plans.events import filter_by_kinds, get_timestamped_events
from tallyhouse.plans.facts import OPENED, PULL_REQUEST
from tallyhouse.sources import Source
from tallyhouse.streaming.runner import Progress
from tallyhouse.warehouse import Warehouse, layout


def track_pull_requests(
    source: Source, warehouse: Warehouse, progress: Progress
) -> DataFrame:
    """Upsert changes into the pull request state table and return its contents.

    The state store holds each pull request's latest change, earliest open time and originally
    assigned partition date, so each batch reads only the partitions it updates.
    """
    table = warehouse.open(layout.PULL_REQUEST_STATE)
    documents = filter_by_kinds(
        source.stream(warehouse.spark, schemas.SLIM_DOCUMENT), [PULL_REQUEST]
    )
    action = col("action")
    state_change = struct(
        col("created_at").alias("changed_at"),
        "seq",
        state_after(action).alias("state"),
        col("actor").alias("changed_by"),
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    first_seen = struct(
        current_timestamp().alias("at"), day_of("created_at").alias("event_date")
    )
    states = (
        filter_state_changes(get_timestamped_events(documents))
        .withColumn("filing", first_seen)
        .groupBy(*PULL_REQUEST_KEY)
        .agg(
            F.max(state_change).alias("latest"),
            min_where(action == OPENED, "created_at").alias("opened_at"),
            F.min("filing").alias("filing"),
        )
        .select(*PULL_REQUEST_KEY, "latest.*", "opened_at", "filing.event_date")
    )
    progress.run_kept(states, lambda _batch_name, df: table.upsert(df), "update")
    return table.read().drop("seq", "event_date")
