"""Run the streaming jobs by replaying a data directory's tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import SLIM_DOCUMENT
from tallyhouse.streaming import documents, dumps, facts, pull_requests, sensors
from tallyhouse.streaming.replay import Replay
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.layout import REPOSITORY_STATS


def stream_ingest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed event history into the existing facts and return both fact tables."""
    with Replay(spark, data_dir) as replay:
        source = replay.source("event_history")
        warehouse = Warehouse.fresh(spark, replay.data.facts.table_rows())
        return documents.ingest_documents(source, warehouse, replay.progress).tagged()


def stream_repository_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository mart incrementally from the document stream."""
    with Replay(spark, data_dir) as replay:
        source = replay.source("event_history")
        warehouse = Warehouse.fresh(spark)
        documents.ingest_documents(
            source, warehouse, replay.progress, [REPOSITORY_STATS]
        )
        return warehouse.read(REPOSITORY_STATS)


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events by hour and type."""
    with Replay(spark, data_dir) as replay:
        source = replay.source("event_history", SLIM_DOCUMENT)
        return documents.count_events_by_hour(
            source, Warehouse.fresh(spark), replay.progress
        )


def stream_pull_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each pull request."""
    with Replay(spark, data_dir) as replay:
        source = replay.source("event_history", SLIM_DOCUMENT)
        return pull_requests.track_pull_requests(
            source, Warehouse.fresh(spark), replay.progress
        )


def stream_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump files and return each file's line counts by category."""
    with Replay(spark, data_dir) as replay:
        return dumps.land_dumps(replay.dumps(), Warehouse.fresh(spark), replay.progress)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user activity mart incrementally from the push and pull request streams."""
    with Replay(spark, data_dir) as replay:
        return facts.maintain_user_activity(
            replay.facts(), Warehouse.fresh(spark), replay.progress
        )


def stream_busy_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a repository had at least three pushes."""
    with Replay(spark, data_dir) as replay:
        pushes = replay.stream("stored_pushes")
        return facts.alert_on_busy_repositories(
            pushes, Warehouse.fresh(spark), replay.progress
        )


def stream_pushes_before_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each opened pull request to its author's pushes in the preceding hour."""
    with Replay(spark, data_dir) as replay:
        streams = replay.facts()
        return facts.match_pushes_to_openings(
            streams, Warehouse.fresh(spark), replay.progress
        )


def stream_yearly_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's coldest and hottest indoor days from streamed sensor readings."""
    with Replay(spark, data_dir) as replay:
        readings = replay.stream("sensor_readings")
        return sensors.maintain_extreme_days(
            readings, Warehouse.fresh(spark), replay.progress
        )
