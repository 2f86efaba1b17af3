"""Entry points that run the data quality reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.events import preview_documents
from tallyhouse.plans.facts import PUSH
from tallyhouse.quality import coverage, documents, lines, names, readings
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse


def preview_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deterministic sample document to verify that the event source is readable."""
    return preview_documents(Dataset(spark, data_dir).documents)


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the documents rejected by the hourly load and return them with the reason."""
    history = Dataset(spark, data_dir).documents
    rejects = documents.quarantine_hourly_rejects(history, Warehouse.fresh(spark))
    return rejects.selectExpr("seq", "type AS event_type", "created_at", "reason")


def upsert_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which push keys an upsert would insert, update, rewrite unchanged or not touch."""
    dataset = Dataset(spark, data_dir)
    return documents.preview_upsert(dataset.slim_documents, dataset.pushes, PUSH)


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact keys shared by distinct events and the commit count lost to deduplication."""
    return documents.find_key_collisions(Dataset(spark, data_dir).slim_documents)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving documents per hour to show which hours need reprocessing."""
    return documents.count_late_arrivals(Dataset(spark, data_dir).slim_documents)


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long the hourly run must wait to receive a given percentage of its documents."""
    return documents.compute_arrival_delays(Dataset(spark, data_dir).slim_documents)


def audit_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw line against the strict loading rules."""
    return lines.audit_lines(Dataset(spark, data_dir).lines)


def event_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types found in the raw lines for each event type."""
    return lines.build_field_inventory(Dataset(spark, data_dir).lines)


def unloaded_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges missing from the fact tables."""
    return coverage.find_missing_hours(Dataset(spark, data_dir).facts)


def low_volume_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with under half their typical row count, which may indicate a partial load."""
    return coverage.find_low_volume_hours(Dataset(spark, data_dir).facts)


def mart_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two published marts have matching daily push and commit totals."""
    dataset = Dataset(spark, data_dir)
    return coverage.compare_mart_totals(dataset.user_days, dataset.repository_days)


def stale_mart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published marts against the fact tables, per day."""
    dataset = Dataset(spark, data_dir)
    return coverage.reconcile_marts(
        dataset.facts, dataset.user_days, dataset.repository_days
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and repositories whose mart rows are split across near-duplicate names."""
    return names.find_name_variants(Dataset(spark, data_dir).facts)


def sensor_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings kept or dropped during cleaning, by room and reason."""
    return readings.audit_readings(Dataset(spark, data_dir).readings)
