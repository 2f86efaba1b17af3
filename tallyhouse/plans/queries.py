"""Read-only queries that compute the six warehouse tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.periods import ALL_DAYS, ALL_HISTORY, Days, Hours
from tallyhouse.plans import events, marts, sensors
from tallyhouse.plans.facts import PULL_REQUEST, PUSH
from tallyhouse.sources.dataset import Dataset


def push_events(
    spark: SparkSession, data_dir: str, hours: Hours = ALL_HISTORY
) -> DataFrame:
    """Return the push facts that the hourly load extracts from the event history."""
    return events.get_hourly_facts(Dataset(spark, data_dir).slim_documents, PUSH, hours)


def pull_request_events(
    spark: SparkSession, data_dir: str, hours: Hours = ALL_HISTORY
) -> DataFrame:
    """Return the pull request facts that the hourly load extracts from the event history."""
    return events.get_hourly_facts(
        Dataset(spark, data_dir).slim_documents, PULL_REQUEST, hours
    )


def user_activity(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return daily activity metrics for each user."""
    return marts.user_activity(Dataset(spark, data_dir).facts.on_days(days))


def repository_stats(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return daily statistics for each repository."""
    return marts.repository_stats(Dataset(spark, data_dir).facts.on_days(days))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indoor readings within the percentile band, with parsed dates."""
    readings = Dataset(spark, data_dir).readings
    return sensors.clean_readings(readings, sensors.compute_temperature_band(readings))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's five coldest and five hottest days by indoor temperature."""
    return sensors.extreme_days(clean_readings(spark, data_dir)).select(
        "noted_date_dt", "day_type"
    )
