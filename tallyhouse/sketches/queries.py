"""Entry points that run the approximate aggregations on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sketches import contributors, frequent, temperatures
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse


def approx_repository_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actors per repository across all event types."""
    return contributors.estimate_actors_per_repository(
        Dataset(spark, data_dir).documents
    )


def approx_rolling_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 7- and 28-day distinct pushers per repository from persisted daily sketches."""
    pushes = Dataset(spark, data_dir).pushes
    sketches = contributors.publish_daily_sketches(pushes, Warehouse.fresh(spark))
    return contributors.estimate_rolling_contributors(sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which repositories and actors account for at least 0.5% of the event feed."""
    return frequent.find_heavy_hitters(Dataset(spark, data_dir).documents)


def approx_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature outlier bounds and median, overall and per room."""
    return temperatures.estimate_temperature_bands(Dataset(spark, data_dir).readings)
