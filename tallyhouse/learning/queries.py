"""Run the models on a data folder. The default cutoffs hold out the last weeks of data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.automation import (
    detect_automation,
    classify_from_reviews,
    exclude_automated_accounts,
)
from tallyhouse.learning.forecast import forecast_pushes
from tallyhouse.learning.placement import classify_placement
from tallyhouse.learning.recommend import recommend
from tallyhouse.learning.retention import predict_return
from tallyhouse.learning.segments import segment_users
from tallyhouse.plans.marts import repository_stats
from tallyhouse.sources.dataset import Dataset


def recommend_repositories(
    spark: SparkSession, data_dir: str, cutoff: date = date(2015, 2, 15)
) -> DataFrame:
    """Recommend ten repositories per user that they have not interacted with yet."""
    return recommend(Dataset(spark, data_dir).facts, cutoff)


def predict_contributor_return(
    spark: SparkSession, data_dir: str, cutoff: date = date(2015, 2, 15)
) -> DataFrame:
    """Predict the probability that each user is active again within two weeks."""
    return predict_return(Dataset(spark, data_dir).facts, cutoff)


def forecast_repository_pushes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2015, 2, 22)
) -> DataFrame:
    """Forecast each repository's push count for the next week."""
    return forecast_pushes(Dataset(spark, data_dir).pushes, cutoff)


def segment_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by activity volume, breadth and timing."""
    return segment_users(Dataset(spark, data_dir).facts)


def classify_sensor_placement(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 1, 1)
) -> DataFrame:
    """Classify each reading on or after ``cutoff`` as indoor or outdoor."""
    return classify_placement(Dataset(spark, data_dir).readings, cutoff)


def detect_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account and flag those that appear automated."""
    return detect_automation(Dataset(spark, data_dir).facts)


def classify_reported_accounts(
    spark: SparkSession, data_dir: str, cutoff: date = date(2015, 3, 16)
) -> DataFrame:
    """Predict each reported account's automation probability from earlier moderator reviews."""
    data = Dataset(spark, data_dir)
    return classify_from_reviews(
        data.table("reported_events"), data.table("account_reviews"), cutoff
    )


def human_repository_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository mart with automated accounts excluded."""
    return repository_stats(exclude_automated_accounts(Dataset(spark, data_dir).facts))
