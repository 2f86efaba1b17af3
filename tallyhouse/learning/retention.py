"""Predict user retention from recent activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
)

from tallyhouse.functions.times import seconds_between, time_literal
from tallyhouse.functions.values import max_where
from tallyhouse.learning.logistic import fit_probability
from tallyhouse.periods import ONE_DAY, Days
from tallyhouse.plans.facts import Facts


def predict_return(facts: Facts, cutoff: date, horizon_days: int = 14) -> DataFrame:
    """Predict the ``probability`` that each user seen before ``cutoff`` is active in the horizon.

    The model is trained on recency and frequency features, with labels from the last horizon before
    the cutoff. The output column ``returned`` is the actual outcome and is not used in training.
    """
    features = [
        log1p(name) for name in ("idle_days", "days_in_fortnight", "days_in_four_weeks")
    ]
    train_df = _build_labeled_features(
        facts, cutoff - timedelta(horizon_days), horizon_days
    )
    probability = fit_probability(train_df, features, col("returned"))
    return _build_labeled_features(facts, cutoff, horizon_days).select(
        "actor", "last_seen", "returned", probability.alias("probability")
    )


def _build_labeled_features(
    facts: Facts, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build each user's features as of the start of ``as_of_date``, with the ``returned`` label."""
    days_ago = datediff(lit(as_of_date), "event_date")
    idle_days = (
        seconds_between("last_seen", time_literal(as_of_date)) / ONE_DAY.total_seconds()
    )
    return (
        facts.on_days(Days(last=as_of_date + timedelta(horizon_days - 1)))
        .activity()
        .groupBy("actor", "event_date")
        .agg(F.max("created_at").alias("latest"))
        .groupBy("actor")
        .agg(
            max_where(days_ago > 0, "latest").alias("last_seen"),
            count_if(days_ago.between(1, 14)).alias("days_in_fortnight"),
            count_if(days_ago.between(1, 28)).alias("days_in_four_weeks"),
            bool_or(days_ago <= 0).alias("returned"),
        )
        .filter(isnotnull("last_seen"))
        .withColumn("idle_days", idle_days)
    )
