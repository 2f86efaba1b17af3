"""Segment users by the volume, breadth and timing of their activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    ln,
    weekday,
)

from tallyhouse.plans.facts import Facts
from tallyhouse.runtime.scratch import materialize

SATURDAY = 5


def segment_users(facts: Facts, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's activity profile and zero-based k-means ``segment``."""
    profiles = materialize(build_user_profiles(facts))
    if profiles.drop("actor").distinct().count() < 2:
        # Spark's k-means fails on a single point.
        return profiles.withColumn("segment", lit(0))

    features = array(ln("event_count"), ln("repos"), "pr_share", "weekend_share")
    features_df = profiles.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        scaled_df
    )
    return model.transform(scaled_df).select(*profiles.columns, "segment")


def build_user_profiles(facts: Facts) -> DataFrame:
    """Compute per-user event and repository counts, and pull request and weekend event shares."""
    event_count = count("*")
    return (
        facts.activity()
        .groupBy("actor")
        .agg(
            event_count.alias("event_count"),
            count_distinct("repo").alias("repos"),
            (count_if(~col("is_push")) / event_count).alias("pr_share"),
            (count_if(weekday("event_date") >= SATURDAY) / event_count).alias(
                "weekend_share"
            ),
        )
    )
