"""Temperature outlier bounds and median using Spark's approximate percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    percentile_approx,
    when,
)

from tallyhouse.operators.percentiles import TRIM_BAND

FRACTIONS = {"low": TRIM_BAND["low"], "middle": 0.5, "high": TRIM_BAND["high"]}


def estimate_temperature_bands(
    readings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the outlier bounds and median, overall and per room.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx("temp", list(FRACTIONS.values()), accuracy)
    scope = when(grouping("room_id") == 1, "all").otherwise("room")
    percentile_columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(FRACTIONS)
    )
    return (
        readings.filter(isnotnull("temp"))
        .rollup("room_id")
        .agg(
            scope.alias("scope"),
            count("*").alias("readings"),
            estimates.alias("estimates"),
        )
        .filter((col("scope") == "all") | isnotnull("room_id"))
        .select("scope", "room_id", "readings", *percentile_columns)
    )
