"""Classify readings as indoor or outdoor to recover those with a missing or malformed label."""

from datetime import date
from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, hour, isnotnull, sin, weekofyear, when

from tallyhouse.functions.times import parse_day_first_time
from tallyhouse.functions.values import coalesce_zero
from tallyhouse.learning.logistic import fit_probability
from tallyhouse.plans.sensors import INDOOR, OUTDOOR, filter_valid_dates

# Degrees Celsius. Values outside this range are sensor faults, which occur indoors and outdoors.
SENSOR_OPERATING_RANGE = (-35, 60)
ROOM_TEMPERATURE = 20


def classify_placement(readings: DataFrame, cutoff: date) -> DataFrame:
    """Classify readings on or after ``cutoff`` with a model trained on earlier labelled readings.

    The model is fitted to counts per week, hour, temperature and label, so its cost does not grow
    with the number of readings.
    """
    valid_readings = filter_valid_dates(readings.filter(isnotnull("temp"))).withColumns(
        {
            "week": weekofyear("noted_date_dt"),
            "hour": hour(parse_day_first_time("noted_date")),
        }
    )
    day = col("noted_date_dt")
    label = col("out_in")
    examples = valid_readings.filter((day < cutoff) & label.isin(INDOOR, OUTDOOR))
    example_counts = examples.groupBy("week", "hour", "temp", "out_in").count()
    probability = fit_probability(
        example_counts, _features(), label == INDOOR, col("count")
    )
    predicted = when(col("indoor_probability") >= 0.5, INDOOR).otherwise(OUTDOOR)
    return (
        valid_readings.filter(day >= cutoff)
        .select(*readings.columns, probability.alias("indoor_probability"))
        .withColumn("predicted", predicted)
    )


def _features() -> list[Column]:
    """Build quadratic temperature terms and their interactions with cyclical week and hour terms.

    Indoor readings stay within a narrow range, and outdoor readings fall on both sides of it.
    """
    week_angle = col("week") * (tau / 52)
    hour_angle = col("hour") * (tau / 24)
    harmonics = [
        coalesce_zero(fn(angle))
        for angle in (week_angle, hour_angle)
        for fn in (sin, cos)
    ]
    is_in_range = col("temp").between(*SENSOR_OPERATING_RANGE).cast("double")
    scaled_temp = is_in_range * (col("temp").cast("double") - ROOM_TEMPERATURE) / 10
    temp_terms = [is_in_range, scaled_temp, scaled_temp * scaled_temp]
    return temp_terms + [
        term * harmonic for term in temp_terms for harmonic in harmonics
    ]
