"""Data quality audit of the temperature readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from tallyhouse.functions.times import parse_day_first_date
from tallyhouse.functions.values import first_matching_label
from tallyhouse.plans.sensors import INDOOR, compute_temperature_band


def audit_readings(readings: DataFrame) -> DataFrame:
    """Count readings by room and cleaning outcome (kept or drop reason), with the outlier bounds."""
    temp = col("temp")
    temp_type = readings.schema["temp"].dataType
    low, high = (
        lit(bound).cast(temp_type) for bound in compute_temperature_band(readings)
    )
    outcome = first_matching_label(
        not_indoor=~col("out_in").eqNullSafe(INDOOR),
        no_temp=temp.isNull(),
        below_band=temp < low,
        above_band=temp > high,
        kept_undated=isnull("noted_date"),
        kept=parse_day_first_date("noted_date").isNotNull(),
    ).otherwise("bad_date")
    return (
        readings.groupBy("room_id", outcome.alias("outcome"))
        .agg(count("*").alias("readings"))
        .withColumns({"low": low, "high": high})
    )
