"""Per-room temperature analytics. Medians are exact and use the lower middle value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    regr_slope,
    sequence,
    trunc,
    when,
)

from tallyhouse.functions import times
from tallyhouse.functions.values import max_where, coalesce_zero
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordered import find_day_streaks
from tallyhouse.operators.percentiles import (
    TRIM_BAND,
    count_values,
    percentiles,
    with_percentiles,
)
from tallyhouse.plans.sensors import (
    EXTREME_DAY_COUNT,
    INDOOR,
    OUTDOOR,
    filter_valid_dates,
    extreme_days,
)
from tallyhouse.runtime.scratch import materialize

ROOM_DAY_KEY = ["room_id", "noted_date_dt"]


def find_extreme_days_by_room(
    readings: DataFrame, k: int = EXTREME_DAY_COUNT
) -> DataFrame:
    """Return the ``k`` coldest and hottest indoor days per room and year.

    Outliers are trimmed using a percentile band computed from all of the room's readings.
    """
    indoor_date = when(
        col("out_in") == INDOOR, times.parse_day_first_date("noted_date")
    )
    room_readings = readings.filter(isnotnull("room_id")).withColumn(
        "noted_date_dt", indoor_date
    )
    trimmed_counts = (
        with_percentiles(
            count_values(room_readings, ROOM_DAY_KEY, "temp"),
            ["room_id"],
            "temp",
            TRIM_BAND,
        )
        .filter(col("temp").between(col("low"), col("high")))
        .filter(isnotnull("noted_date_dt"))
    )
    return extreme_days(trimmed_counts, ["room_id"], k)


def compare_indoor_outdoor(readings: DataFrame) -> DataFrame:
    """Return indoor and outdoor reading counts and medians per room and day.

    ``gap`` is the indoor median minus the outdoor median.
    """
    locations = [
        ("indoor", col("out_in") == INDOOR),
        ("outdoor", col("out_in") == OUTDOOR),
    ]
    counts = [
        coalesce_zero(max_where(cond, "weight")).alias(f"{name}_readings")
        for name, cond in locations
    ]
    medians = [
        max_where(cond, "median").alias(f"{name}_median") for name, cond in locations
    ]
    return (
        _compute_daily_medians(readings, [INDOOR, OUTDOOR])
        .groupBy(*ROOM_DAY_KEY)
        .agg(*counts, *medians)
        .withColumn("gap", col("indoor_median").cast("long") - col("outdoor_median"))
    )


def estimate_insulation(readings: DataFrame) -> DataFrame:
    """Regress each room's daily indoor median on its daily outdoor median.

    ``coupling`` is the least-squares slope: near 0 for a well insulated or heated room, near 1
    for an uninsulated one, and null if the outdoor median is constant.
    """
    return (
        compare_indoor_outdoor(readings)
        .filter(isnotnull("gap"))
        .groupBy("room_id")
        .agg(
            count("*").alias("days"),
            avg("gap").alias("mean_gap"),
            regr_slope("indoor_median", "outdoor_median").alias("coupling"),
        )
    )


def find_warm_spells(
    readings: DataFrame, quantile: float = 0.75, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive warm days per room.

    A day is warm if its indoor median exceeds the given ``quantile`` of the room's daily medians.
    """
    daily_medians = _compute_daily_medians(readings, [INDOOR]).withColumn(
        "weight", lit(1)
    )
    with_threshold = with_percentiles(
        daily_medians, ["room_id"], "median", {"threshold": quantile}
    )
    warm_days = with_threshold.filter(col("median") > col("threshold"))
    aggregates = [F.max("median").alias("peak"), F.min("threshold").alias("threshold")]
    return (
        find_day_streaks(warm_days, ["room_id"], "noted_date_dt", *aggregates)
        .filter(col("day_count") >= min_days)
        .withColumn("day_count", col("day_count").cast("int"))
    )


def detect_outages(readings: DataFrame, max_gap_hours: int = 48) -> DataFrame:
    """Find gaps longer than ``max_gap_hours`` between a room's temperature readings.

    Such a gap cannot fit inside a time bucket of at most that length, so only the first and last
    reading of each bucket are needed.
    """
    time_bucket = times.time_bucket_start("time", min(max_gap_hours, 24) * 60).alias(
        "slot"
    )
    room_window = Window.partitionBy("room_id").orderBy("slot")
    gap_minutes = (times.seconds_between("last_seen", "next_seen") / 60).cast("long")
    return (
        readings.dropna(subset=["room_id", "temp"])
        .select("room_id", times.parse_day_first_time("noted_date").alias("time"))
        .groupBy("room_id", time_bucket)
        .agg(F.min("time").alias("next_seen"), F.max("time").alias("slot_end"))
        .select(
            "room_id", lag("slot_end").over(room_window).alias("last_seen"), "next_seen"
        )
        .withColumn("gap_minutes", gap_minutes)
        .filter(col("gap_minutes") > max_gap_hours * 60)
    )


def interpolate_missing_days(readings: DataFrame) -> DataFrame:
    """Return each room's daily indoor medians, linearly interpolating gaps between observed days."""
    room_window = Window.partitionBy("room_id").orderBy("noted_date_dt")
    median = col("median").cast("double")
    day_offset = col("step")
    days_to_next = coalesce(
        datediff(lead("noted_date_dt").over(room_window), "noted_date_dt"), lit(1)
    )
    return (
        _compute_daily_medians(readings, [INDOOR])
        .withColumns(
            {
                "span": days_to_next,
                "rise": coalesce_zero(lead(median).over(room_window) - median),
            }
        )
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "room_id",
            date_add("noted_date_dt", day_offset).alias("noted_date_dt"),
            when(day_offset == 0, col("weight")).otherwise(0).alias("readings"),
            (median + col("rise") * day_offset / col("span")).alias("temp"),
        )
    )


def detect_anomalies(readings: DataFrame, tolerance: int = 5) -> DataFrame:
    """Return readings more than ``tolerance`` MADs from their sensor's monthly median.

    The median absolute deviation (MAD) is floored at one degree for this check. Each distinct
    temperature is evaluated once, and only the few outliers are joined back to the readings.
    """
    sensor_month_key = ["room_id", "out_in", "month"]
    valid_readings = _filter_valid_readings(readings, [INDOOR, OUTDOOR]).withColumn(
        "month", trunc("noted_date_dt", "MM")
    )
    counts = count_values(valid_readings, sensor_month_key, "temp")
    deviations = with_percentiles(
        counts, sensor_month_key, "temp", {"typical": 0.5}
    ).withColumn("distance", F.abs(col("temp").cast("long") - col("typical")))
    outliers = with_percentiles(
        deviations, sensor_month_key, "distance", {"spread": 0.5}
    ).filter(col("distance") > tolerance * greatest("spread", lit(1)))
    return valid_readings.join(
        broadcast_if_small(materialize(outliers)), [*sensor_month_key, "temp"]
    ).select(
        "reading_id", "room_id", "noted_date", "out_in", "temp", "typical", "spread"
    )


def _filter_valid_readings(readings: DataFrame, locations: Sequence[str]) -> DataFrame:
    return filter_valid_dates(
        readings.filter(isnotnull("room_id") & col("out_in").isin(list(locations)))
    )


def _compute_daily_medians(readings: DataFrame, locations: Sequence[str]) -> DataFrame:
    keys = [*ROOM_DAY_KEY, "out_in"]
    counts = count_values(_filter_valid_readings(readings, locations), keys, "temp")
    return percentiles(counts, keys, "temp", {"median": 0.5})
