"""Clean temperature sensor readings and find the coldest and hottest days."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, when, year

from tallyhouse.functions.times import parse_day_first_date
from tallyhouse.operators.parsing import with_parsed
from tallyhouse.operators.percentiles import (
    TRIM_BAND,
    count_values,
    overall_percentiles,
)
from tallyhouse.operators.ranking import top_k_per_group

# Values of the source's out_in column and the report's day_type column.
INDOOR, OUTDOOR = "In", "Out"
COLDEST, HOTTEST = "min_temp_day", "max_temp_day"

EXTREME_DAY_COUNT = 5


class TemperatureBand(NamedTuple):
    """Temperature bounds for outlier filtering. Both are ``None`` if there are no readings."""

    low: float | None
    high: float | None

    def covers(self, temp: Column) -> Column:
        return temp.between(lit(self.low), lit(self.high))


def compute_temperature_band(
    readings: DataFrame, fractions: Mapping[str, float] = TRIM_BAND
) -> TemperatureBand:
    """Compute the exact percentile band of all readings, including outdoor or invalid-date rows."""
    return compute_band_from_counts(count_values(readings, [], "temp"), fractions)


def compute_band_from_counts(
    counts: DataFrame, fractions: Mapping[str, float] = TRIM_BAND
) -> TemperatureBand:
    """Compute the band from a ``weight`` per ``temp``. Literal bounds allow predicate pushdown."""
    return TemperatureBand(**overall_percentiles(counts, "temp", fractions))


def with_parsed_date(readings: DataFrame) -> DataFrame:
    """Add ``noted_date_dt``, which is null where ``noted_date`` is null or unparseable."""
    return with_parsed(readings, "noted_date_dt", parse_day_first_date("noted_date"))


def filter_valid_dates(readings: DataFrame) -> DataFrame:
    """Apply :func:`with_parsed_date` and keep only the readings with a valid date."""
    return with_parsed_date(readings).filter(isnotnull("noted_date_dt"))


def has_invalid_date() -> Column:
    """Check whether the date is present but unparseable. A missing date is not an error."""
    return isnotnull("noted_date") & isnull("noted_date_dt")


def filter_indoor_readings_in_band(
    readings: DataFrame, band: TemperatureBand
) -> DataFrame:
    """Return the indoor readings within the band (bounds inclusive), with parsed dates."""
    return with_parsed_date(
        readings.filter((col("out_in") == INDOOR) & band.covers(col("temp")))
    )


def clean_readings(readings: DataFrame, band: TemperatureBand) -> DataFrame:
    in_band_readings = filter_indoor_readings_in_band(readings, band)
    return in_band_readings.filter(~has_invalid_date()).select(
        "noted_date_dt", "noted_date", "temp"
    )


def get_invalid_date_readings(readings: DataFrame, band: TemperatureBand) -> DataFrame:
    """Return the readings that :func:`clean_readings` drops solely for an invalid date."""
    in_band_readings = filter_indoor_readings_in_band(readings, band)
    return in_band_readings.filter(has_invalid_date()).select(*readings.columns)


def compute_daily_ranges(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    by_day = readings.groupBy(*keys, "noted_date_dt")
    return by_day.agg(F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))


def extreme_days(
    readings: DataFrame, keys: Sequence[str] = (), k: int = EXTREME_DAY_COUNT
) -> DataFrame:
    """Return the ``k`` lowest-minimum and ``k`` highest-maximum days per ``keys`` and year.

    The output has the keys, ``noted_date_dt``, ``day_type``, ``place`` and ``temp``. Ties are
    broken by earliest date, and a day can appear in both rankings. Readings with a null date are
    grouped as a single day and ranked in a separate null-year partition.
    """
    daily = compute_daily_ranges(readings, keys).toDF(
        *keys, "noted_date_dt", COLDEST, HOTTEST
    )
    unpivoted = daily.unpivot(
        [*keys, "noted_date_dt"], [COLDEST, HOTTEST], "day_type", "temp"
    )
    coldest_first = when(col("day_type") == COLDEST, col("temp"))
    ranked = top_k_per_group(
        unpivoted,
        [*keys, year("noted_date_dt"), "day_type"],
        [coldest_first, desc("temp"), "noted_date_dt"],
        k,
    )
    return ranked.select(*keys, "noted_date_dt", "day_type", "place", "temp")
