"""The sensor job: refresh the cleaned readings, then each year's extreme days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.operators.percentiles import TRIM_BAND
from tallyhouse.plans import sensors
from tallyhouse.runtime.parallel import run_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.warehouse import Warehouse, layout


def refresh_clean_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    quantiles: Mapping[str, float] = TRIM_BAND,
) -> DataFrame:
    """Overwrite the cleaned table and the invalid-date quarantine, and return the cleaned table.

    Both are written from one materialized result, so a failure computing it changes neither.
    """
    clean_table, quarantine = map(
        warehouse.open, (layout.CLEAN_READINGS, layout.UNDATED_READINGS)
    )
    band = sensors.compute_temperature_band(readings, quantiles)
    has_invalid_date = sensors.has_invalid_date()
    with ScratchSpace(warehouse.spark, "readings") as scratch:
        in_band_readings = scratch.keep(
            sensors.filter_indoor_readings_in_band(readings, band)
        )
        run_parallel(
            warehouse.spark,
            lambda: clean_table.overwrite(in_band_readings.filter(~has_invalid_date)),
            lambda: quarantine.overwrite(in_band_readings.filter(has_invalid_date)),
        )
    return clean_table.read()


def refresh_sensor_tables(
    readings: DataFrame,
    warehouse: Warehouse,
    quantiles: Mapping[str, float] = TRIM_BAND,
    k: int = sensors.EXTREME_DAY_COUNT,
) -> DataFrame:
    """Refresh the cleaned table, then use it to rebuild and return the extreme-day ranking."""
    cleaned = refresh_clean_readings(readings, warehouse, quantiles)
    return warehouse.replace(layout.EXTREME_DAYS, sensors.extreme_days(cleaned, k=k))
