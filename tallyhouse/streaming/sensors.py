"""Compute each year's coldest and hottest days from a stream of sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.percentiles import count_values
from tallyhouse.plans import sensors
from tallyhouse.streaming.runner import Progress
from tallyhouse.warehouse import Warehouse, layout


def maintain_extreme_days(
    readings: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    k: int = sensors.EXTREME_DAY_COUNT,
) -> DataFrame:
    """Refresh the extreme-days table after each batch and return its contents.

    New readings shift the outlier bounds, so previously excluded readings can become valid. The
    state is therefore a count per day and temperature, which does not grow with reading volume.
    """
    table = warehouse.open(layout.EXTREME_DAYS)
    is_eligible = (col("out_in") == sensors.INDOOR) & ~sensors.has_invalid_date()
    flagged_df = sensors.with_parsed_date(readings).withColumn("eligible", is_eligible)

    def process_batch(_batch_name: str, counts_df: DataFrame) -> None:
        within_bounds = sensors.compute_band_from_counts(counts_df).covers(col("temp"))
        valid_df = counts_df.filter(col("eligible") & within_bounds)
        warehouse.replace(layout.EXTREME_DAYS, sensors.extreme_days(valid_df, k=k))

    temperature_counts = count_values(flagged_df, ["eligible", "noted_date_dt"], "temp")
    progress.run_kept(temperature_counts, process_batch, "complete")
    return table.read()
