"""Order-dependent operators that avoid sorting all rows of a key in one task.

A window over a hot key runs in a single task. These operators split each key's rows into ordered
buckets, such as days, process the buckets in parallel, and combine them in a second pass over one
row per bucket.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    unix_date,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.values import coalesce_zero
from tallyhouse.functions.windows import preceding_rows_window, cumulative_window
from tallyhouse.runtime.scratch import ScratchSpace

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
INDEX_BITS = 33


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    totals: Mapping[str, str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add running totals per key, up to and including the current row.

    ``totals`` maps each output column to the column to sum. If ``bucket`` is given, it must be
    non-decreasing in ``order_by`` and the keys must not be null. Omit it only when the number of
    rows per key is already bounded.
    """
    if bucket is None:
        window = cumulative_window(keys, order_by)
        sums = {
            total: coalesce_zero(F.sum(amount).over(window))
            for total, amount in totals.items()
        }
        return df.withColumns(sums)

    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    preceding_buckets = preceding_rows_window(keys, "_bucket")
    prior_totals = struct(
        *(
            coalesce_zero(F.sum(total).over(preceding_buckets)).alias(total)
            for total in totals
        )
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(F.sum(amount).alias(total) for total, amount in totals.items()))
        .select(*bucket_keys, prior_totals.alias("_carried"))
    )
    return (
        with_running_totals(bucketed, bucket_keys, order_by, totals)
        .join(bucket_offsets, bucket_keys)
        .withColumns({total: col(total) + col("_carried")[total] for total in totals})
        .select(*df.columns, *totals)
    )


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], value_column: str, bucket: Column
) -> DataFrame:
    """Return the keys, ``earlier`` and ``later`` for each pair of consecutive values of a key.

    The rows must be distinct, and ``bucket`` must be non-decreasing in ``value_column``.
    """
    bucketed = df.withColumn("_bucket", bucket)
    previous_value = lag(value_column).over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_column)
    )
    within_buckets = bucketed.select(
        *keys, previous_value.alias("earlier"), col(value_column).alias("later")
    )

    previous_end = lag("_end").over(Window.partitionBy(*keys).orderBy("_bucket"))
    across_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.min(value_column).alias("later"), F.max(value_column).alias("_end"))
        .select(*keys, previous_end.alias("earlier"), "later")
    )
    return within_buckets.unionByName(across_buckets).filter(col("earlier").isNotNull())


def find_day_streaks(
    df: DataFrame, keys: Sequence[str], date_column: str, *aggregations: Column
) -> DataFrame:
    """Return one row per streak of consecutive days for each key.

    The output has the keys, ``first_day``, ``last_day``, ``day_count`` and ``aggregations``. The
    input must have one row per key and day, so the date range bounds the number of rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_column))
    return (
        df.withColumn("_run", unix_date(date_column) - row_number)
        .groupBy(*keys, "_run")
        .agg(
            F.min(date_column).alias("first_day"),
            F.max(date_column).alias("last_day"),
            count("*").alias("day_count"),
            *aggregations,
        )
        .drop("_run")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sort globally and add a one-based row number. ``order_by`` must have no ties.

    Only the row count of each sorted partition is collected to the driver. The result stays sorted
    within and across partitions, and is valid for the lifetime of ``scratch``.
    """
    sorted_df = df.orderBy(*order_by)
    indexed_df = scratch.checkpoint(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", INDEX_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = lit(list(offsets)).cast("array<bigint>")[partition_id]
    local_index = col("_id").bitwiseAND(2**INDEX_BITS - 1)
    return indexed_df.select(
        *df.columns, (partition_offset + local_index).alias(output_column)
    )
