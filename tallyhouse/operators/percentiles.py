"""Exact discrete percentiles from value counts.

The percentile ``p`` of ``n`` sorted values is the value at 1-based position ``ceil(p * n)``.
Rows are first counted per value, which uses partial aggregation, so a group's cost depends on its
number of distinct values, not its row count. Positions are compared as integers, because
``0.07 * 100`` is greater than 7 in floating point.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tallyhouse.operators.joins import attach_scalars
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.runtime.scratch import ScratchSpace, materialize

# Percentile bounds outside which a measurement is treated as an outlier.
TRIM_BAND = {"low": 0.05, "high": 0.95}

VALUES_PER_TASK = 100_000


def count_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count rows by keys and non-null value, returning the count as ``weight``."""
    non_null = rows.filter(col(value).isNotNull())
    return non_null.groupBy(*keys, value).agg(count("*").alias("weight"))


def percentiles(
    counts: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its total ``weight`` and a percentile column per fraction."""
    return _aggregate_percentiles(_rank(counts, keys, value), keys, value, fractions)


def with_percentiles(
    counts: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Add each group's percentiles as columns to its value counts."""
    window = Window.partitionBy(*keys)
    exprs = {
        name: _percentile_value(value, p).over(window) for name, p in fractions.items()
    }
    return _rank(counts, keys, value).withColumns(exprs).drop("_reached", "_total")


def distributed_percentiles(
    counts: DataFrame, value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`percentiles` for a single group with too many distinct values for one task.

    A distributed sort splits the values into even range partitions, which are ranked in parallel.
    """
    ordered = counts.orderBy(value).withColumn("_slice", spark_partition_id())
    with ScratchSpace(counts.sparkSession, "percentiles") as scratch:
        ordered = scratch.checkpoint(ordered)
        totals = with_running_totals(
            ordered, [], value, {"_reached": "weight"}, col("_slice")
        )
        ranked = attach_scalars(totals, ordered.agg(F.sum("weight").alias("_total")))
        return materialize(_aggregate_percentiles(ranked, [], value, fractions))


def percentile_table(
    counts: DataFrame, value: str, percents: Sequence[int]
) -> DataFrame:
    """Unpivot :func:`distributed_percentiles` to a row per ``percentile``; empty if no values."""
    fractions = {str(percent): percent / 100 for percent in percents}
    return (
        distributed_percentiles(counts, value, fractions)
        .filter(col("weight") > 0)
        .unpivot("weight", list(fractions), "percentile", value)
        .select(col("percentile").cast("int"), value, "weight")
    )


def overall_percentiles(
    counts: DataFrame, value: str, fractions: Mapping[str, float]
) -> dict:
    """Collect a single group's percentiles into a dict, using one task if cardinality is low."""
    ranked = _rank(counts.limit(VALUES_PER_TASK + 1), [], value)
    row = _aggregate_percentiles(
        ranked, [], value, fractions, count("*").alias("_values")
    ).first()
    if row["_values"] > VALUES_PER_TASK:
        row = distributed_percentiles(counts, value, fractions).first()
    return {name: row[name] for name in fractions}


def _rank(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    totals = with_running_totals(counts, keys, value, {"_reached": "weight"})
    return totals.withColumn("_total", F.sum("weight").over(Window.partitionBy(*keys)))


def _aggregate_percentiles(
    ranked: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    exprs = (_percentile_value(value, p).alias(name) for name, p in fractions.items())
    return ranked.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), *exprs, *extra_aggs
    )


def _percentile_value(value: str, fraction: float) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction {fraction} is not between 0 and 1")
    ratio = Fraction(fraction).limit_denominator(100_000)
    meets_threshold = (
        col("_reached") * ratio.denominator >= col("_total") * ratio.numerator
    )
    return F.min(when(meets_threshold, col(value)))
