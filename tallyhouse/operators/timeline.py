"""As-of (point-in-time) aggregations and joins that avoid the row explosion of a range join."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, struct

from tallyhouse.functions.times import day_of
from tallyhouse.functions.windows import preceding_rows_window, cumulative_window
from tallyhouse.operators.skew import split_by_key_size
from tallyhouse.operators.unions import union_padded


def asof_aggregate(
    lookups: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
    inclusive: bool,
) -> DataFrame:
    """Add to each lookup row the ``aggregates`` of its key's events as of its timestamp.

    Events at exactly that timestamp count only if ``inclusive``. Both inputs must have ``key`` and
    ``time_col``. ``aggregates`` maps event columns to functions that can merge their own partial
    results, such as ``sum`` or ``min``. The result is null when no events match.
    """

    def build_timeline(lookups_df: DataFrame, events_df: DataFrame) -> DataFrame:
        valid = events_df.select(key, time_col, *aggregates).dropna(
            subset=[key, time_col]
        )
        return union_padded(
            lookups_df.withColumn("_asked", lit(True)),
            valid.withColumn("_asked", lit(False)),
        )

    def resolve_lookups(timeline: DataFrame, *partition_cols: str) -> DataFrame:
        window = cumulative_window(
            partition_cols, time_col, asc("_asked") if inclusive else desc("_asked")
        )
        agg_exprs = {
            name: agg_func(name).over(window) for name, agg_func in aggregates.items()
        }
        return timeline.withColumns(agg_exprs).filter("_asked").drop("_asked")

    def aggregate_by(timeline: DataFrame, *group_cols: str) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in aggregates.items()
        )
        return timeline.groupBy(key, *group_cols).agg(*agg_exprs)

    def scan_by_key(lookups_df: DataFrame, events_df: DataFrame) -> DataFrame:
        return resolve_lookups(build_timeline(lookups_df, events_df), key)

    def scan_by_day(lookups_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Partition by key and day, seeding each with a null-timestamp aggregate of prior days."""
        partials = aggregate_by(
            build_timeline(lookups_df, events_df), time_col, "_asked"
        ).withColumn("_day", day_of(time_col))
        prior_days = preceding_rows_window([key], "_day")
        carryover = aggregate_by(partials, "_day").withColumns(
            {
                name: agg_func(name).over(prior_days)
                for name, agg_func in aggregates.items()
            }
        )
        resolved = resolve_lookups(union_padded(partials, carryover), key, "_day").drop(
            "_day"
        )
        return lookups_df.join(resolved, [key, time_col], "left")

    return split_by_key_size(
        key, lookups, events, plain=scan_by_key, spread=scan_by_day
    )


def asof_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its timestamp.

    Timestamp ties are broken by the remaining right columns in ascending order. Apart from the
    join key, the two sides must not share column names.
    """
    right_cols = [right_time, *right.drop(key, right_time).columns]
    latest_first = expr("TIMESTAMP_NTZ '1970-01-01'") - col(right_time)
    match = struct(latest_first.alias("_rank"), *right_cols).alias("_match")
    candidates = right.select(key, col(right_time).alias(left_time), match)
    matched = asof_aggregate(
        left, candidates, key, left_time, {"_match": F.min}, inclusive=True
    )
    return matched.select(*left.columns, *(f"_match.{name}" for name in right_cols))
