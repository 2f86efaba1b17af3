"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions.values import required


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add lazy not-null checks that fail the job when a null in ``columns`` is evaluated."""
    return df.withColumns({name: required(name) for name in columns})


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, ranking nulls lowest.

    The remaining columns break ties from left to right, so the result never depends on input
    order. Partial aggregation deduplicates a hot key before the shuffle.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by}),
    ]
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_winner"))
    return latest.select(*keys, "_winner.*").select(*df.columns)


def merge_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
    keep_newer: bool = False,
) -> DataFrame:
    """Return the result of upserting ``batch`` into ``target``, using a single shuffle.

    The batch row with the highest ``version_columns`` for a key replaces the whole target row,
    even with nulls, unless ``keep_newer`` is set and the target row has a higher version.
    """
    order_by = (
        [*version_columns, "_incoming"]
        if keep_newer
        else ["_incoming", *version_columns]
    )
    existing = target.withColumn("_incoming", lit(False))
    incoming = batch.withColumn("_incoming", lit(True))
    return latest_by_key(existing.unionByName(incoming), keys, order_by).drop(
        "_incoming"
    )


def changes_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
    keep_newer: bool = False,
) -> DataFrame:
    """Return the rows :func:`merge_by_key` would insert or update; ``replaces`` flags updates."""
    new_values = struct(*(name for name in batch.columns if name not in keys))
    old_values = col("_stored")
    is_update = old_values != new_values
    if keep_newer and version_columns:
        is_update &= struct(*version_columns) >= struct(
            *(old_values[name].alias(name) for name in version_columns)
        )
    return (
        latest_by_key(batch, keys, version_columns)
        .join(target.select(*keys, new_values.alias("_stored")), list(keys), "left")
        .filter(old_values.isNull() | is_update)
        .select(*batch.columns, old_values.isNotNull().alias("replaces"))
    )
