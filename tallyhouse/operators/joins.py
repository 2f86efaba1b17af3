"""Join helpers for large or skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, as_column

BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``row_limit`` rows, otherwise a sort-merge join.

    This triggers a count and ignores row width, so ``df`` should be narrow and cheap to read.
    """
    return broadcast(df) if df.count() <= row_limit else df.hint("merge")


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per join key.

    Adaptive query execution splits a hot key only if both sides come directly from the join's own
    shuffle. An aggregate on the same keys would skip that shuffle, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys))


def attach_scalars(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of ``single_row_df`` to every row, using a scalar subquery that runs once."""
    scalars = single_row_df.select(struct(*single_row_df.columns)).scalar()
    return df.withColumn("_scalars", scalars).select(*df.columns, "_scalars.*")


def shard_count(group_size: ColumnOrName, shard_size: int) -> Column:
    """Return the number of shards a group needs to have about ``shard_size`` rows per shard."""
    return greatest(ceil(as_column(group_size) / shard_size), lit(1)).cast("int")


def assign_shard(member_id: ColumnOrName, num_shards: ColumnOrName) -> Column:
    """Hash a member to a shard for a salted join. Use :func:`explode_shards` on the other side."""
    return pmod(xxhash64(member_id), as_column(num_shards)).cast("int")


def explode_shards(num_shards: ColumnOrName) -> Column:
    """Return a generator expression that replicates the row once per shard."""
    return explode(sequence(lit(0), as_column(num_shards) - 1))
