"""Handle data skew by processing hot keys with a separate plan.

Ordered processing of a key is cheapest in a single task: one shuffle and one sort. Distributing a
key across tasks takes several of each, so that plan is used only for hot keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull

from tallyhouse.operators.unions import union_padded

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 2_000

Plan = Callable[..., DataFrame]


def find_hot_keys(key: str, *inputs: DataFrame) -> list:
    """Return the most frequent keys.

    Any other non-null key has at most ``HOT_KEY_ROWS`` rows, or ``1 / MAX_HOT_KEYS`` of all rows.
    """
    key_counts = (
        union_padded(*(df.select(key) for df in inputs)).dropna().groupBy(key).count()
    )
    hot_key_counts = key_counts.filter(col("count") > HOT_KEY_ROWS).orderBy(
        desc("count"), key
    )
    return [row[key] for row in hot_key_counts.limit(MAX_HOT_KEYS).collect()]


def split_by_key_size(
    key: str, *inputs: DataFrame, plain: Plan, spread: Plan
) -> DataFrame:
    """Run ``spread`` on the inputs' hot keys and ``plain`` on all others, and union the results.

    Both plans must give the same result per key. Finding hot keys costs a scan of the key column.
    """
    hot_keys = find_hot_keys(key, *inputs)
    if not hot_keys:
        return plain(*inputs)
    is_hot = col(key).isin(hot_keys)
    non_hot_result = plain(*(df.filter(~is_hot | isnull(key)) for df in inputs))
    return non_hot_result.unionByName(spread(*(df.filter(is_hot) for df in inputs)))
