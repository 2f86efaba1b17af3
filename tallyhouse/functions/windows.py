"""Window frames that Spark evaluates in a single pass over a sorted partition."""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec

from tallyhouse.functions import ColumnOrName


def cumulative_window(
    keys: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_rows_window(
    keys: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
