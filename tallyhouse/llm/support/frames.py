"""DataFrame helpers and checkpoint storage for an operator's intermediate results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, row_number, struct

from tallyhouse.runtime.scratch import ScratchSpace

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps(ScratchSpace):
    """Scratch tables whose shuffle files Spark deletes as soon as the table is written.

    The files would otherwise remain until garbage collection, and a multi-step job would need
    enough disk for all its shuffles at once.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, True)
        try:
            return super().keep(df)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, previous_setting)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a separate directory that outlives the intermediate checkpoints."""
        return Steps(self.spark, "result").keep(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def deduplicate_by_id(
    docs: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Keep the row with the greatest content per non-null id, breaking ties on other columns."""
    tiebreakers = [
        named(name) for name in docs.columns if name not in (id_column, content_column)
    ]
    order_by = [
        desc(content_column),
        *([struct(*tiebreakers).cast("string").desc()] if tiebreakers else []),
    ]
    rank_column = unique_column_name(docs, "rank")
    return (
        docs.filter(isnotnull(id_column))
        .withColumn(
            rank_column,
            row_number().over(Window.partitionBy(id_column).orderBy(*order_by)),
        )
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )


def sample_by_hash(df: DataFrame, hash_column: Column, size: int) -> DataFrame:
    """Return a deterministic sample: the ``size`` rows with the lowest 64-bit hashes, in order.

    A pre-filter drops most rows, because a plain top-k would send ``size`` rows from every
    partition to a single node.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(hash_column / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_column)
        .limit(size)
    )
