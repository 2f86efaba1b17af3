"""Union DataFrames that have different schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_padded(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_padded`, with each input's name in the leading column ``tag_col``."""
    return union_padded(
        *(df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items())
    )
