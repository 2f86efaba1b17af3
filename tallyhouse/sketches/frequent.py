"""Heavy-hitter detection on the event feed using Spark's frequent-items sketch."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, spark_partition_id

# The sketch's count error is at most this factor * row count / number of tracked items.
SKETCH_ERROR_FACTOR = 3.5

# Sketches are merged in two stages, so that no task receives one from every input partition.
MERGE_GROUPS = 256


def find_heavy_hitters(
    documents: DataFrame, min_share: float = 0.005, epsilon: float = 0.0005
) -> DataFrame:
    """Return the repositories and actors that make up at least ``min_share`` of non-null values.

    Runs in one pass with fixed memory. Count error is at most ``epsilon`` times the non-null count,
    so all names reaching ``min_share`` are returned, and none below ``min_share - 2 * epsilon``.
    """
    max_tracked = ceil(SKETCH_ERROR_FACTOR / epsilon)
    top_k = ceil(1 / (min_share - 2 * epsilon))
    return (
        documents.selectExpr("repo.name AS repo", "actor.login AS actor")
        .unpivot([], ["repo", "actor"], "kind", "name")
        .filter(isnotnull("name"))
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(name, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr("kind", "n", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= (min_share - epsilon) * col("n"))
        .selectExpr("kind", "item AS name", "count AS approx_documents")
    )
