"""Approximate distinct contributors per repository. Logins are hashed first, as sketches skip ''."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
    xxhash64,
)

from tallyhouse.functions.times import day_of
from tallyhouse.periods import ALL_DAYS, Days
from tallyhouse.warehouse import Warehouse, layout

# Both theta and HLL sketches have at most 2^14 entries, which gives a standard error of 0.8%.
SIZE_BITS = 14


def estimate_actors_per_repository(documents: DataFrame) -> DataFrame:
    """Return the exact document count and approximate distinct actor count per repository.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    approx_actors = theta_sketch_estimate(
        theta_sketch_agg(xxhash64("actor"), SIZE_BITS)
    )
    return (
        documents.selectExpr("repo.name AS repo", "actor.login AS actor")
        .dropna()
        .groupBy("repo")
        .agg(count("*").alias("documents"), approx_actors.alias("approx_actors"))
    )


def publish_daily_sketches(
    pushes: DataFrame, warehouse: Warehouse, days: Days = ALL_DAYS
) -> DataFrame:
    """Write a HyperLogLog sketch (at most 16 KiB) per repository and day and read the table back."""
    table = warehouse.open(layout.CONTRIBUTOR_SKETCHES)
    table.overwrite(
        pushes.filter(days.cover_time(col("created_at")))
        .groupBy(day_of("created_at").alias("event_date"), "repo")
        .agg(hll_sketch_agg(xxhash64("actor"), SIZE_BITS).alias("contributors"))
    )
    return table.read()


def estimate_rolling_contributors(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct contributors over trailing windows, per repository and day with a sketch."""
    window = Window.partitionBy("repo").orderBy(unix_date("event_date"))
    merged = {
        n: hll_union_agg("contributors").over(window.rangeBetween(1 - n, 0))
        for n in window_days
    }
    estimates = (
        hll_sketch_estimate(merged[n]).alias(f"contributors_{n}d") for n in window_days
    )
    return sketches.select("repo", "event_date", *estimates)


def estimate_contributors_for_days(sketches: DataFrame, days: Days) -> DataFrame:
    """Estimate distinct contributors per repository over the given days."""
    contributors = hll_sketch_estimate(hll_union_agg("contributors")).alias(
        "contributors"
    )
    return (
        sketches.filter(days.cover(col("event_date"))).groupBy("repo").agg(contributors)
    )
