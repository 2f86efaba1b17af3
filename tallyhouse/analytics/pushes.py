"""Push size and frequency statistics, and commit deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.times import day_of, seconds_between
from tallyhouse.operators.ordered import consecutive_pairs
from tallyhouse.operators.percentiles import (
    TRIM_BAND,
    count_values,
    percentile_table,
    with_percentiles,
)
from tallyhouse.operators.skew import split_by_key_size
from tallyhouse.plans.events import filter_by_kinds, get_timestamped_events
from tallyhouse.plans.facts import PUSH


def compute_trimmed_mean_sizes(pushes: DataFrame) -> DataFrame:
    """Compute trimmed and untrimmed mean commits per push, using each repository's percentiles."""
    counts = count_values(pushes, ["repo"], "commit_count")
    size = col("commit_count")
    weight = col("weight")
    trimmed_weight = when(size.between(col("low"), col("high")), weight)
    return (
        with_percentiles(counts, ["repo"], "commit_count", TRIM_BAND)
        .groupBy("repo")
        .agg(
            F.sum(weight).alias("pushes"),
            F.min("low").alias("low"),
            F.min("high").alias("high"),
            F.sum(trimmed_weight).alias("kept"),
            (F.sum(size * trimmed_weight) / F.sum(trimmed_weight)).alias(
                "trimmed_mean"
            ),
            (F.sum(size * weight) / F.sum(weight)).alias("plain_mean"),
        )
    )


def compute_gap_histogram(pushes: DataFrame) -> DataFrame:
    """Compute a histogram of ``gap_seconds`` between consecutive pushes to the same repository."""
    gaps = split_by_key_size(
        "repo", pushes, plain=_compute_gaps_single_pass, spread=_compute_gaps_by_day
    )
    return gaps.dropna().groupBy("gap_seconds").agg(F.sum("weight").alias("weight"))


def _compute_gaps_single_pass(pushes: DataFrame) -> DataFrame:
    prev_push_time = lag("created_at").over(
        Window.partitionBy("repo").orderBy("created_at")
    )
    gaps = pushes.select(seconds_between(prev_push_time, "created_at"), lit(1))
    return gaps.toDF("gap_seconds", "weight")


def _compute_gaps_by_day(pushes: DataFrame) -> DataFrame:
    timestamp_counts = pushes.groupBy("repo", "created_at").agg(
        count("*").alias("pushes")
    )
    pairs = consecutive_pairs(
        timestamp_counts, ["repo"], "created_at", day_of("created_at")
    )
    pair_gaps = pairs.select(seconds_between("earlier", "later"), lit(1))
    zero_gaps = timestamp_counts.filter(col("pushes") > 1).select(
        lit(0), col("pushes") - 1
    )
    return pair_gaps.union(zero_gaps).toDF("gap_seconds", "weight")


def compute_gap_percentiles(
    pushes: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute exact site-wide percentiles of the time between a repository's consecutive pushes."""
    result = percentile_table(compute_gap_histogram(pushes), "gap_seconds", percentiles)
    return result.withColumnRenamed("weight", "gaps")


def commits(documents: DataFrame) -> DataFrame:
    """Deduplicate commits by repository and SHA, keeping the metadata from the earliest push."""
    pushes = filter_by_kinds(documents, [PUSH]).filter(isnotnull("repo.name"))
    # Duplicate SHAs within a push are rare; flagging them here avoids a distinct-count shuffle.
    shas = col("commits.sha")
    shas_if_duplicated = when(F.size(array_distinct(shas)) < F.size(shas), shas).alias(
        "shas"
    )
    first_position = coalesce(array_position("shas", col("sha")) - 1, "pos")
    exploded_commits = (
        get_timestamped_events(pushes, "payload.commits")
        .select("repo", "created_at", "seq", "actor", "commits", shas_if_duplicated)
        .select("*", posexplode("commits"))
        .select("*", "col.*")
        .filter(isnotnull("sha") & (col("pos") == first_position))
    )
    first_push = F.min(struct("created_at", "seq", "actor", "author", "message"))
    return (
        exploded_commits.groupBy("repo", "sha")
        .agg(count("*").alias("listings"), first_push.alias("first"))
        .select(
            "repo",
            "sha",
            "listings",
            col("first.created_at").alias("first_pushed_at"),
            col("first.actor").alias("first_pushed_by"),
            "first.author",
            "first.message",
        )
    )
