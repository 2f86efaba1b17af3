"""Completeness checks for the fact tables and reconciliation of the marts against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit, struct, weekday

from tallyhouse.functions import times
from tallyhouse.operators.percentiles import with_percentiles
from tallyhouse.operators.unions import union_padded, union_tagged
from tallyhouse.plans.facts import Facts
from tallyhouse.plans.marts import compute_repository_totals, compute_user_totals

USER_COUNTERS = ["push_count", "pr_count", "total_commits"]
REPOSITORY_COUNTERS = [
    "total_pushes",
    "total_commits",
    "unique_contributors",
    "total_pr_opened",
    "total_pr_closed",
]


def find_missing_hours(facts: Facts) -> DataFrame:
    """Return the gaps between loaded hours, with their bounds formatted for a backfill."""
    hours = facts.tagged().select(
        "event_type", times.hour_start("created_at").alias("end")
    )
    previous_hour = lag("end").over(Window.partitionBy("event_type").orderBy("end"))
    return (
        hours.distinct()
        .withColumn("start", previous_hour + times.minutes(60))
        .filter(col("start") < col("end"))
        .select(
            "event_type",
            times.format_event_time("start").alias("interval_start"),
            times.format_event_time("end").alias("interval_end"),
            (times.seconds_between("start", "end") / 3600)
            .cast("long")
            .alias("hour_count"),
            times.format_partition_suffix("start").alias("first_partition"),
        )
    )


def find_low_volume_hours(facts: Facts, min_ratio: float = 0.5) -> DataFrame:
    """Return loaded hours below ``min_ratio`` of the median row count for that hour of the week."""
    hour = times.hour_start("created_at").alias("hour_start")
    hour_of_week = weekday(times.day_of("hour_start")) * 24 + F.hour("hour_start")
    volumes = (
        facts.tagged()
        .groupBy("event_type", hour)
        .agg(count("*").alias("fact_rows"))
        .withColumns({"hour_of_week": hour_of_week, "weight": lit(1)})
    )
    return (
        with_percentiles(
            volumes, ["event_type", "hour_of_week"], "fact_rows", {"usual_rows": 0.5}
        )
        .filter(col("fact_rows") < min_ratio * col("usual_rows"))
        .select("event_type", "hour_start", "fact_rows", "usual_rows")
    )


def compare_mart_totals(user_days: DataFrame, repository_days: DataFrame) -> DataFrame:
    """Return each mart's daily push and commit totals, with ``in_step`` set where they match.

    Detects a publish that updated only one of the marts, without scanning the fact tables.
    """
    users = user_days.select("event_date", "push_count", "total_commits")
    repos = repository_days.select("event_date", "total_pushes", "total_commits")
    combined = union_padded(
        users.toDF("event_date", "user_pushes", "user_commits"),
        repos.toDF("event_date", "repo_pushes", "repo_commits"),
    )
    totals = combined.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
    totals_match = expr("user_pushes <=> repo_pushes AND user_commits <=> repo_commits")
    return totals.withColumn("in_step", totals_match)


def reconcile_marts(
    facts: Facts, user_days: DataFrame, repository_days: DataFrame
) -> DataFrame:
    """Count missing, extra, changed and matching rows per mart and day, relative to the facts."""
    users = _reconcile(compute_user_totals(facts), user_days, "actor", USER_COUNTERS)
    repos = _reconcile(
        compute_repository_totals(facts), repository_days, "repo", REPOSITORY_COUNTERS
    )
    return union_tagged("mart", {"user": users, "repo": repos})


def _reconcile(
    expected_df: DataFrame,
    published_df: DataFrame,
    key_column: str,
    counters: Sequence[str],
) -> DataFrame:
    join_keys = ["event_date", key_column]
    measures = struct(*counters)
    expected, actual = col("wanted"), col("found")
    return (
        expected_df.select(*join_keys, measures.alias("wanted"))
        .join(
            published_df.select(*join_keys, measures.alias("found")), join_keys, "full"
        )
        .groupBy("event_date")
        .agg(
            count_if(actual.isNull()).alias("missing_rows"),
            count_if(expected.isNull()).alias("extra_rows"),
            count_if(expected != actual).alias("changed_rows"),
            count_if(expected == actual).alias("same_rows"),
        )
    )
