"""Daily data marts for user activity and repository statistics.

Both fact tables are unioned and aggregated once, so a key present in either gets a row without an
outer join. A measure with no matching input rows is null, never 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, nullifzero, when
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.values import checked_int, count_where, max_where
from tallyhouse.plans.facts import CLOSED, OPENED, Facts


def user_activity(facts: Facts) -> DataFrame:
    """Aggregate pushes, all pull request events, commits and last activity by day and actor."""
    return _downcast_counters(compute_user_totals(facts), schemas.USER_DAY)


def repository_stats(facts: Facts) -> DataFrame:
    """Aggregate pushes, commits, distinct pushers and opened/closed PRs by day and repository."""
    return _downcast_counters(compute_repository_totals(facts), schemas.REPOSITORY_DAY)


def compute_user_totals(facts: Facts) -> DataFrame:
    """Compute :func:`user_activity` with 64-bit counters. Also supports streaming DataFrames."""
    is_push = col("is_push")
    return (
        facts.activity()
        .groupBy("event_date", "actor")
        .agg(
            count_where(is_push).alias("push_count"),
            count_where(~is_push).alias("pr_count"),
            F.sum("commit_count").alias("total_commits"),
            F.max("created_at").alias("last_activity"),
        )
    )


def compute_repository_totals(facts: Facts) -> DataFrame:
    """Compute :func:`repository_stats` with 64-bit counters.

    Spark counts distinct pushers by shuffling on day, repository and actor, so the rows of a hot
    repository are distributed across all tasks.
    """
    is_push = col("is_push")
    return (
        facts.activity()
        .groupBy("event_date", "repo")
        .agg(
            count_where(is_push).alias("total_pushes"),
            F.sum("commit_count").alias("total_commits"),
            max_where(is_push, "created_at").alias("last_push"),
            nullifzero(count_distinct(when(is_push, col("actor")))).alias(
                "unique_contributors"
            ),
            *_action_measures(OPENED),
            *_action_measures(CLOSED),
        )
    )


def _action_measures(action: str) -> list[Column]:
    """Build the aggregates for one pull request action.

    The "last" number is the maximum, which does not necessarily come from the latest row.
    """
    matches_action = col("action") == action
    return [
        count_where(matches_action).alias(f"total_pr_{action}"),
        max_where(matches_action, "pr_number").alias(f"last_pr_{action}_number"),
        max_where(matches_action, "created_at").alias(f"last_pr_{action}_at"),
    ]


def _downcast_counters(totals: DataFrame, schema: StructType) -> DataFrame:
    counter_cols = [field.name for field in schema if field.dataType == schemas.INT]
    return totals.withColumns({name: checked_int(name) for name in counter_cols})
