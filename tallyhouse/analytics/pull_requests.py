"""Pull request lifecycle metrics and related push activity.

Events within a pull request are ordered by timestamp, then by actor.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    isnotnull,
    lag,
    lit,
    ln,
    max_by,
    stack,
    struct,
    when,
)

from tallyhouse.functions.times import day_of, minutes, seconds_between, time_literal
from tallyhouse.functions.values import max_where, min_where, coalesce_zero
from tallyhouse.functions.windows import cumulative_window
from tallyhouse.operators.joins import attach_scalars
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.timeline import asof_aggregate, asof_join
from tallyhouse.periods import ONE_DAY
from tallyhouse.plans.facts import CLOSED, OPENED, REOPENED, STATE_CHANGES, Facts
from tallyhouse.runtime.scratch import materialize
from tallyhouse.warehouse.layout import FACT_KEY

PULL_REQUEST_KEY = ["repo", "pr_number"]


def state_after(action: Column) -> Column:
    return when(action == CLOSED, "closed").otherwise("open")


def filter_state_changes(events: DataFrame) -> DataFrame:
    """Return the open, close and reopen events that have a non-null pull request key."""
    return events.dropna(subset=PULL_REQUEST_KEY).filter(
        col("action").isin(STATE_CHANGES)
    )


def compute_lifecycles(pull_requests: DataFrame) -> DataFrame:
    """Return one row per pull request with its first open and close, time to close and state."""
    action = col("action")
    sort_key = struct("created_at", "actor")
    opened_at = col("opening.created_at")
    closed_at = col("closing.created_at")
    duration = when(closed_at >= opened_at, seconds_between(opened_at, closed_at))
    return (
        filter_state_changes(pull_requests)
        .groupBy(*PULL_REQUEST_KEY)
        .agg(
            min_where(action == OPENED, sort_key).alias("opening"),
            min_where(action == CLOSED, sort_key).alias("closing"),
            count_if(action == REOPENED).alias("reopenings"),
            state_after(_last_action()).alias("state"),
        )
        .select(
            *PULL_REQUEST_KEY,
            opened_at.alias("opened_at"),
            col("opening.actor").alias("opened_by"),
            closed_at.alias("closed_at"),
            col("closing.actor").alias("closed_by"),
            duration.alias("seconds_to_close"),
            "reopenings",
            "state",
        )
    )


def compute_survival_curve(pull_requests: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of pull requests ``still_open`` by days open.

    Mean time to close is biased low because it excludes pull requests that are still open. Here
    they are right-censored, counting as ``waiting`` until the table's latest event. Duration runs
    from the first open to the first close with no later reopen. The cumulative windows process
    only one row per ``days_open`` value.
    """
    observation_end = pull_requests.agg(F.max("created_at").alias("table_end"))
    observed_seconds = seconds_between("opened_at", coalesce("closed_at", "table_end"))
    closed = col("closed")
    at_risk = col("waiting")
    # Compute the cumulative product as a sum of logarithms. Only the last factor can be 0.
    survival = exp(
        F.sum(ln(1 - closed / at_risk)).over(cumulative_window([], "days_open"))
    )
    return (
        attach_scalars(_get_survival_intervals(pull_requests), observation_end)
        .groupBy(floor(observed_seconds / ONE_DAY.total_seconds()).alias("days_open"))
        .agg(count("*").alias("waiting"), count("closed_at").alias("closed"))
        .withColumn(
            "waiting", F.sum(at_risk).over(cumulative_window([], desc("days_open")))
        )
        .withColumn("still_open", when(closed == at_risk, 0.0).otherwise(survival))
    )


def compute_daily_backlog(pull_requests: DataFrame) -> DataFrame:
    """Compute end-of-day open count and net change per repository on days with a state change."""
    pr_window = Window.partitionBy(*PULL_REQUEST_KEY).orderBy("event_date")
    changes = (
        filter_state_changes(pull_requests)
        .groupBy(*PULL_REQUEST_KEY, day_of("created_at").alias("event_date"))
        .agg((_last_action() != CLOSED).cast("int").alias("is_open"))
        .withColumn("change", col("is_open") - lag("is_open", 1, 0).over(pr_window))
        .groupBy("repo", "event_date")
        .agg(F.sum("change").alias("net_change"))
    )
    totals = with_running_totals(
        changes, ["repo"], "event_date", {"open_count": "net_change"}
    )
    return totals.select("repo", "event_date", "open_count", "net_change")


def join_openings_to_last_push(facts: Facts) -> DataFrame:
    """As-of join each open event to its repository's latest push, breaking ties by lowest actor."""
    open_events = facts.pull_requests.filter(col("action") == OPENED).select(
        *FACT_KEY, "pr_number"
    )
    pushes = facts.pushes.selectExpr(
        "repo", "created_at AS pushed_at", "actor AS pushed_by", "ref"
    )
    joined = asof_join(open_events, pushes, "repo", "created_at", "pushed_at")
    return joined.withColumn(
        "seconds_since_push", seconds_between("pushed_at", "created_at")
    )


def count_pushes_while_open(facts: Facts) -> DataFrame:
    """Count the repository's pushes and commits during each pull request's first open interval.

    A range join of pushes to open pull requests would be quadratic in repository size. Instead,
    subtract the running total at the start of the interval from the running total at its end.
    """
    end_time = coalesce("closed_at", time_literal(datetime.max) + minutes(1))
    signed_bounds = stack(lit(2), "opened_at", lit(-1), end_time, lit(1))
    intervals = materialize(_get_first_open_intervals(facts.pull_requests))
    bounds = intervals.select("*", signed_bounds.alias("created_at", "sign"))
    pushes = facts.pushes.selectExpr(
        "repo", "created_at", "1 AS pushes", "commit_count AS commits"
    )
    aggs = {"pushes": F.sum, "commits": F.sum}
    return (
        asof_aggregate(bounds, pushes, "repo", "created_at", aggs, inclusive=False)
        .groupBy(*intervals.columns)
        .agg(
            *(
                coalesce_zero(F.sum(col("sign") * col(name))).alias(name)
                for name in aggs
            )
        )
    )


def _get_first_open_intervals(pull_requests: DataFrame) -> DataFrame:
    """Return each pull request's first open time and the first close time at or after it."""
    event_time = col("created_at")
    action = col("action")
    first_opened_at = min_where(action == OPENED, event_time).over(
        Window.partitionBy(*PULL_REQUEST_KEY)
    )
    is_valid_close = (action == CLOSED) & (event_time >= col("opened_at"))
    return (
        filter_state_changes(pull_requests)
        .select(*PULL_REQUEST_KEY, event_time, action)
        .distinct()
        .withColumn("opened_at", first_opened_at)
        .filter(isnotnull("opened_at"))
        .groupBy(*PULL_REQUEST_KEY, "opened_at")
        .agg(min_where(is_valid_close, event_time).alias("closed_at"))
    )


def _get_survival_intervals(pull_requests: DataFrame) -> DataFrame:
    """Return each pull request's first open time and first close time after its last (re)open."""
    action = col("action")
    sort_key = struct("created_at", "actor")
    pr_window = Window.partitionBy(*PULL_REQUEST_KEY)
    return (
        filter_state_changes(pull_requests)
        .withColumn(
            "last_opening", max_where(action != CLOSED, sort_key).over(pr_window)
        )
        .groupBy(*PULL_REQUEST_KEY)
        .agg(
            min_where(action == OPENED, "created_at").alias("opened_at"),
            min_where(sort_key > col("last_opening"), "created_at").alias("closed_at"),
        )
        .filter(isnotnull("opened_at"))
    )


def _last_action() -> Column:
    return max_by("action", struct("created_at", "actor"))
