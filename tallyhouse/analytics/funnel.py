"""Contribution funnel: watch a repository, fork it, then open a pull request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.percentiles import count_values
from tallyhouse.plans.events import get_timestamped_events
from tallyhouse.plans.facts import OPENED, PULL_REQUEST
from tallyhouse.runtime.scratch import ScratchSpace, materialize

# Maps each stage's event type to its output column, in funnel order.
STAGES = {
    "WatchEvent": "watchers",
    "ForkEvent": "forkers",
    PULL_REQUEST.event_type: "openers",
}
REPO_ACTOR_KEY = ["repo", "actor"]


def funnel(documents: DataFrame) -> DataFrame:
    """Compute the users per funnel stage and median conversion time for each watched repository.

    A user reaches a stage with their earliest event at or after the previous stage. Each stage uses
    a partial aggregate and a lookup join, so a user's events are never collected or self-joined.
    """
    event_type = col("type")
    is_eligible = (event_type != PULL_REQUEST.event_type) | (
        col("payload.action") == OPENED
    )
    events = get_timestamped_events(
        documents.filter(event_type.isin(*STAGES) & is_eligible)
    ).dropna(subset=REPO_ACTOR_KEY)
    with ScratchSpace(documents.sparkSession, "funnel") as scratch:
        events = scratch.keep(
            events.select(*REPO_ACTOR_KEY, "event_type", "created_at")
        )
        stage_times = materialize(_get_stage_timestamps(events))
    totals = stage_times.groupBy("repo").agg(
        *(count(name).alias(name) for name in STAGES.values())
    )
    durations = stage_times.withColumn(
        "seconds", seconds_between("watchers", "openers")
    )
    return totals.join(_compute_median_durations(durations, totals), "repo", "left")


def _get_stage_timestamps(events: DataFrame) -> DataFrame:
    """Return each stage's timestamp per repository and watcher, or null if it was not reached."""
    (first_event_type, prev_stage), *remaining_stages = STAGES.items()
    event_time = col("created_at")
    stage_times = events.filter(col("event_type") == first_event_type).groupBy(
        *REPO_ACTOR_KEY
    )
    stage_times = stage_times.agg(F.min(event_time).alias(prev_stage))
    for event_type, stage in remaining_stages:
        candidates = lookup_join(
            events.filter(col("event_type") == event_type), stage_times, REPO_ACTOR_KEY
        )
        eligible = candidates.filter(event_time >= col(prev_stage)).groupBy(
            *REPO_ACTOR_KEY
        )
        stage_times = stage_times.join(
            eligible.agg(F.min(event_time).alias(stage)), REPO_ACTOR_KEY, "left"
        )
        prev_stage = stage
    return stage_times


def _compute_median_durations(durations: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the exact lower median per repository, ranking one-hour buckets in parallel."""
    counts = count_values(durations, ["repo"], "seconds")
    hour_bucket = floor(col("seconds") / 3600)
    ranked = with_running_totals(
        counts, ["repo"], "seconds", {"reached": "weight"}, hour_bucket
    )
    upper_half = lookup_join(ranked, totals, ["repo"]).filter("2 * reached >= openers")
    return upper_half.groupBy("repo").agg(F.min("seconds").alias("median_seconds"))
