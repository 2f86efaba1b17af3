"""Detect automated accounts from their behaviour.

Any one of four signals can indicate automation: round-the-clock activity, starting at the same
second of the hour, bursts too fast for a human, or activity across many repository owners. Each
signal gets a weight of evidence that grows with the number of observations, so every account is
scored and those with few events score low. The baseline uses medians, which are robust to
automated outliers. Account names are not used as features.
"""

from datetime import date
from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    cos,
    greatest,
    hour,
    hypot,
    lit,
    ln,
    max_by,
    nullifzero,
    percentile_approx,
    sin,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.times import hour_start, seconds_between
from tallyhouse.functions.values import coalesce_zero, repository_owner
from tallyhouse.learning.logistic import fit_probability
from tallyhouse.operators.joins import attach_scalars, broadcast_if_small
from tallyhouse.plans.facts import Facts
from tallyhouse.runtime.scratch import materialize

EVIDENCE_COLUMNS = (
    "sleepless_evidence",
    "schedule_evidence",
    "burst_evidence",
    "spread_evidence",
)

# Priors for the population baseline, and their weight as a pseudo-count of accounts.
PRIOR_SLEEPLESSNESS = 0.3
PRIOR_SPREAD = 0.5
PRIOR_SPREAD_RANGE = 1.0
PRIOR_ACCOUNTS = 50

# Assumed human limits: one event per minute sustained, and about five minutes of start jitter.
HUMAN_GAP_SECONDS = 60
HUMAN_IRREGULARITY = 0.125

# Floors on the gap and irregularity, so that a few coincidences cannot produce a high score.
MIN_GAP_SECONDS = 10
MIN_IRREGULARITY = 0.001


def detect_automation(facts: Facts, threshold: float = 6.0) -> DataFrame:
    """Return each account's features, evidence, ``automation_score`` and ``is_automated`` flag."""
    return score_accounts(facts.activity(), threshold)


def score_accounts(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Like :func:`detect_automation`, for any rows with ``created_at``, ``actor`` and ``repo``.

    The score is the maximum evidence. For the three timing signals, evidence approximates the
    log-likelihood ratio of automated to human. For spread, it is a distance in interquartile ranges.
    """
    features = materialize(build_account_features(events))
    repeat_hours = col("active_hours") - 1
    baseline = col("usual")
    round_the_clock = repeat_hours * (
        2 * col("sleeplessness") - 1 - baseline["sleeplessness"]
    )
    irregularity = greatest(1 - col("regularity"), lit(MIN_IRREGULARITY))
    schedule = repeat_hours / 2 * ln(HUMAN_IRREGULARITY / irregularity)
    gap_seconds = greatest("peak_gap_seconds", lit(MIN_GAP_SECONDS))
    burst = greatest(col("peak_events") - 3, lit(0)) * ln(
        HUMAN_GAP_SECONDS / gap_seconds
    )
    spread = (col("spread") - baseline["spread"]) / baseline["spread_range"]
    score = greatest(lit(0.0), *EVIDENCE_COLUMNS)
    return (
        attach_scalars(features, _compute_population_baseline(features))
        .withColumns(
            dict(
                zip(
                    EVIDENCE_COLUMNS,
                    (round_the_clock, schedule, burst, spread),
                    strict=True,
                )
            )
        )
        .withColumns({"automation_score": score, "is_automated": score >= threshold})
        .drop("usual")
    )


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute event, active-hour and owner counts and behavioural features for each account.

    ``sleeplessness`` is the circular variance of the active hours over a 24-hour cycle: 0 for a
    fixed time of day and 1 for uniform activity. ``regularity`` is 1 if every hour's first event
    has the same offset in seconds. The busiest hour has ``peak_events`` events, on average
    ``peak_gap_seconds`` apart. ``spread`` is the entropy of events across repository owners, which
    unlike the owner count does not grow with event volume alone.
    """
    count = col("count")
    event_time = col("created_at")
    mean_gap = try_divide(seconds_between("first", "last"), count - 1)
    timing_features = (
        events.groupBy("actor", hour_start(event_time).alias("hour"))
        .agg(
            F.count("*").alias("count"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
        .groupBy("actor")
        .agg(
            F.sum(count).alias("event_count"),
            F.count("*").alias("active_hours"),
            (1 - _mean_resultant_length(hour("hour") / 24)).alias("sleeplessness"),
            _mean_resultant_length(seconds_between("hour", "first") / 3600).alias(
                "regularity"
            ),
            F.max(count).alias("peak_events"),
            max_by(mean_gap, struct(count, "hour")).alias("peak_gap_seconds"),
        )
    )
    entropy = F.abs(ln(F.sum(count)) - F.sum(count * ln(count)) / F.sum(count))
    owner_features = (
        events.groupBy("actor", repository_owner("repo"))
        .count()
        .groupBy("actor")
        .agg(F.count("*").alias("owners"), entropy.alias("spread"))
    )
    return timing_features.join(owner_features, "actor")


def exclude_automated_accounts(facts: Facts) -> Facts:
    """Filter out the facts of accounts flagged as automated."""
    automated_actors = materialize(
        detect_automation(facts).filter("is_automated").select("actor")
    )
    return facts.without(broadcast_if_small(automated_actors))


def classify_from_reviews(
    events: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Train on moderator reviews before ``cutoff`` and predict ``machine_probability`` per account.

    ``earlier_opinion`` is the majority vote of those reviews. ``later_opinion`` is the majority
    vote of the held-out reviews on or after the cutoff. Each is null if there is no majority.
    """
    vote = col("automated").cast("int") * 2 - 1
    reviewed_on = col("reviewed_on")
    periods = {
        "earlier_opinion": reviewed_on < cutoff,
        "later_opinion": reviewed_on >= cutoff,
    }
    majority_votes = (
        (nullifzero(F.sum(when(in_period, vote))) > 0).alias(name)
        for name, in_period in periods.items()
    )
    labels = reviews.groupBy("actor").agg(*majority_votes)
    accounts = materialize(score_accounts(events).join(labels, "actor", "left"))
    features = [
        asinh(greatest(name, lit(0.0)))
        for name in (*EVIDENCE_COLUMNS, "automation_score")
    ]
    label = col("earlier_opinion")
    probability = fit_probability(accounts.filter(label.isNotNull()), features, label)
    return accounts.select(
        "actor", *EVIDENCE_COLUMNS, probability.alias("machine_probability"), *periods
    )


def _mean_resultant_length(cycle_fraction: Column) -> Column:
    """Aggregate phases to their mean resultant length: 1 if identical, 0 if evenly distributed."""
    return hypot(avg(sin(cycle_fraction * tau)), avg(cos(cycle_fraction * tau)))


def _compute_population_baseline(features: DataFrame) -> DataFrame:
    """Return one row of medians and the spread IQR, shrunk towards the priors for small samples."""
    account_count = F.count("*")

    def shrink_to_prior(estimate: Column, prior: float) -> Column:
        return (account_count * coalesce_zero(estimate) + PRIOR_ACCOUNTS * prior) / (
            account_count + PRIOR_ACCOUNTS
        )

    median_hour_variance = percentile_approx("sleeplessness", 0.5)
    quartiles = percentile_approx("spread", [0.25, 0.5, 0.75])
    spread_iqr = greatest(quartiles[2] - quartiles[0], lit(PRIOR_SPREAD_RANGE / 2))
    baseline = struct(
        shrink_to_prior(median_hour_variance, PRIOR_SLEEPLESSNESS).alias(
            "sleeplessness"
        ),
        shrink_to_prior(quartiles[1], PRIOR_SPREAD).alias("spread"),
        shrink_to_prior(spread_iqr, PRIOR_SPREAD_RANGE).alias("spread_range"),
    )
    return features.agg(baseline.alias("usual"))
