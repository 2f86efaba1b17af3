"""User activity, retention and session metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from tallyhouse.functions.times import (
    hour_start,
    minutes,
    month_start,
    time_bucket_start,
    week_start,
)
from tallyhouse.functions.values import first_matching_label, max_where, coalesce_zero
from tallyhouse.functions.windows import preceding_rows_window
from tallyhouse.operators.joins import attach_scalars
from tallyhouse.operators.ordered import find_day_streaks
from tallyhouse.operators.skew import split_by_key_size
from tallyhouse.plans.facts import Facts

GROWTH_CATEGORIES = ("new", "retained", "returned", "lost")


def compute_monthly_rollup(user_days: DataFrame) -> DataFrame:
    """Aggregate the daily user mart by month. Ties for the busiest day go to the earliest date."""
    event_count = coalesce_zero("push_count").cast("long") + coalesce_zero("pr_count")
    return user_days.groupBy(
        month_start("event_date").alias("month_start"), "actor"
    ).agg(
        count("*").alias("active_days"),
        *(
            F.sum(name).alias(name)
            for name in ("push_count", "pr_count", "total_commits")
        ),
        F.max("last_activity").alias("last_activity"),
        min_by("event_date", struct(-event_count, "event_date")).alias("busiest_day"),
    )


def count_rolling_active_users(
    facts: Facts, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact active user counts over the trailing ``window_days`` for each day with activity.

    A user is counted only through their most recent active day, so each active day is carried
    forward until the user's next one. This allows rows to be pre-aggregated by carry-forward
    length (``reach``) instead of exploded per user.
    """
    max_window_days = max(window_days)
    next_active_date = lead("event_date").over(
        Window.partitionBy("actor").orderBy("event_date")
    )
    carry_forward_days = least(
        datediff(next_active_date, "event_date"), lit(max_window_days)
    )
    days_since_active = col("age")
    return (
        _get_active_days(facts)
        .withColumn("reach", carry_forward_days)
        .groupBy("event_date", "reach")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("event_date", days_since_active).alias("event_date"))
        .agg(
            F.min(days_since_active).alias("age"),
            *(
                F.sum(when(days_since_active < n, col("users"))).alias(f"active_{n}d")
                for n in window_days
            ),
        )
        .filter(days_since_active == 0)
        .drop("age")
    )


def compute_cohort_retention(facts: Facts) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first active week."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = (
        F.max("active_actors")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size")
    )
    return (
        _get_active_weeks(facts)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("actor")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_actors"))
        .select("cohort_week", "weeks_later", cohort_size, "active_actors")
        .withColumn("retention", col("active_actors") / col("cohort_size"))
    )


def compute_growth_accounting(facts: Facts) -> DataFrame:
    """Count new, retained, reactivated (``returned``) and churned (``lost``) users per week.

    ``lost`` counts users active in the previous week but not this one, even if this week has no
    activity. Only the week after the data ends is excluded, because its churn is unknown.
    """
    actor_window = Window.partitionBy("actor").orderBy("week")
    gap_days = datediff("week", lag("week").over(actor_window))
    active_status = first_matching_label(
        new=gap_days.isNull(), retained=gap_days == 7
    ).otherwise("returned")
    next_week = date_add("week", 7)
    churn_status = when(~lead("week").over(actor_window).eqNullSafe(next_week), "lost")
    transitions = stack(lit(2), "week", "arrival", next_week, "departure").alias(
        "week_start", "move"
    )
    counts = (
        count_if(col("move") == category).alias(category)
        for category in GROWTH_CATEGORIES
    )
    last_week = facts.activity().agg(week_start(F.max("created_at"))).scalar()
    return (
        _get_active_weeks(facts)
        .withColumns({"arrival": active_status, "departure": churn_status})
        .select(transitions)
        .groupBy("week_start")
        .agg(*counts)
        .filter(col("week_start") <= last_week)
    )


def streaks(facts: Facts) -> DataFrame:
    """Summarize each user's streaks of consecutive active days: count, longest and current."""
    user_streaks = find_day_streaks(_get_active_days(facts), ["actor"], "event_date")
    latest_day = facts.activity().agg(F.max("event_date").alias("latest_day"))
    is_current = col("last_day") == col("latest_day")
    longest_first = struct(-col("day_count"), "first_day")
    return (
        attach_scalars(user_streaks, latest_day)
        .groupBy("actor")
        .agg(
            F.sum("day_count").alias("active_days"),
            count("*").alias("streaks"),
            F.max("day_count").alias("longest_days"),
            min_by("first_day", longest_first).alias("longest_start"),
            coalesce_zero(max_where(is_current, "day_count")).alias("current_days"),
        )
    )


def sessionize(facts: Facts, gap_minutes: int = 30) -> DataFrame:
    """Group each user's events into sessions, splitting on inactivity longer than ``gap_minutes``."""

    def with_session_start(
        intervals: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        actor_window = Window.partitionBy("actor").orderBy(start_col)
        is_same_session = col(start_col) <= lag(end_col).over(actor_window) + minutes(
            gap_minutes
        )
        with_boundaries = intervals.withColumn(
            "opens_at", when(is_same_session, None).otherwise(col(start_col))
        )
        return with_boundaries.withColumn(
            "session_start", F.max("opens_at").over(actor_window)
        )

    def sessionize_by_event(events: DataFrame) -> DataFrame:
        return _aggregate_sessions(
            with_session_start(events, "created_at", "created_at")
        )

    def sessionize_by_bucket(events: DataFrame) -> DataFrame:
        """Sort time buckets instead of events, as a ``gap_minutes`` bucket cannot span sessions."""
        events = events.withColumn("slot", time_bucket_start("created_at", gap_minutes))
        buckets = events.groupBy("actor", "slot").agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
        session_starts = with_session_start(buckets, "first_at", "last_at")
        return _aggregate_sessions(events.join(session_starts, ["actor", "slot"]))

    return split_by_key_size(
        "actor",
        facts.activity(),
        plain=sessionize_by_event,
        spread=sessionize_by_bucket,
    )


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    return events.groupBy("actor", "session_start").agg(
        F.max("created_at").alias("session_end"),
        count_if("is_push").alias("pushes"),
        count_if(~col("is_push")).alias("pr_events"),
        coalesce_zero(F.sum("commit_count")).alias("commits"),
        count_distinct("repo").alias("repos"),
    )


def find_peak_hours(pushes: DataFrame) -> DataFrame:
    """Find each user's busiest 60-minute window starting at a push. Ties go to the earliest."""
    return split_by_key_size(
        "actor", pushes, plain=_find_peaks_single_pass, spread=_find_peaks_by_hour
    )


def _find_peaks_single_pass(pushes: DataFrame) -> DataFrame:
    # Subtracting two expanding window frames runs in linear time, unlike a sliding frame.
    window_spec = "PARTITION BY actor ORDER BY created_at"
    frame_bounds = (
        "UNBOUNDED PRECEDING AND INTERVAL '59:59.999999' MINUTE TO SECOND FOLLOWING"
    )
    count_expr = f"count(*) OVER ({window_spec} RANGE BETWEEN {frame_bounds}) - rank() OVER ({window_spec}) + 1"
    with_counts = pushes.selectExpr(
        "*", "created_at AS start", "1 AS here", f"{count_expr} AS size"
    )
    actor_window = Window.partitionBy("actor")
    return _count_peak_repos(
        with_counts.withColumns(
            {name: agg.over(actor_window) for name, agg in _peak_aggregates().items()}
        )
    )


def _find_peaks_by_hour(pushes: DataFrame) -> DataFrame:
    aggregates = (agg.alias(name) for name, agg in _peak_aggregates().items())
    first_hour = hour_start("peak_start")
    return _count_peak_repos(
        _count_pushes_in_next_hour(pushes)
        .groupBy("actor")
        .agg(*aggregates)
        .withColumn("hour", explode(array(first_hour, first_hour + minutes(60))))
        .join(pushes.withColumn("hour", hour_start("created_at")), ["actor", "hour"])
    )


def _peak_aggregates() -> dict[str, Column]:
    return {
        "total_pushes": F.sum("here"),
        "peak_pushes": F.max("size"),
        "peak_start": min_by("start", struct(-col("size"), "start")),
    }


def _count_peak_repos(pushes_with_peaks: DataFrame) -> DataFrame:
    peak_start = col("peak_start")
    created_at = col("created_at")
    return (
        pushes_with_peaks.filter(
            (created_at >= peak_start) & (created_at < peak_start + minutes(60))
        )
        .groupBy("actor", "total_pushes", "peak_pushes", "peak_start")
        .agg(count_distinct("repo").alias("peak_repos"))
    )


def _count_pushes_in_next_hour(pushes: DataFrame) -> DataFrame:
    """Count a user's pushes at each push time (``here``) and in the 60 minutes from it (``size``).

    The window covers the rest of the current clock hour and the matching start of the next.
    Duplicating each push one hour earlier turns both parts into running sums within a single
    hourly partition.
    """
    created_at = col("created_at")
    one = lit(1)
    zero = lit(0)
    push_markers = stack(
        lit(2), created_at, one, zero, created_at - minutes(60), zero, one
    )
    hour_window = Window.partitionBy("actor", "hour")
    preceding_window = preceding_rows_window(["actor", "hour"], "start")
    net_change = coalesce_zero(
        F.sum(col("an_hour_later") - col("here")).over(preceding_window)
    )
    return (
        pushes.select("actor", push_markers.alias("start", "here", "an_hour_later"))
        .groupBy("actor", "start")
        .agg(F.sum("here").alias("here"), F.sum("an_hour_later").alias("an_hour_later"))
        .withColumn("hour", hour_start("start"))
        .withColumn("size", F.sum("here").over(hour_window) + net_change)
        .filter(col("here") > 0)
    )


def _get_active_days(facts: Facts) -> DataFrame:
    return facts.activity().select("actor", "event_date").distinct()


def _get_active_weeks(facts: Facts) -> DataFrame:
    return (
        facts.activity()
        .select("actor", week_start("created_at").alias("week"))
        .distinct()
    )
