"""Streaming jobs over facts: user activity, busy repository alerts and push-to-PR matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, max_by, window

from tallyhouse.functions.times import hour_start, minutes
from tallyhouse.functions.values import coalesce_zero
from tallyhouse.periods import Days
from tallyhouse.plans.facts import OPENED, Facts
from tallyhouse.plans.marts import user_activity
from tallyhouse.streaming.runner import Progress
from tallyhouse.warehouse import Warehouse, layout


def maintain_user_activity(
    facts: Facts, warehouse: Warehouse, progress: Progress
) -> DataFrame:
    """Apply the daily job's aggregation to fact streams and upsert each batch's changed rows.

    The totals overwrite existing mart rows, so the streams must include every fact for the days
    they cover.
    """
    mart = warehouse.open(layout.USER_ACTIVITY)
    progress.run_kept(
        user_activity(facts), lambda _batch_name, df: mart.upsert(df), "update"
    )
    return mart.read()


def alert_on_busy_repositories(
    pushes: DataFrame, warehouse: Warehouse, progress: Progress, min_pushes: int = 3
) -> DataFrame:
    """Alert when a repository has at least ``min_pushes`` pushes in a one-hour sliding window.

    Windows start every 15 minutes. An alert is re-emitted whenever its window receives more
    pushes; the result contains the latest alert for each repository and window.
    """
    alerts = warehouse.open(layout.BUSY_REPOSITORY_ALERTS)
    measures = {
        "pushes": count("*"),
        "commits": coalesce_zero(F.sum("commit_count")),
        "last_push": F.max("created_at"),
    }
    busy_windows = (
        pushes.groupBy("repo", window("created_at", "60 minutes", "15 minutes"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter(col("pushes") >= min_pushes)
        .withColumn("window_start", col("window.start"))
    )
    progress.run(busy_windows, alerts.write_batch, "update")
    by_window = alerts.read().groupBy("repo", "window_start")
    return by_window.agg(*(max_by(name, "pushes").alias(name) for name in measures))


def match_pushes_to_openings(
    facts: Facts, warehouse: Warehouse, progress: Progress
) -> DataFrame:
    """Join each opened PR to its author's pushes to that repository in the preceding 60 minutes.

    The lag between the streams is unbounded, so no row can be evicted. A native stream-stream join
    would retain both streams in full in the state store. Instead, rows are appended to a table,
    and each batch reads only the partitions for its own and adjacent days.
    """
    activity, matches = map(
        warehouse.open, (layout.MATCHABLE_ACTIVITY, layout.PUSHES_BEFORE_OPENING)
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        activity.write_batch(batch_name, batch_df)
        candidates_df = activity.read().filter(
            Days.found_in(batch_df).with_neighbours().cover(col("event_date"))
        )
        new_df = candidates_df.filter(col("batch") == batch_name)
        existing_df = candidates_df.filter(col("batch") != batch_name)
        matches.write_batch(
            batch_name,
            _join_openings_to_pushes(new_df, candidates_df).union(
                _join_openings_to_pushes(existing_df, new_df)
            ),
        )

    progress.run_kept(
        facts.activity().filter(col("is_push") | (col("action") == OPENED)),
        process_batch,
    )
    return matches.read().drop("batch")


def _join_openings_to_pushes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Range-join the opened PRs in ``left_df`` to the pushes in ``right_df``.

    The join key includes an hourly bucket, so each PR is compared with at most two hours of its
    author's pushes to that repository.
    """
    opened_at = col("opened_at")
    hour_bucket = hour_start("created_at")
    opened_prs = left_df.filter(~col("is_push")).select(
        "actor",
        "repo",
        explode(array(hour_bucket - minutes(60), hour_bucket)).alias("hour"),
        col("created_at").alias("opened_at"),
        "pr_number",
    )
    pushes = right_df.filter("is_push").select(
        "actor",
        "repo",
        hour_bucket.alias("hour"),
        col("created_at").alias("pushed_at"),
        "ref",
        "commit_count",
    )
    within_lookback = col("pushed_at").between(opened_at - minutes(60), opened_at)
    return opened_prs.join(pushes, ["actor", "repo", "hour"]).filter(within_lookback)
