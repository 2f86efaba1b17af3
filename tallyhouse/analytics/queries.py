"""Entry points for running the analytics reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    funnel,
    pull_requests,
    pushes,
    repositories,
    rooms,
    users,
)
from tallyhouse.sources.dataset import Dataset


def monthly_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published daily user mart by month."""
    return users.compute_monthly_rollup(Dataset(spark, data_dir).user_days)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling 1-, 7- and 28-day windows."""
    return users.count_rolling_active_users(Dataset(spark, data_dir).facts)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return users.compute_cohort_retention(Dataset(spark, data_dir).facts)


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return users.compute_growth_accounting(Dataset(spark, data_dir).facts)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's longest and current streak of consecutive active days."""
    return users.streaks(Dataset(spark, data_dir).facts)


def work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on gaps of more than 30 minutes."""
    return users.sessionize(Dataset(spark, data_dir).facts)


def push_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 60-minute window with the most pushes, to help detect automation."""
    return users.find_peak_hours(Dataset(spark, data_dir).pushes)


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pull request with its state and time to close."""
    return pull_requests.compute_lifecycles(Dataset(spark, data_dir).pull_requests)


def pull_request_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of pull requests still open by age, right-censoring those not closed."""
    return pull_requests.compute_survival_curve(Dataset(spark, data_dir).pull_requests)


def open_pull_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day open pull request counts per repository."""
    return pull_requests.compute_daily_backlog(Dataset(spark, data_dir).pull_requests)


def last_push_before_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repository's latest push as of the time each pull request was opened."""
    return pull_requests.join_openings_to_last_push(Dataset(spark, data_dir).facts)


def pushes_while_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repository's pushes and commits while each pull request was open."""
    return pull_requests.count_pushes_while_open(Dataset(spark, data_dir).facts)


def new_contributors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's daily, first-time and cumulative contributors."""
    return repositories.compute_contributor_growth(Dataset(spark, data_dir).pushes)


def top_repositories_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five repositories per day by commit count."""
    return repositories.get_daily_top_repositories(Dataset(spark, data_dir).pushes)


def trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories per week by gain in active users."""
    return repositories.get_weekly_trending_repositories(Dataset(spark, data_dir).facts)


def owner_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly push totals and exact contributor counts by repository, owner and site."""
    return repositories.compute_monthly_totals(Dataset(spark, data_dir).pushes)


def branch_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pushes per branch and tag, marking each repository's most active branch as main."""
    return repositories.compute_branch_activity(Dataset(spark, data_dir).pushes)


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's pushes are among its top contributors."""
    return repositories.compute_contributor_concentration(
        Dataset(spark, data_dir).pushes
    )


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's watch, fork and pull request funnel and median conversion time."""
    return funnel.funnel(Dataset(spark, data_dir).slim_documents)


def trimmed_push_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's trimmed mean push size, excluding outliers such as bulk imports."""
    return pushes.compute_trimmed_mean_sizes(Dataset(spark, data_dir).pushes)


def push_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact site-wide percentiles of the time between a repository's consecutive pushes."""
    return pushes.compute_gap_percentiles(Dataset(spark, data_dir).pushes)


def distinct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pushed commits, deduplicated by repository and SHA."""
    return pushes.commits(Dataset(spark, data_dir).documents)


def room_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each room's coldest and hottest days per year after trimming by per-room percentiles."""
    return rooms.find_extreme_days_by_room(Dataset(spark, data_dir).readings)


def indoor_outdoor_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's daily median indoor and outdoor temperatures."""
    return rooms.compare_indoor_outdoor(Dataset(spark, data_dir).readings)


def room_insulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's insulation by regressing indoor on outdoor temperature."""
    return rooms.estimate_insulation(Dataset(spark, data_dir).readings)


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three consecutive unusually warm days per room."""
    return rooms.find_warm_spells(Dataset(spark, data_dir).readings)


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than two days in each room's temperature readings."""
    return rooms.detect_outages(Dataset(spark, data_dir).readings)


def fill_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily indoor temperature series per room, interpolating missing days."""
    return rooms.interpolate_missing_days(Dataset(spark, data_dir).readings)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier readings relative to each sensor's monthly median."""
    return rooms.detect_anomalies(Dataset(spark, data_dir).readings)
