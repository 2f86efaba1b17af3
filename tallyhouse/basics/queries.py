"""Standalone queries that run individual pipeline steps against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number, when

from tallyhouse.functions import times, values
from tallyhouse.operators.joins import attach_scalars
from tallyhouse.operators.keyed import latest_by_key, require_not_null
from tallyhouse.operators.percentiles import (
    TRIM_BAND,
    count_values,
    distributed_percentiles,
)
from tallyhouse.periods import ALL_DAYS, Days
from tallyhouse.plans import events, marts, sensors
from tallyhouse.plans.facts import CLOSED, OPENED, PULL_REQUEST, PUSH
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming.documents import ingest_documents
from tallyhouse.streaming.replay import Replay
from tallyhouse.warehouse import Warehouse, layout
from tallyhouse.warehouse.layout import FACT_KEY

FEBRUARY = Days(date(2015, 2, 1), date(2015, 2, 28))


# Event ingestion: documents to facts.


def document_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw type, timestamp, actor and repository of each document."""
    return events.select_envelopes(Dataset(spark, data_dir).documents)


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each document."""
    event_time = times.parse_event_time("created_at").alias("event_time")
    return Dataset(spark, data_dir).documents.select("seq", "created_at", event_time)


def pushed_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ref of each push document, or an empty string if it is null."""
    pushes = events.filter_by_kinds(Dataset(spark, data_dir).documents, [PUSH])
    return pushes.select("seq", values.coalesce_empty("payload.ref").alias("ref"))


def branch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct ref in the event history to the branch name stored in the facts."""
    refs = Dataset(spark, data_dir).documents.select("payload.ref").distinct()
    return refs.withColumn("branch", values.branch_name("ref"))


def push_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commits in each push document."""
    pushes = events.filter_by_kinds(Dataset(spark, data_dir).slim_documents, [PUSH])
    return pushes.select(
        "seq", values.list_length("payload.commits").alias("commit_count")
    )


def flat_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened pull request documents before validation and deduplication."""
    documents = events.filter_by_kinds(
        Dataset(spark, data_dir).documents, [PULL_REQUEST]
    )
    return events.flatten(documents).select("seq", *PULL_REQUEST.columns)


def broken_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid documents that cause their hourly load to fail."""
    flagged_events = events.get_events_in_hours(Dataset(spark, data_dir).slim_documents)
    return flagged_events.filter("is_broken").select("seq", "event_type", "hour_start")


def winning_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid documents by event type and fact key, keeping the highest ``seq``."""
    dedup_key = ["event_type", *FACT_KEY]
    valid_events = events.get_valid_events(
        Dataset(spark, data_dir).slim_documents, "event_id"
    )
    return latest_by_key(
        valid_events.select(*dedup_key, "seq", "event_id"), dedup_key, ["seq"]
    )


def events_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid push and pull request events in chronological order."""
    valid_events = events.get_valid_events(Dataset(spark, data_dir).slim_documents)
    return valid_events.select("seq", "event_type", *FACT_KEY).orderBy(
        "created_at", "seq"
    )


def untouched_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored pushes whose key matches no valid push in the event history."""
    dataset = Dataset(spark, data_dir)
    batch = PUSH.candidates(events.get_valid_events(dataset.slim_documents))
    return dataset.pushes.join(
        batch.select(*FACT_KEY).distinct(), list(FACT_KEY), "left_anti"
    )


def checked_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pushes, failing if any key column is null."""
    return require_not_null(Dataset(spark, data_dir).pushes, FACT_KEY)


def loaded_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly intervals containing pushes, with bounds in the source timestamp format."""
    hours = Dataset(spark, data_dir).pushes.select(
        times.hour_start("created_at").alias("hour")
    )
    return hours.distinct().select(
        times.format_event_time("hour").alias("interval_start"),
        times.format_event_time(col("hour") + times.minutes(60)).alias("interval_end"),
        times.format_partition_suffix("hour").alias("partition_suffix"),
    )


# Aggregation: facts to marts.


def pushes_on_days(
    spark: SparkSession, data_dir: str, days: Days = FEBRUARY
) -> DataFrame:
    """Return the pushes used to build the marts for ``days``."""
    return Dataset(spark, data_dir).facts.on_days(days).pushes


def push_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date under which each push is reported in the marts."""
    return PUSH.table_rows(Dataset(spark, data_dir).pushes).select(
        *FACT_KEY, "event_date"
    )


def pull_request_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored pull requests in the warehouse schema, with ``event_date`` and a null ``seq``."""
    return PULL_REQUEST.table_rows(Dataset(spark, data_dir).pull_requests)


def stacked_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null-padded union of both fact tables that the marts aggregate."""
    return Dataset(spark, data_dir).facts.activity()


def tagged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both fact tables, tagged with the event type."""
    return Dataset(spark, data_dir).facts.tagged()


def opening_and_closing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opened or closed PR number that each pull request event contributes to the mart."""
    action = col("action")
    pr_number = col("pr_number")
    number_cols = (
        when(action == a, pr_number).alias(f"{a}_number") for a in (OPENED, CLOSED)
    )
    return Dataset(spark, data_dir).pull_requests.select(*FACT_KEY, *number_cols)


def pushes_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes per user."""
    return (
        Dataset(spark, data_dir).pushes.groupBy("actor").agg(count("*").alias("pushes"))
    )


def commits_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum commit counts per repository."""
    commits = F.sum("commit_count").alias("commits")
    return Dataset(spark, data_dir).pushes.groupBy("repo").agg(commits)


def pushers_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct users who pushed to each repository."""
    pushers = count_distinct("actor").alias("pushers")
    return Dataset(spark, data_dir).pushes.groupBy("repo").agg(pushers)


def openings_and_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PR opened and closed events per repository, returning null instead of zero."""
    counts = (values.count_where(col("action") == a).alias(a) for a in (OPENED, CLOSED))
    return Dataset(spark, data_dir).pull_requests.groupBy("repo").agg(*counts)


def latest_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest closed PR number and latest close time per repository.

    The two values may come from different events.
    """
    is_closed = col("action") == CLOSED
    max_pr_number = values.max_where(is_closed, "pr_number").alias("highest_number")
    last_closed_at = values.max_where(is_closed, "created_at").alias("latest_at")
    return (
        Dataset(spark, data_dir)
        .pull_requests.groupBy("repo")
        .agg(max_pr_number, last_closed_at)
    )


def lifetime_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily push and pull request totals into one row per user."""
    sums = (
        F.sum(name).alias(name) for name in ("push_count", "pr_count", "total_commits")
    )
    daily_totals = marts.compute_user_totals(Dataset(spark, data_dir).facts)
    return daily_totals.groupBy("actor").agg(
        *sums, F.max("last_activity").alias("last_activity")
    )


# Sensor processing: readings to extreme days.


def indoor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose ``out_in`` value exactly matches the indoor label."""
    return Dataset(spark, data_dir).readings.filter(col("out_in") == sensors.INDOOR)


def reading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its parsed date."""
    return sensors.with_parsed_date(Dataset(spark, data_dir).readings)


def readings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per calendar year."""
    year = F.year("noted_date_dt").alias("year")
    return reading_days(spark, data_dir).groupBy(year).agg(count("*").alias("readings"))


def temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th and 95th percentiles of all temperatures."""
    counts = count_values(Dataset(spark, data_dir).readings, [], "temp")
    return distributed_percentiles(counts, "temp", TRIM_BAND).select(*TRIM_BAND)


def readings_with_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the percentile bounds used to trim outliers."""
    return attach_scalars(
        Dataset(spark, data_dir).readings, temperature_band(spark, data_dir)
    )


def readings_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indoor and outdoor readings within the percentile band."""
    readings = Dataset(spark, data_dir).readings
    return readings.filter(
        sensors.compute_temperature_band(readings).covers(col("temp"))
    )


def daily_temperature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily minimum and maximum temperature of the cleaned readings."""
    readings = Dataset(spark, data_dir).readings
    band = sensors.compute_temperature_band(readings)
    return sensors.compute_daily_ranges(sensors.clean_readings(readings, band))


def days_by_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of each year by minimum temperature, coldest first."""
    year_window = Window.partitionBy(F.year("noted_date_dt")).orderBy(
        "min_temp", "noted_date_dt"
    )
    return daily_temperature_ranges(spark, data_dir).withColumn(
        "place", row_number().over(year_window)
    )


def days_by_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of each year by maximum temperature, hottest first."""
    year_window = Window.partitionBy(F.year("noted_date_dt")).orderBy(
        desc("max_temp"), "noted_date_dt"
    )
    return daily_temperature_ranges(spark, data_dir).withColumn(
        "place", row_number().over(year_window)
    )


def yearly_temperature_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days with cleaned readings and the widest daily range per year."""
    daily_range = col("max_temp").cast("long") - col("min_temp")
    grouped_by_year = daily_temperature_ranges(spark, data_dir).groupBy(
        F.year("noted_date_dt").alias("year")
    )
    return grouped_by_year.agg(
        count("*").alias("days"), F.max(daily_range).alias("widest_swing")
    )


# Table writes.


def new_push_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push table after its initial load from the stored rows."""
    warehouse = Warehouse.fresh(spark, Dataset(spark, data_dir).facts.table_rows())
    return warehouse.open(PUSH.table).read().drop("seq")


def pull_requests_by_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pull request table by its catalog name."""
    warehouse = Warehouse.fresh(spark, Dataset(spark, data_dir).facts.table_rows())
    return spark.table(warehouse.open(PULL_REQUEST.table).name).select(
        *PULL_REQUEST.columns
    )


def user_mart_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each user mart partition after the initial load."""
    warehouse = Warehouse.fresh(spark, Dataset(spark, data_dir).published_marts)
    mart = warehouse.open(layout.USER_ACTIVITY).read()
    return mart.groupBy("event_date").agg(count("*").alias("users"))


def upserted_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push table after upserting all valid pushes, even from hours with invalid ones."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse.fresh(spark, dataset.facts.table_rows()).open(PUSH.table)
    table.upsert(PUSH.candidates(events.get_valid_events(dataset.slim_documents)))
    return table.read().select(*PUSH.columns)


def staged_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily job: stage the user mart and return its daily totals without publishing."""
    with Warehouse.fresh(spark).staging_table(layout.USER_ACTIVITY) as staging_table:
        staging_table.append(marts.user_activity(Dataset(spark, data_dir).facts))
        sums = (
            F.sum(name).alias(name)
            for name in ("push_count", "pr_count", "total_commits")
        )
        return materialize(staging_table.read().groupBy("event_date").agg(*sums))


def republished_user_days(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the published user mart after overwriting ``days``, clearing any that have no facts."""
    dataset = Dataset(spark, data_dir)
    mart = Warehouse.fresh(spark, dataset.published_marts).open(layout.USER_ACTIVITY)
    mart.replace_days(marts.user_activity(dataset.facts.on_days(days)), days)
    return mart.read()


def refreshed_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and return the quarantine table of readings rejected only for an invalid date."""
    readings = Dataset(spark, data_dir).readings
    invalid_readings = sensors.get_invalid_date_readings(
        readings, sensors.compute_temperature_band(readings)
    )
    return Warehouse.fresh(spark).replace(layout.UNDATED_READINGS, invalid_readings)


def streamed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event history into empty fact tables and return their tagged union."""
    with Replay(spark, data_dir) as replay:
        source = replay.source("event_history")
        return ingest_documents(
            source, Warehouse.fresh(spark), replay.progress
        ).tagged()
