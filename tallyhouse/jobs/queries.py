"""Run the batch jobs on a data folder. Each writes a new warehouse in the shared folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.catch_up import catch_up
from tallyhouse.jobs.export import export_in_time_order
from tallyhouse.jobs.fact_tables import partition_facts, profile_partitions, read_facts
from tallyhouse.jobs.file_load import load_dumps
from tallyhouse.jobs.late_events import load_late_documents
from tallyhouse.jobs.retention import erase_dormant
from tallyhouse.jobs.sensor_refresh import refresh_clean_readings, refresh_sensor_tables
from tallyhouse.operators.unions import union_tagged
from tallyhouse.periods import ALL_DAYS, ALL_HISTORY, Days, Hours
from tallyhouse.plans.events import FAILED, LOADED
from tallyhouse.plans.facts import PULL_REQUEST, PUSH, FactKind
from tallyhouse.runtime.scratch import ScratchSpace, new_scratch_path
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.dumps import write_dumps
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.layout import REPOSITORY_STATS, USER_ACTIVITY

SCHEDULED_HOUR = datetime(2015, 2, 28, 15)
SCHEDULED_DAY = date(2015, 2, 20)
BACKFILL_DAYS = Days(date(2015, 2, 1), date(2015, 2, 28))
RETENTION_CUTOFF = date(2015, 2, 1)


def catch_up_hourly_loads(
    spark: SparkSession, data_dir: str, hours: Hours = ALL_HISTORY
) -> DataFrame:
    """Catch up both fact tables and return the load status and counts for each hour."""
    data = Dataset(spark, data_dir)
    return catch_up(
        data.history, Warehouse.fresh(spark, data.facts.table_rows()), hours
    )


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump files and return the rows of both fact tables."""
    with ScratchSpace(spark, "dumps") as dumps:
        write_dumps(Dataset(spark, data_dir).lines, dumps.folder.path)
        return load_dumps(dumps.folder.path, Warehouse.fresh(spark)).tagged()


def refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history into the stored facts, refresh the marts, and return the user mart."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark, data.facts.table_rows() | data.published_marts)
    return load_late_documents(data.history, warehouse)[USER_ACTIVITY]


def erase_dormant_accounts(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Delete accounts with no activity since ``cutoff`` and return the repository mart."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark, data.facts.table_rows() | data.published_marts)
    return erase_dormant(warehouse, cutoff)


def partition_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored facts into the warehouse and profile each partition."""
    facts = Dataset(spark, data_dir).facts
    return profile_partitions(partition_facts(facts, Warehouse.fresh(spark)))


def clean_indoor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the table of cleaned indoor readings."""
    return refresh_clean_readings(
        Dataset(spark, data_dir).readings, Warehouse.fresh(spark)
    )


def yearly_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sensor job and return each year's coldest and hottest indoor days."""
    return refresh_sensor_tables(
        Dataset(spark, data_dir).readings, Warehouse.fresh(spark)
    )


def export_events_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export push and pull request events in chronological order and return them."""
    history = Dataset(spark, data_dir).history
    return export_in_time_order(spark, history, new_scratch_path(spark, "export"))
