"""Access to a data directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.plans.facts import Facts
from tallyhouse.sources.source import Source
from tallyhouse.warehouse import layout
from tallyhouse.warehouse.tables import TableSpec

TABLE_SCHEMAS = {
    "event_history": schemas.DOCUMENT,
    "event_lines": schemas.EVENT_LINE,
    "stored_pushes": schemas.PUSH,
    "stored_pull_requests": schemas.PULL_REQUEST,
    "published_user_days": schemas.USER_DAY,
    "published_repo_days": schemas.REPOSITORY_DAY,
    "sensor_readings": schemas.READING,
    "reported_events": schemas.REPORTED_EVENT,
    "account_reviews": schemas.ACCOUNT_REVIEW,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a data directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def source(self, table_name: str) -> Source:
        return Source(f"{self.folder}/{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        return self.source(table_name).read(self.spark, TABLE_SCHEMAS[table_name])

    @property
    def history(self) -> Source:
        return self.source("event_history")

    @property
    def documents(self) -> DataFrame:
        return self.table("event_history")

    @property
    def slim_documents(self) -> DataFrame:
        return self.history.read(self.spark, schemas.SLIM_DOCUMENT)

    @property
    def lines(self) -> DataFrame:
        return self.table("event_lines")

    @property
    def pushes(self) -> DataFrame:
        return self.table("stored_pushes")

    @property
    def pull_requests(self) -> DataFrame:
        return self.table("stored_pull_requests")

    @property
    def facts(self) -> Facts:
        return Facts(self.pushes, self.pull_requests)

    @property
    def user_days(self) -> DataFrame:
        return self.table("published_user_days")

    @property
    def repository_days(self) -> DataFrame:
        return self.table("published_repo_days")

    @property
    def published_marts(self) -> dict[TableSpec, DataFrame]:
        """The user and repository marts, for use as a warehouse's ``initial_rows``."""
        return {
            layout.USER_ACTIVITY: self.user_days,
            layout.REPOSITORY_STATS: self.repository_days,
        }

    @property
    def readings(self) -> DataFrame:
        return self.table("sensor_readings")
