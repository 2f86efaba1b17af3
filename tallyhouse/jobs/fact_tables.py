"""Write to both fact tables and migrate unpartitioned tables into them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    isnull,
)

from tallyhouse.functions.times import day_of
from tallyhouse.operators.unions import union_tagged
from tallyhouse.periods import ALL_DAYS, ONE_DAY, Days
from tallyhouse.plans.facts import FACT_KINDS, FactKind, Facts
from tallyhouse.runtime.parallel import map_parallel
from tallyhouse.runtime.scratch import materialize
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.tables import TARGET_FILE_BYTES


class FactTables:
    """A warehouse's fact tables, created if absent and open for writing."""

    def __init__(
        self, warehouse: Warehouse, kinds: Sequence[FactKind] = FACT_KINDS
    ) -> None:
        self.spark = warehouse.spark
        tables = map_parallel(
            self.spark, lambda kind: warehouse.open(kind.table), kinds
        )
        self.tables = dict(zip(kinds, tables, strict=True))

    def upsert(self, events: DataFrame, keep_newer: bool = False) -> Days:
        """Upsert flattened events and return the affected days.

        Each event type commits independently: if one fails, the other still completes.
        """

        def upsert_kind(kind: FactKind) -> frozenset:
            return self.tables[kind].upsert(kind.candidates(events), keep_newer).only

        return Days.listed(
            frozenset().union(*map_parallel(self.spark, upsert_kind, self.tables))
        )

    def compact(self, days: Days, file_bytes: int = TARGET_FILE_BYTES) -> None:
        tables = self.tables.values()
        map_parallel(self.spark, lambda table: table.compact(days, file_bytes), tables)

    def file_counts(self, output_col: str) -> DataFrame:
        """Return the number of data files per ``event_type`` and day as ``output_col``."""
        files_by_type = {
            kind.event_type: table.files() for kind, table in self.tables.items()
        }
        return (
            union_tagged("event_type", files_by_type)
            .drop("bytes")
            .withColumnRenamed("files", output_col)
        )

    def read(self, days: Days = ALL_DAYS) -> Facts:
        return Facts(*(self.tables[kind].read(days) for kind in FACT_KINDS))


def read_facts(warehouse: Warehouse) -> Facts:
    """Read the warehouse's fact tables for read-only use."""
    tables = [kind.table for kind in FACT_KINDS]
    return Facts(*map_parallel(warehouse.spark, warehouse.read, tables))


def compact_finished_days(
    warehouse: Warehouse, cutoff: date, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions before ``cutoff`` and return row and file counts for all partitions."""
    tables = FactTables(warehouse)
    group_keys = ["event_type", "event_date"]
    files_before = materialize(tables.file_counts("files_before"))
    tables.compact(Days(last=cutoff - ONE_DAY), file_bytes)
    loaded_hours = count_distinct(hour("created_at")).alias("loaded_hours")
    dated_facts = tables.read().tagged().withColumn("event_date", day_of("created_at"))
    stats = dated_facts.groupBy(*group_keys).agg(
        count("*").alias("fact_rows"), loaded_hours
    )
    return stats.join(files_before, group_keys).join(
        tables.file_counts("files_after"), group_keys
    )


def partition_facts(source: Facts, warehouse: Warehouse) -> Facts:
    """Copy unpartitioned fact tables into daily warehouse partitions and reconcile row counts."""

    def copy_table(kind_and_df: tuple[FactKind, DataFrame]) -> DataFrame:
        kind, df = kind_and_df
        table = warehouse.open(kind.table)
        dated_facts = kind.table_rows(df)
        table.overwrite(dated_facts)
        expected = _count_rows_per_day(dated_facts)
        actual = _count_rows_per_day(table.read())
        mismatched_days = sorted(
            str(day) for day in expected if actual.get(day) != expected[day]
        )
        if mismatched_days:
            raise RuntimeError(
                f"{table.name} differs from its source on {', '.join(mismatched_days)}"
            )
        return table.read()

    return Facts(*map_parallel(warehouse.spark, copy_table, source.by_kind()))


def _count_rows_per_day(df: DataFrame) -> dict:
    return dict(df.groupBy("event_date").count().collect())


def profile_partitions(facts: Facts) -> DataFrame:
    """Return row, actor, repo and incomplete-row counts and the time span per type and day."""

    def flag_incomplete(kind: FactKind, df: DataFrame) -> DataFrame:
        incomplete = greatest(*map(isnull, kind.values)).alias("incomplete")
        return df.select("event_date", "created_at", "actor", "repo", incomplete)

    facts_by_type = {
        kind.event_type: flag_incomplete(kind, df) for kind, df in facts.by_kind()
    }
    return (
        union_tagged("event_type", facts_by_type)
        .groupBy("event_type", "event_date")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("actor").alias("actors"),
            count_distinct("repo").alias("repos"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count_if("incomplete").alias("incomplete_rows"),
        )
    )
