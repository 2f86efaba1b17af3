"""Warehouse table types: full-refresh, batch-partitioned and date-partitioned.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from secrets import randbelow
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.keyed import (
    changes_by_key,
    latest_by_key,
    merge_by_key,
    require_not_null,
)
from tallyhouse.periods import ALL_DAYS, Days
from tallyhouse.runtime.folders import Folder
from tallyhouse.runtime.scratch import ScratchSpace

log = logging.getLogger(__name__)

# Hadoop commits all completed task output stored under a job's attempt ID, which Spark leaves
# at 0. A unique ID stops an append from also committing output left by a crashed writer.
JOB_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"

TARGET_FILE_BYTES = 128 * 2**20

AnyTable = TypeVar("AnyTable", bound="Table")


@dataclass(frozen=True, eq=False)
class TableSpec(Generic[AnyTable]):
    """A table definition. The ``version`` columns determine the latest row for each ``key``."""

    kind: type[AnyTable]
    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()


class Table:
    """An unpartitioned table."""

    partitions: tuple[str, ...] = ()

    def __init__(self, spec: TableSpec, name: str, folder: Folder) -> None:
        self.spec = spec
        self.name = name
        self.folder = folder
        self.spark = folder.spark

    def ensure(self) -> None:
        """Create the table if it does not exist, and register files written by earlier runs."""
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.spec.schema
        )
        # Set dynamic overwrite as a table option so it applies to every writer in every session.
        # insertInto ignores the writer option of that name and would delete all other partitions.
        partition_ddl = ", ".join(self.partitions) and (
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(self.partitions)})"
        )
        has_files = self.folder.exists()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            f"{partition_ddl} LOCATION {to_sql_literal(self.folder.path)}"
        )
        if has_files:
            self._take_up_files()
        else:
            self.folder.create()

    def is_settled(self) -> bool:
        """Return True unless a running or interrupted write could leave stored rows missing."""
        return True

    def recover(self) -> None:
        """Recover from an interrupted write. A no-op for most tables, which only need a rerun."""

    def read(self) -> DataFrame:
        return self._conform(self.spark.table(self.name))

    def append(self, df: DataFrame) -> None:
        self._add_files(df)
        self._take_up_files()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table or, if partitioned, the partitions in ``df`` once fully computed."""
        self._insert_overwrite(self._arrange(df))

    def clear(self) -> None:
        self.spark.sql(f"INSERT OVERWRITE {self.name} {self._no_rows()}")

    def _add_files(self, df: DataFrame) -> None:
        writer = self._arrange(df).write.option(
            JOB_ATTEMPT_OPTION, 1 + randbelow(2**31 - 1)
        )
        writer.parquet(self.folder.path, mode="append", partitionBy=self.partitions)

    def _insert_overwrite(self, prepared_df: DataFrame) -> None:
        prepared_df.write.insertInto(self.name, overwrite=True)
        # Refresh explicitly, because a streaming query writes through its own session.
        self.spark.catalog.refreshTable(self.name)

    def _clear_partition(self, value: str) -> None:
        # Dropping a partition of an external table does not delete its files, so empty it first.
        partition_spec = f"PARTITION ({self.partitions[0]} = {to_sql_literal(value)})"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} {self._no_rows()}"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")

    def _no_rows(self) -> str:
        return f"SELECT {', '.join('NULL' for _ in self._data_columns())} WHERE false"

    def _take_up_files(self) -> None:
        if self.partitions:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _fingerprint(self, df: DataFrame) -> tuple:
        """Return the row count and an order-independent checksum (the sum of the row hashes)."""
        row_hash = xxhash64(*self._data_columns()).cast("decimal(38)")
        return df.agg(count("*"), F.sum(row_hash)).first()

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.schema.names)

    def _data_columns(self) -> list[str]:
        return [name for name in self.spec.schema.names if name not in self.partitions]

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing. Inserts resolve by position, with partition columns last."""
        return df.select(*self._data_columns(), *self.partitions)


class BatchTable(Table):
    """An incremental table with one partition per batch. Writing a batch again replaces it."""

    partition = "batch"
    partitions = (partition,)

    def write_batch(self, batch_name: str, df: DataFrame) -> None:
        if not re.fullmatch(r"[\w-]+", batch_name, re.ASCII):
            raise ValueError(
                f"{batch_name!r} is not a batch name of letters, digits and dashes"
            )
        if (self.folder / f"{self.partition}={batch_name}").exists():
            self._clear_partition(batch_name)
        self.overwrite(df.withColumn(self.partition, lit(batch_name)))

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as a batch named after its content fingerprint. Evaluates ``df`` twice."""
        row_count, checksum = self._fingerprint(df)
        if row_count:
            self.write_batch(f"rows-{row_count}-{checksum}", df)

    def read_batch(self, batch_name: str) -> DataFrame:
        return (
            self.read().filter(col(self.partition) == batch_name).drop(self.partition)
        )


class DatedBatchTable(Table):
    """An incremental table partitioned by date and then batch, so reads can prune by date."""

    partitions = ("event_date", "batch")

    def write_batch(self, batch_name: str, df: DataFrame) -> None:
        """Write a batch. Idempotent for the same rows and batch name."""
        self.overwrite(df.withColumn("batch", lit(batch_name)))

    def _arrange(self, df: DataFrame) -> DataFrame:
        return super()._arrange(df).hint("rebalance", "event_date")


class DailyTable(Table):
    """A keyed table with one partition per day. A key always belongs to the same partition."""

    partition = "event_date"
    partitions = (partition,)

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {date.fromisoformat(row[0].split("=")[1]) for row in partitions}

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        return super().read().filter(days.cover(col(self.partition)))

    def start_from(self, df: DataFrame) -> None:
        """Run the initial load of a new table. This is a no-op once a load has completed."""
        if self.folder.is_marked("STARTED"):
            return
        existing_days = Days.listed(self.days())
        self.overwrite(df.filter(~existing_days.cover(col(self.partition))))
        self.folder.mark("STARTED")

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite the partitions for ``days``, dropping those that have no rows in ``df``."""
        df = df.filter(days.cover(col(self.partition)))
        stale_days = {day for day in self.days() if day in days}
        days_to_drop = stale_days - Days.found_in(df).only if stale_days else set()
        self.overwrite(df)
        for day in sorted(days_to_drop):
            self._clear_partition(day.isoformat())

    def upsert(self, batch_df: DataFrame, keep_newer: bool = False) -> Days:
        """Insert new keys, update existing ones, and return the days present in the batch.

        New keys are appended, even if they arrive late. A partition is rewritten only if one of its
        stored rows changes. ``batch_df`` is evaluated several times and must be deterministic.
        For ``keep_newer`` see :func:`~tallyhouse.operators.keyed.merge_by_key`.
        """
        key = self.spec.key
        version = self.spec.version
        date_col = col(self.partition)
        batch_df = self._conform(batch_df)
        batch_days, in_key_range = self._extent(batch_df)
        overlap_days = batch_days.only & self.days()
        updated_days = set()
        if overlap_days:
            stored_df = self.read(Days.listed(overlap_days)).filter(in_key_range)
            overlap_df = batch_df.filter(Days.listed(overlap_days).cover(date_col))
            updated_days = self._append_new(
                changes_by_key(stored_df, overlap_df, key, version, keep_newer)
            )

        days_to_write = Days.listed(batch_days.only - overlap_days | updated_days)
        batch_df = batch_df.filter(days_to_write.cover(date_col))
        if updated_days:
            with self._safety_copy(self.read(days_to_write)) as stored_df:
                self.overwrite(
                    merge_by_key(stored_df, batch_df, key, version, keep_newer)
                )
        elif days_to_write.only:
            self.overwrite(latest_by_key(batch_df, key, version))
        return batch_days

    def rewrite_days(self, df: DataFrame, days: Days) -> None:
        """Like :meth:`replace_days`, for a DataFrame derived from this same table.

        The backup holds the new rows, so a crash leaves no copy of a deleted row behind.
        """
        if days.only == frozenset():
            return
        with self._safety_copy(df.filter(days.cover(col(self.partition)))) as staged_df:
            self.replace_days(staged_df, days)

    def files(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return the file count (``files``) and total size (``bytes``) of each partition."""
        df = self.spark.table(self.name).filter(days.cover(col(self.partition)))
        files_df = df.select(
            self.partition, "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        aggregates = count("*").alias("files"), F.sum("file_size").alias("bytes")
        return files_df.groupBy(self.partition).agg(*aggregates)

    def compact(self, days: Days, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions that have more files than their size requires. Rows are unchanged.

        Compaction shrinks the data, so it repeats until another run would be a no-op.
        """
        target_file_count = ceil(col("bytes") / target_file_bytes)
        while True:
            fragmented_df = self.files(days).filter(col("files") > target_file_count)
            if not (
                file_counts := dict(
                    fragmented_df.select(self.partition, target_file_count).collect()
                )
            ):
                return
            self._merge_files(file_counts)

    def is_settled(self) -> bool:
        return not self._unsettled_copies()

    def leftover_copies(self) -> list[Folder]:
        """List the backups left by crashed writers. Deleting them is up to the table's owner."""
        return self._safety_folder().children()

    def recover(self) -> None:
        """Restore the partitions that a writer was overwriting when its process was killed."""
        for backup in self._unsettled_copies():
            log.warning("%s: restoring the days saved in %s", self.name, backup.path)
            self.overwrite(self._read_copy(backup))
            backup.mark("SETTLED")

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance so a small partition gets one file and a large one is split across tasks."""
        validated_df = require_not_null(
            super()._arrange(df), [*self.spec.key, self.partition]
        )
        rebalanced_df = validated_df.hint("rebalance", self.partition)
        return rebalanced_df.sortWithinPartitions(self.partition, *self.spec.key)

    def _extent(self, batch_df: DataFrame) -> tuple[Days, Column]:
        """Return the batch's days and a predicate for its min/max range of the first key column.

        Null keys fail here, before anything is written.
        """
        leading_key = self.spec.schema[self.spec.key[0]]
        required_cols = {*self.spec.key, self.partition}
        # Cast the bounds to strings so they round-trip through Python unchanged in any time zone.
        bounds = (agg_fn(leading_key.name).cast("string") for agg_fn in (F.min, F.max))
        aggregates = (
            collect_set(self.partition),
            *bounds,
            bit_or(F.hash(*required_cols)),
        )
        days, *bound_values, _ = (
            require_not_null(batch_df, required_cols).agg(*aggregates).first()
        )
        min_key, max_key = (
            lit(value).cast(leading_key.dataType) for value in bound_values
        )
        return Days.listed(set(days)), col(leading_key.name).between(min_key, max_key)

    def _append_new(self, changes_df: DataFrame) -> set[date]:
        """Append the changes for insert-only days, and return the days that have updates."""
        date_col = col(self.partition)
        has_updates = dict(
            changes_df.groupBy(date_col).agg(bool_or("replaces")).collect()
        )
        if insert_only_days := {day for day in has_updates if not has_updates[day]}:
            self._add_files(
                changes_df.filter(Days.listed(insert_only_days).cover(date_col))
            )
            self.spark.catalog.refreshTable(self.name)
        return has_updates.keys() - insert_only_days

    def _merge_files(self, file_counts: dict[date, int]) -> None:
        """Rewrite each day to its file count, one per task, validating rows before and after."""
        days = Days.listed(set(file_counts))
        date_col = col(self.partition)
        task_offset, file_count = (
            map_from_arrays(lit(list(file_counts)), lit(values[: len(file_counts)]))[
                date_col
            ]
            for values in (
                [0, *accumulate(file_counts.values())],
                [*file_counts.values()],
            )
        )
        task_id = (task_offset + pmod(xxhash64(*self.spec.key), file_count)).cast("int")
        expected_fingerprint = self._fingerprint(self.read(days))

        def validate_fingerprint(df: DataFrame) -> None:
            if self._fingerprint(df) != expected_fingerprint:
                raise RuntimeError(
                    f"merging files would have changed the rows of {self.name}"
                )

        with self._safety_copy(self.read(days), validate_fingerprint) as backup_df:
            repartitioned_df = Table._arrange(self, backup_df).repartitionById(
                sum(file_counts.values()), task_id
            )
            self._insert_overwrite(
                repartitioned_df.sortWithinPartitions(date_col, *self.spec.key)
            )
            validate_fingerprint(self.read(days))
            if not self.files(days).filter(col("files") > file_count).isEmpty():
                raise RuntimeError(
                    "spark.sql.files.maxRecordsPerFile splits the merged files"
                )

    def _unsettled_copies(self) -> list[Folder]:
        backups = self.leftover_copies()
        return [
            b for b in backups if b.is_marked("COMPLETE") and not b.is_marked("SETTLED")
        ]

    @contextmanager
    def _safety_copy(
        self, df: DataFrame, validate: Callable | None = None
    ) -> Iterator[DataFrame]:
        """Back up whole partitions during an overwrite. ``validate`` may reject the backup.

        Spark commits an overwrite by deleting each old partition and then moving the new one in.
        Stored rows may have no other source, so a crash between those steps must not lose them.
        """
        backup = ScratchSpace(self.spark, "days", self._safety_folder())
        self._conform(df).write.parquet(backup.folder.path)
        backup_df = self._read_copy(backup.folder)
        if validate:
            validate(backup_df)
        backup.folder.mark("COMPLETE")
        try:
            yield backup_df
        except Exception:
            self.overwrite(backup_df)
            self._discard(backup)
            raise
        self._discard(backup)

    @staticmethod
    def _discard(backup: ScratchSpace) -> None:
        # Write the marker first so a partially deleted backup is never restored.
        backup.folder.mark("SETTLED")
        backup.remove()

    def _safety_folder(self) -> Folder:
        return Folder(self.spark, f"{self.folder.path}.safety")

    def _read_copy(self, backup: Folder) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(backup.path)


def to_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL clauses that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
