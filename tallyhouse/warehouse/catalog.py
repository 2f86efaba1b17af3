"""Manage a warehouse directory with one Spark catalog namespace per layer."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.folders import Folder
from tallyhouse.runtime.scratch import ScratchSpace, new_scratch_path
from tallyhouse.warehouse.tables import AnyTable, Table, TableSpec, to_sql_literal

STAGING_LAYER = "staging"


class Warehouse:
    """The collection of tables that a job writes to.

    All state is stored under ``root``, so no persistent metastore is required. Namespaces are
    named ``<name>_<layer>``; if ``name`` is omitted, it is derived from ``root``. ``initial_rows``
    seeds daily tables when they are first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        initial_rows: Mapping[TableSpec, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, str(root)).qualified()
        self.name = (
            name or f"warehouse_{sha256(self.root.path.encode()).hexdigest()[:16]}"
        )
        self.initial_rows = dict(initial_rows or {})
        if not re.fullmatch(r"[a-z]\w*", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} is not a plain lower-case identifier")

    @classmethod
    def fresh(
        cls,
        spark: SparkSession,
        initial_rows: Mapping[TableSpec, DataFrame] | None = None,
    ) -> Warehouse:
        """Create a new warehouse in the cluster's shared scratch directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), initial_rows=initial_rows
        )

    def open(self, spec: TableSpec[AnyTable]) -> AnyTable:
        """Open a table for a single writer, creating, recovering and seeding it as needed."""
        table = self._register(spec)
        table.recover()
        if spec in self.initial_rows:
            table.start_from(self.initial_rows[spec])
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. Unlike :meth:`open`, this never modifies data."""
        table = self._register(spec)
        if not table.is_settled():
            raise RuntimeError(
                f"a load into {table.name} is running, or stopped and needs a rerun"
            )
        return table.read()

    @contextmanager
    def staging_table(self, spec: TableSpec) -> Iterator[Table]:
        """Yield an empty table with the schema of ``spec`` and drop it on exit, even on failure."""
        with ScratchSpace(self.spark, spec.name, self.root / STAGING_LAYER) as scratch:
            name = f"{self._namespace(STAGING_LAYER)}.{spec.name}_{uuid4().hex}"
            table = Table(spec, name, scratch.folder)
            try:
                table.ensure()
                yield table
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {table.name}")

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return its new contents.

        The rows are staged first, so a failure computing ``df`` leaves the existing data intact.
        """
        table = self.open(spec)
        with self.staging_table(spec) as staging:
            staging.append(df)
            table.overwrite(staging.read())
        return table.read()

    def _register(self, spec: TableSpec[AnyTable]) -> AnyTable:
        table_dir = self.root / spec.layer / spec.name
        table = spec.kind(spec, f"{self._namespace(spec.layer)}.{spec.name}", table_dir)
        table.ensure()
        return table

    def _namespace(self, layer: str) -> str:
        namespace = f"{self.name}_{layer}"
        location = (self.root / layer).path
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {to_sql_literal(location)}"
        )
        if unquote(self.spark.catalog.getDatabase(namespace).locationUri) != location:
            raise ValueError(f"the namespace {namespace} belongs to another folder")
        return namespace
