"""Intermediate results persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.runtime.folders import Folder
from tallyhouse.runtime.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on process exit. The session's existing checkpoint directory is never overridden.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return ScratchSpace(spark, prefix).folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, retaining the files for later reads."""
    return ScratchSpace(df.sparkSession, "result").keep(df)


class ScratchSpace:
    """A per-run directory for intermediate tables, deleted on exit when used as a context manager.

    This is the only module in the library that deletes files, and it deletes only those it created.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: Folder | None = None
    ) -> None:
        self.spark = spark
        self.folder = (parent or get_shared_folder(spark)) / f"{prefix}-{uuid4().hex}"
        self._checkpoints: list[Folder] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate lineage and get size statistics."""
        path = (self.folder / uuid4().hex).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. Unlike :meth:`keep`, this preserves partitions and their row order."""
        get_shared_folder(self.spark)
        checkpointed_df = df.checkpoint()
        path = checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        self._checkpoints.append(Folder(self.spark, path.get()))
        return checkpointed_df

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all tables written by :meth:`keep` as one DataFrame. Each must match ``schema``."""
        return self.spark.read.schema(schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def remove(self) -> None:
        for folder in (self.folder, *self._checkpoints):
            file_system, path = folder.locate()
            file_system.delete(path, True)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
