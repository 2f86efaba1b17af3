"""Replay stored tables as streams to run streaming jobs on historical data."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.facts import Facts
from tallyhouse.runtime.parallel import map_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.sources import Source
from tallyhouse.sources.dataset import TABLE_SCHEMAS, Dataset
from tallyhouse.sources.dumps import read_dumps, stream_dumps, write_dumps
from tallyhouse.streaming.runner import Progress


class Replay:
    """Streams a data directory's tables, unchanged, in roughly ``num_batches`` micro-batches.

    Temporary copies and the ``progress`` checkpoint are deleted when the context manager exits.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, num_batches: int = 3
    ) -> None:
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.batches = num_batches
        self.scratch = ScratchSpace(spark, "replay")
        self.progress = Progress((self.scratch.folder / "progress").path)

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info) -> None:
        self.scratch.remove()

    def source(self, table_name: str, schema: StructType | None = None) -> Source:
        """Return a rate-limited source for the table, or for just the fields in ``schema``.

        File streams consume whole files, so a table with enough files is streamed in place.
        Otherwise it is first copied, without a shuffle, into files of at most one batch each.
        """
        source = self.data.source(table_name)
        schema = schema or TABLE_SCHEMAS[table_name]
        df = source.read(self.spark, schema)
        if len(df.inputFiles()) < self.batches:
            source = Source((self.scratch.folder / table_name).path)
            batch_size = ceil(df.count() / self.batches)
            df.write.option("maxRecordsPerFile", batch_size).parquet(source.path)
            df = source.read(self.spark, schema)
        return Source(
            source.path, options={"maxFilesPerTrigger": str(self._files_per_batch(df))}
        )

    def stream(self, table_name: str) -> DataFrame:
        return self.source(table_name).stream(self.spark, TABLE_SCHEMAS[table_name])

    def facts(self) -> Facts:
        table_names = ["stored_pushes", "stored_pull_requests"]
        return Facts(*map_parallel(self.spark, self.stream, table_names))

    def dumps(self) -> DataFrame:
        """Rebuild the dump files from the event lines and read them as a stream."""
        dumps_dir = (self.scratch.folder / "dumps").path
        write_dumps(self.data.lines, dumps_dir)
        files_per_batch = self._files_per_batch(read_dumps(self.spark, dumps_dir))
        return stream_dumps(self.spark, dumps_dir, files_per_batch)

    def _files_per_batch(self, df: DataFrame) -> int:
        return max(1, ceil(len(df.inputFiles()) / self.batches))
