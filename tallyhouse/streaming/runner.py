"""Run checkpointed streaming queries with ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.runtime.session import is_single_machine

BatchHandler = Callable[[str, DataFrame], None]

# Spark stores the query ID in the checkpoint and exposes it to batches as this local property.
STREAM_ID_PROPERTY = "sql.streaming.queryId"

# State never expires, so use RocksDB to keep it on executor disks rather than on the JVM heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Progress:
    """A streaming query's checkpoint location and trigger, specific to one job and warehouse.

    By default, a run processes all input available since the last run and returns. If ``every`` is
    set, e.g. to ``"1 hour"``, the query keeps running and polls for new input at that interval.
    """

    folder: str
    every: str | None = None

    def run(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Call ``handler(batch_name, batch_df)`` for each micro-batch.

        The handler must evaluate the DataFrame exactly once. Batch names are unique across all
        streams and stable across retries.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty(STREAM_ID_PROPERTY)
            handler(f"stream-{query_id}-{batch_id:012d}", batch_df)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.folder)
            .trigger(**trigger)
        )
        with _temporary_config_defaults(spark, _get_state_store_config(spark)):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_kept(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Like :meth:`run`, but materialize each batch so the handler can read it repeatedly."""

        def materialize_and_process(batch_name: str, batch_df: DataFrame) -> None:
            with ScratchSpace(stream.sparkSession, "batch") as scratch:
                handler(batch_name, scratch.keep(batch_df))

        self.run(stream, materialize_and_process, output_mode)


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, with one shuffle partition per core on a single machine.

    Each shuffle partition opens a state store, and the default of 200 is too many for one machine.
    """
    if not is_single_machine(spark):
        return ROCKSDB_STATE_STORE_CONFIG
    num_cores = spark.sparkContext.defaultParallelism
    return {
        **ROCKSDB_STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": str(num_cores),
    }


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query copies the config at startup."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
