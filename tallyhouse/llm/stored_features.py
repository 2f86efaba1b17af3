"""A feature matrix persisted to shared storage and read directly by model training tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyhouse.llm.classifier_chain import FeatureBlocks, Features
from tallyhouse.llm.support.arrays import owners
from tallyhouse.llm.support.batches import SLICE_BYTES, from_lists
from tallyhouse.llm.support.frames import Steps
from tallyhouse.runtime.parallel import map_parallel

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKED_SCHEMA = "block long, height long, rows binary, columns binary, values binary"


@dataclass(frozen=True)
class StoredFeatures:
    """Blocks of a sparse matrix with ``width`` columns, packed into about eight bytes per entry."""

    blocks: DataFrame
    width: int

    @classmethod
    def keep(cls, df: DataFrame, width: int, checkpoints: Steps) -> StoredFeatures:
        """Checkpoint ``columns`` and ``values`` lists as rows ordered by ``block`` and ``lot``."""

        def pack_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("lot")
            columns, counts = from_lists(table["columns"].combine_chunks())
            values = table["values"].combine_chunks().flatten()
            coo_arrays = owners(counts), columns.to_numpy(), values.to_numpy()
            typed_arrays = zip(
                coo_arrays, _packed_dtypes(len(table), width).items(), strict=True
            )
            packed = {
                name: [array.astype(dtype).tobytes()]
                for array, (name, dtype) in typed_arrays
            }
            return pa.table(
                {"block": table["block"][:1], "height": [len(table)], **packed}
            )

        return cls(
            checkpoints.keep(
                df.groupBy("block").applyInArrow(pack_block, PACKED_SCHEMA)
            ),
            width,
        )

    def apply_each(self, functions: Sequence[Callable]) -> list:
        """Run each function on the full matrix in a separate task and collect only the results.

        Arrow tasks reuse the Python workers of the other steps. With RDD tasks, every executor
        would start a second worker pool and hold its memory for the rest of the session. Small
        batches avoid an off-heap copy of the matrix in the JVM.
        """
        spark = self.blocks.sparkSession
        blocks = self.blocks.coalesce(1)
        tasks = (
            partial(_apply_to_blocks, function, self.width) for function in functions
        )
        result_dfs = [blocks.mapInArrow(task, "result binary") for task in tasks]
        original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
        try:
            results = map_parallel(spark, lambda df: df.collect(), result_dfs)
        finally:
            spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)
        return [cloudpickle.loads(row.result) for (row,) in results]


def _packed_dtypes(height: int, width: int) -> dict:
    row_dtype, column_dtype = map(np.min_scalar_type, (height, width))
    return {"rows": row_dtype, "columns": column_dtype, "values": np.float32}


def _apply_to_blocks(
    function: Callable, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_block(row: dict) -> Features:
        shape = row["height"], width
        coo_arrays = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _packed_dtypes(*shape).items()
        )
        return Features(*coo_arrays, shape)

    blocks = {
        row["block"]: unpack_block(row)
        for batch in batches
        for row in batch.to_pylist()
    }
    result = function(
        FeatureBlocks([blocks[block_id] for block_id in sorted(blocks)], width)
    )
    yield pa.record_batch({"result": [cloudpickle.dumps(result)]})
