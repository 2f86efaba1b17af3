"""Run NumPy code on Spark's Arrow batches in slices of bounded size.

A *kernel* takes one Arrow array per input column and returns one array per output column. Its
memory usage is a multiple of its input size, so Spark's batches are first split into small slices.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.support.arrays import lengths_to_offsets
from tallyhouse.llm.support.frames import unique_column_name

SLICE_BYTES = 2**21

Kernel = Callable[..., Sequence]


def add_columns(
    df: DataFrame,
    kernel: Kernel,
    inputs: Sequence[Column | str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the kernel's per-row output as ``schema`` columns. Only ``inputs`` are sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, structs)
        for result in _apply_kernel(kernel, batches, arrow_schema, slice_bytes):
            yield result.to_struct_array()

    kernel_udf = arrow_udf(evaluate, spark_schema)
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, kernel_udf(struct(*inputs)))
        .withColumns({name: col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``, producing any number of output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _apply_kernel(kernel, batches, arrow_schema, slice_bytes),
        schema,
    )


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy or Arrow arrays, casting them to ``schema``."""
    typed_columns = zip(columns, schema.types, strict=True)
    return pa.record_batch(
        [pa.array(values).cast(dtype) for values, dtype in typed_columns], schema=schema
    )


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length lists into the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _apply_kernel(
    kernel: Kernel,
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    slice_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in _split_batch(batch, slice_bytes):
            yield to_record_batch(kernel(*batch_slice.columns), schema)


def _split_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > slice_bytes:
        yield from _split_batch(batch[: len(batch) // 2], slice_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], slice_bytes)
    elif len(batch):
        yield batch
