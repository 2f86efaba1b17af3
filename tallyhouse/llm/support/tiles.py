"""Pairwise comparison within groups, without a row per pair or a task per group.

A large group is split into blocks, and each pair of blocks forms a *tile*: a bounded set of rows
that one task compares in memory. Within a tile, ``role`` gives the side of a pair a row can take.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.support.batches import Kernel, to_record_batch
from tallyhouse.llm.support.frames import Steps
from tallyhouse.operators.joins import broadcast_if_small

LEFT, BOTH, RIGHT = range(3)

STRIP_ROWS = 128
TILES_PER_BATCH = 256


def deal_into_tiles(
    members: DataFrame,
    group: Sequence[str],
    member: str,
    meetings: Sequence[tuple[int, int]],
    block_rows: int,
    steps: Steps,
) -> DataFrame:
    """Replicate each member to its tiles, adding ``tile`` (an id within its group) and ``role``.

    Members have a zero-based ``kind``, and ``meetings`` lists the pairs of kinds to compare. Each
    such pair of members is compared in exactly one tile. A group of up to ``block_rows`` members
    is a single tile, in which any kind listed first in a pair is compared with all members.
    """
    kind = col("kind")
    counts = col("block_counts")
    kinds = range(1 + max(max(kind_pair) for kind_pair in meetings))
    block_counts = array(*(ceil(count_if(kind == k) / block_rows) for k in kinds))
    large_groups = steps.keep(
        members.groupBy(*group)
        .agg(when(count("*") > block_rows, block_counts).alias("block_counts"))
        .where(counts.isNotNull())
    )

    def get_partner_blocks(other_kind: int) -> Column:
        paired_kinds = [
            k
            for k in kinds
            if (k, other_kind) in meetings or (other_kind, k) in meetings
        ]
        last_block = other_kind + len(kinds) * (counts[other_kind] - 1)
        blocks = sequence(lit(other_kind), last_block, lit(len(kinds)))
        return when(
            kind.isin(paired_kinds) & (counts[other_kind] > 0), blocks
        ).otherwise(array())

    block = kind + len(kinds) * pmod(xxhash64(member), counts[kind])
    partner = col("partner")
    partners = when(counts.isNotNull(), concat(*map(get_partner_blocks, kinds)))
    is_left_kind = kind.isin([left_kind for left_kind, _ in meetings])
    role = (
        when(counts.isNull(), when(is_left_kind, BOTH).otherwise(RIGHT))
        .when(block < partner, LEFT)
        .when(block > partner, RIGHT)
        .otherwise(BOTH)
    )
    tile = shiftleft(least(block, partner), 32) + greatest(block, partner)
    return (
        members.join(broadcast_if_small(large_groups), list(group), "left")
        .withColumn("partner", explode(partners.otherwise(array(lit(0)))))
        .select(*members.columns, tile.alias("tile"), role.alias("role"))
    )


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    input_columns: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and call ``kernel`` on each group's ``input_columns``, sorted by the first.

    The keys must not be null. Many small tiles share one Arrow batch, which makes this several
    times cheaper than ``applyInArrow``. The kernel may return ``None`` to emit no rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        outputs = (
            kernel(*tile.select(input_columns).columns)
            for tile in _rebatch_by_group(batches, keys)
        )
        output_batches = (
            to_record_batch(columns, arrow_schema) for columns in outputs if columns
        )
        while chunk := list(islice(output_batches, TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    partitioned = df.select(*keys, *input_columns).repartition(*keys)
    return partitioned.sortWithinPartitions(*keys, input_columns[0]).mapInArrow(
        process_partition, schema
    )


def find_matching_pairs(roles: pa.Array, match_fn) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's distinct matching pairs. Rows must be sorted by role.

    ``match_fn(left, right)`` takes two row slices and returns a Boolean matrix.
    """
    right_start, left_end = np.searchsorted(roles.to_numpy(), [BOTH, RIGHT])
    matches = [np.empty((2, 0), np.int64)]
    for start in range(0, left_end, STRIP_ROWS):
        left = slice(start, min(start + STRIP_ROWS, left_end))
        right = slice(max(right_start, start + 1), len(roles))
        pairs = np.array(np.nonzero(match_fn(left, right))) + [
            [left.start],
            [right.start],
        ]
        matches.append(pairs[:, pairs[0] < pairs[1]])
    return tuple(np.hstack(matches))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        key_changed = np.zeros(max(len(combined) - 1, 0), bool)
        for key in keys:
            key_changed |= pc.not_equal(combined[key][1:], combined[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        starts = [0, *(np.flatnonzero(key_changed) + 1)]
        yield from (combined[start:end] for start, end in pairwise(starts))
        pending = [combined[starts[-1] :]]
    yield from filter(len, pending)
