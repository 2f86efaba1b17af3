"""Stable sharding with Maglev consistent hashing (Eisenbud et al., 2016).

A row's key hashes to a slot, and a lookup table maps the slot to a shard. Slot counts per shard
differ by at most one, and adding or removing a shard moves few rows between the others.
"""

from collections.abc import Iterable
from hashlib import sha256
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

# 100 slots per shard keep the imbalance within 1%. The maximum limits the broadcast size.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**22


def assign_slots(shards: Iterable[int], table_size: int = TABLE_SIZE) -> list[int]:
    """Return each slot's shard, assigning shards their next preferred free slot round-robin.

    A shard's preference list is a permutation defined by an offset and a step, both derived only
    from the shard id. The table size must be prime so that every step size visits all slots.
    """
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= table_size <= MAX_TABLE_SIZE or not _is_prime(
        table_size
    ):
        raise ValueError(
            f"the table needs a prime size from the shard count to {MAX_TABLE_SIZE}"
        )

    def iter_preferred_slots(shard: int) -> Iterable[int]:
        step, offset = divmod(
            int.from_bytes(sha256(b"%d" % shard).digest()), table_size
        )
        return (
            slot % table_size for slot in count(offset, step % (table_size - 1) + 1)
        )

    slot_to_shard = [None] * table_size
    round_robin = cycle([(shard, iter_preferred_slots(shard)) for shard in shards])
    for shard, preferred_slots in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def build_lookup_table(
    spark: SparkSession, shards: Iterable[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return :func:`assign_slots` as ``slot`` and ``shard`` rows, sent to Spark as one literal."""
    slot_to_shard = from_json(lit(str(assign_slots(shards, table_size))), "array<int>")
    return spark.range(0, 1, 1, 1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, without a shuffle.

    Rows with equal keys, including null keys, go to the same shard. Assignments are only stable
    while ``table_size`` and the key's data type stay the same.
    """
    lookup = broadcast(build_lookup_table(df.sparkSession, shards, table_size))
    slot = pmod(xxhash64(key), lit(table_size)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by shard to ``path``, which must not exist, and read it back.

    A large shard, e.g. from a hot key, is split across tasks and files. Files are sorted by slot,
    which randomizes document order and lets slot migrations skip most row groups.
    """
    sharded = assign_shards(df, shards, key, table_size)
    rebalanced = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    rebalanced.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )
