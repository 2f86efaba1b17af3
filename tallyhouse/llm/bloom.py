"""Bloom filter cascade (Larisch et al., 2017) for exact membership tests within a known universe.

The first level stores the member keys. The second stores the first level's false positives from the
universe, the third the member keys that match the second, and so on until no false positives remain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tallyhouse.llm.support.arrays import splitmix64
from tallyhouse.llm.support.batches import map_slices
from tallyhouse.llm.support.frames import Steps
from tallyhouse.llm.support.words import flatten_bytes, hash_spans

# Each level costs a Spark job, so enforce a minimum size and a maximum false positive rate.
MIN_BITS = 1024
MAX_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A single Bloom filter. Each cascade level uses a different hash seed."""

    seed: int
    hashes: int
    size: int
    words: np.ndarray | None = None

    def fingerprints(self, keys: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(keys)
        return hash_spans(data, offsets[:-1], offsets[1:], self.seed)

    def bit(
        self, fingerprints: np.ndarray, hash_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given hash function."""
        word_index, bit_offset = np.divmod(
            splitmix64(fingerprints + np.uint64(hash_index)) % self.size, 64
        )
        return word_index.view(np.int64), (np.uint64(1) << bit_offset).view(np.int64)

    def passing(self, keys: pa.Array) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        fingerprints = self.fingerprints(keys)
        matches = np.arange(len(keys))
        for hash_index in range(self.hashes):
            word_index, mask = self.bit(fingerprints[matches], hash_index)
            matches = matches[self.words[word_index] & mask != 0]
        return matches


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership: members pass an odd number of levels. Exact within the universe."""
        is_member = np.zeros(len(keys), bool)
        matches = np.arange(len(keys))
        for level in self.levels:
            matches = matches[level.passing(keys.take(matches))]
            is_member[matches] ^= True
        return is_member


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, universe_size: int
) -> BloomFilterCascade:
    """Build a cascade from two DataFrames with one string column each, scanning the universe once.

    ``universe_size`` may be a rough upper bound. For ``n`` member keys, the cascade uses about
    ``1.44 * log2(universe_size / n) + 8`` bits per key. Only those bits are collected to the driver.
    """
    levels = []
    with Steps(member_keys.sparkSession, "cascade") as checkpoints:
        included, excluded = checkpoints.keep(
            member_keys.toDF("key").dropna().distinct()
        ), universe.toDF("key")
        while num_keys := included.count():
            error_rate = MAX_ERROR_RATE if levels else num_keys / max(universe_size, 1)
            level = _build_bloom_filter(
                included, num_keys, min(error_rate, MAX_ERROR_RATE), seed=len(levels)
            )
            false_positives = _filter_matching_keys(excluded.dropna(), level).distinct()
            if not levels:
                false_positives = false_positives.join(included, "key", "left_anti")
            levels.append(level)
            included, excluded = checkpoints.keep(false_positives), included
    return BloomFilterCascade(tuple(levels))


def _filter_matching_keys(keys: DataFrame, level: BloomFilter) -> DataFrame:
    return map_slices(
        keys, lambda batch: [batch.take(level.passing(batch)).unique()], "key string"
    )


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, error_rate: float, seed: int
) -> BloomFilter:
    num_hashes = math.ceil(-math.log2(error_rate))
    words = np.zeros(
        math.ceil(max(num_keys * num_hashes / math.log(2), MIN_BITS) / 64), np.int64
    )
    empty_filter = BloomFilter(seed, num_hashes, 64 * len(words))

    def compute_bit_masks(batch: pa.Array) -> np.ndarray:
        fingerprints = empty_filter.fingerprints(batch)
        return np.hstack([empty_filter.bit(fingerprints, i) for i in range(num_hashes)])

    words_df = (
        map_slices(keys, compute_bit_masks, "word long, mask long")
        .groupBy("word")
        .agg(bit_or("mask"))
    )
    word_index, mask = (column.to_numpy() for column in words_df.toArrow().columns)
    words[word_index] = mask
    return BloomFilter(seed, num_hashes, empty_filter.size, words)
