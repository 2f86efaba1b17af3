"""b-bit MinHash (Li and König, 2010): signatures that keep only the low bits of each minimum."""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, lit, reduce, shiftrightunsigned, zip_with

from tallyhouse.llm.support.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from tallyhouse.llm.support.batches import matrix_to_lists
from tallyhouse.llm.support.words import Words, hash_sequences

SKETCH_SCHEMA = (
    "n_shingles long, digest binary, signature array<long>, bands array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased.
    A shorter text has one shingle, and a text without words has none. Two sets match if their
    Jaccard similarity is at least ``threshold``. Banding and the similarity estimate each have a
    false negative rate of at most ``miss_rate`` at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 320
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "1, 2, 4 or 8 bits per permutation must fill whole 64-bit words"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the most selective (rows per band, band count) that meets the miss rate."""
        for band_rows in range(self.permutations, 0, -1):
            for n_bands in range(1, self.permutations // band_rows + 1):
                if (1 - self.threshold**band_rows) ** n_bands <= self.miss_rate:
                    return band_rows, n_bands
        raise ValueError("this threshold and miss rate need more permutations")

    def similarity(self, mismatches):
        """Estimate Jaccard similarity from a mismatch count, correcting for low-bit collisions."""
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def lowest_estimate(self) -> float:
        """Return the estimate cutoff that rejects at most ``miss_rate`` of pairs at the threshold."""
        n = self.permutations
        p = (1 - self.threshold) * (1 - 0.5**self.bits)
        binomial_pmf = np.ones(1)
        for _ in range(n):
            binomial_pmf = np.convolve(binomial_pmf, [1 - p, p])
        max_mismatches = sum(
            cdf < 1 - self.miss_rate for cdf in accumulate(binomial_pmf)
        )
        return float(self.similarity(max_mismatches + 0.5))

    def estimate(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two signature columns."""

        def count_mismatches(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for shift in self._folds():
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            return bit_count(
                diff_bits.bitwiseAND(int(self._lowest_bits().view(np.int64)))
            )

        return self.similarity(
            reduce(zip_with(left, right, count_mismatches), lit(0), _add)
        )

    def estimate_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarities between the left and right signatures."""
        diff_bits = (left[:, None] ^ right[None]).view(np.uint64)
        for shift in self._folds():
            diff_bits |= diff_bits >> np.uint64(shift)
        return self.similarity(
            np.bitwise_count(diff_bits & self._lowest_bits()).sum(axis=2)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's full shingle set as sorted 64-bit fingerprints."""
        words = Words(texts, lower=True)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = hash_sequences(words.hashes(), starts, np.repeat(lengths, counts))
        sorted_shingles = map(
            np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1])
        )
        return [values[differs_from_previous(values)] for values in sorted_shingles]

    def sketch(self, texts: pa.Array) -> tuple:
        """Compute the columns of ``SKETCH_SCHEMA``. Identical shingle sets have the same digest.

        Band keys are hashed from the full minima so that unrelated texts do not collide, even in a
        large corpus. The minima are then truncated to their low bits and packed.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        digests = [blake2b(shingles, digest_size=16).digest() for shingles in sets]
        minima = self._minima(np.concatenate(sets).astype(np.uint32), sizes).astype(
            np.uint64
        )

        band_rows, n_bands = self.banding()
        band_keys = splitmix64(np.arange(n_bands))
        for row in range(band_rows):
            band_keys = splitmix64(
                band_keys + minima[:, row : band_rows * n_bands : band_rows]
            )

        low_bits = (minima % 2**self.bits).reshape(len(sets), -1, 64 // self.bits)
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        return (
            sizes,
            digests,
            *(matrix_to_lists(matrix.view(np.int64)) for matrix in (packed, band_keys)),
        )

    def _minima(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        minima = np.zeros((len(sizes), self.permutations), np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(values)
        coefficients = (
            splitmix64(np.arange(self.permutations)).view(np.uint32).reshape(-1, 2)
        )
        for permutation_idx, (multiplier, increment) in enumerate(coefficients):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            minima[non_empty, permutation_idx] = np.minimum.reduceat(permuted, starts)
        return minima

    def _folds(self) -> list[int]:
        """Return the shifts needed to OR all bits of each packed value into its lowest bit."""
        return [2**step for step in range(int(math.log2(self.bits)))]

    def _lowest_bits(self) -> np.uint64:
        return np.uint64((2**64 - 1) // (2**self.bits - 1))


def _add(total: Column, count: Column) -> Column:
    return total + count
