"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of blocks of words."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.support.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    owners,
    splitmix64,
)
from tallyhouse.llm.support.batches import from_lists
from tallyhouse.llm.support.words import Words, hash_sequences

FACTOR_SCHEMA = "doc_id long, start int, length int, source_id long, source_start int"


def parse_blocks(window: int, jobs: pa.ListArray) -> tuple:
    """Return the factors of at least ``window`` words as the columns of ``FACTOR_SCHEMA``.

    Each job is a list of blocks (``doc_id``, ``start``, ``text``): the reference blocks, followed
    by the target block to parse. Factors may also reference earlier words in the target block.
    """
    blocks, job_sizes = from_lists(jobs)
    words = Words(blocks.field("text"))
    factors = np.array(list(_factorize(words, job_sizes, window)), np.int64).reshape(
        -1, 3
    )
    word_to_block = owners(words.counts)

    def locate(word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block_idx = word_to_block[word_idx]
        start = (
            blocks.field("start").to_numpy()[block_idx]
            + word_idx
            - words.offsets[block_idx]
        )
        return blocks.field("doc_id").to_numpy()[block_idx], start

    return *locate(factors[:, 0]), factors[:, 1], *locate(factors[:, 2])


def _factorize(
    words: Words, job_sizes: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield greedy factors as (start, length, source start), measured in words.

    Each job's windows are sorted by fingerprint, so a window's candidate sources immediately
    precede it. Matches are verified against the actual words because fingerprints can collide.
    """
    starts, block_idx = words.windows(window)
    keys = (
        hash_sequences(words.hashes(), starts, window)
        + splitmix64(owners(job_sizes))[block_idx]
    )
    order = np.argsort(keys, kind="stable")
    sorted_starts = starts[order]
    block_ends = words.offsets[1:][block_idx[order]]
    is_first = differs_from_previous(keys[order])
    group_starts = np.maximum.accumulate(np.where(is_first, np.arange(len(order)), 0))

    is_target = np.zeros(len(words.counts), bool)
    is_target[lengths_to_offsets(job_sizes)[1:] - 1] = True
    entries = np.flatnonzero(~is_first & is_target[block_idx[order]])
    entries = entries[np.argsort(sorted_starts[entries])]
    positions = sorted_starts[entries].tolist()
    codes = words.codes()

    cursor = 0
    while cursor < len(positions):
        position = positions[cursor]
        entry = entries[cursor]
        suffix = codes[position : block_ends[entry]]
        best_length = source_start = 0
        for candidate in range(group_starts[entry], entry):
            match_length = _common_prefix_length(
                suffix, codes[sorted_starts[candidate] : block_ends[candidate]]
            )
            if match_length > best_length:
                best_length = match_length
                source_start = sorted_starts[candidate]
            if best_length == len(suffix):
                break
        if best_length >= window:
            yield position, best_length, source_start
        # Resume at the first window that extends past the factor, as it may match another source.
        cursor = bisect_left(positions, position + best_length - window + 1, cursor + 1)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    first_mismatch = mismatches.argmax()
    return first_mismatch if mismatches[first_mismatch] else length
