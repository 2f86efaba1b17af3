"""Vectorized tokenization and 64-bit hashing of text batches stored as flat byte arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.arrays import (
    group_sums,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Base of the polynomial rolling hash over word hashes. It is odd, so it is invertible modulo 2**64.
BASE = 0xD1342543DE82EF95
INVERSE_BASE = pow(BASE, -1, 2**64)

# Masks for the valid bits of a span's last eight-byte chunk, indexed by span length modulo 8.
LAST_PIECE_MASKS = np.array(
    [2 ** (8 * (remainder or 8)) - 1 for remainder in range(8)], np.uint64
)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_values(values: pa.Array, prefix: bytes, suffix: bytes) -> pa.BinaryArray:
    """Add ``prefix`` and ``suffix`` to every value, treating nulls as empty."""
    return pc.binary_join_element_wise(
        prefix, values.cast(pa.binary()).fill_null(b""), suffix, b""
    )


def between(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(min_char)) <= ord(max_char) - ord(min_char)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    values = sliding_uint64(data)[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    non_empty = lengths > 0
    values[offsets[1:][non_empty] - 1] &= LAST_PIECE_MASKS[lengths[non_empty] & 7]
    values ^= splitmix64(np.arange(chunk_counts.max(initial=0)) + (seed << 32))[
        chunk_indices
    ]
    return splitmix64(
        group_sums(splitmix64(values), offsets) + lengths.astype(np.uint64)
    )


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash each ``hashes[start:start + length]`` in time independent of its length."""
    powers = np.cumprod(np.full(len(hashes), BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), INVERSE_BASE, np.uint64))
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return splitmix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


class Words:
    """The whitespace-delimited words of a batch of texts, indexed across the whole batch.

    ``data`` holds each text as newline-terminated UTF-8, starting at ``text_offsets``. Word ``w``
    is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]`` words, starting at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        self.data, self.text_offsets = flatten_bytes(wrap_values(texts, b"", b"\n"))
        if lower:
            self.data = self.data + between(self.data, "A", "Z") * np.uint8(
                ord("a") - ord("A")
            )
        self.starts, self.ends = find_runs(~is_space(self.data))
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are collision-free but valid only in this batch."""
        words = to_binary_array(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``length``-word window in a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of each span from word ``first`` to word ``last``, inclusive."""
        lengths = self.ends[last] - self.starts[first]
        return to_binary_array(
            self.data[concat_ranges(self.starts[first], lengths)],
            lengths_to_offsets(lengths),
        )
