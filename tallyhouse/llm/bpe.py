"""Byte-level BPE tokenization using vectorized merge rounds.

The distinct pre-tokenized pieces of a batch are stored in one flat symbol array. Each round merges
the lowest-ranked pair in every piece and looks up the ranks of new pairs by binary search. Pieces
much longer than any token, such as gene sequences, are merged at many positions per round.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tallyhouse.llm.pretokenizer import find_piece_offsets
from tallyhouse.llm.support.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.support.batches import (
    SLICE_BYTES,
    add_columns,
    from_lists,
    to_lists,
)
from tallyhouse.llm.support.words import to_binary_array, flatten_bytes

NO_MERGE = np.iinfo(np.int32).max
MERGED_AWAY = -1
PACKED_ID = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules, stored as flat arrays."""

    byte_tokens: np.ndarray
    special: dict[bytes, int]
    # The bytes of token ``t`` are ``spelling[spelling_offsets[t]:spelling_offsets[t + 1]]``. An
    # extra empty sentinel token, ``blank``, separates pieces and replaces unknown ids.
    spelling: np.ndarray
    spelling_offsets: np.ndarray
    # Sorted keys of the mergeable pairs, their ranks, and the merged token ids indexed by rank.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_tokens: np.ndarray
    # Maximum token length in bytes. Symbols further apart never merge into the same token.
    longest_token: int

    @classmethod
    def from_file(cls, path: str, match_special: bool = True) -> Vocabulary:
        """Load a byte-level BPE file in ``tokenizers`` format. Executors do not need the file.

        If ``match_special`` is false, special tokens in the input are encoded as ordinary text. The
        file's truncation, padding and post-processing settings are ignored.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        ids = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in ids.items()
        }
        id_to_bytes |= {id_: token for token, id_ in special.items()}
        token_bytes = [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]

        raw_merges = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        _validate_merge_order(merges, len(token_bytes))
        keys = _pack_pair_keys(merges[:, 0], merges[:, 1])
        order = np.argsort(keys)
        return cls(
            np.array([ids[char] for char in byte_chars], np.int32),
            special if match_special else {},
            *flatten_bytes(pa.array(token_bytes)),
            np.append(keys[order], np.iinfo(np.int64).max),
            np.append(order, NO_MERGE).astype(np.int32),
            merges[:, 2].copy(),
            max(map(len, token_bytes)),
        )

    @property
    def blank(self) -> int:
        return len(self.spelling_offsets) - 2

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = find_piece_offsets(data, text_offsets, self.special)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        tokens = self._merge(self._symbols(pieces.dictionary))
        ends = np.flatnonzero(tokens == self.blank)
        lengths = np.diff(ends, prepend=-1) - 1
        piece_tokens = to_lists(tokens[tokens != self.blank], lengths)
        ids, counts = from_lists(piece_tokens.take(pieces.indices))
        return (
            ids.to_numpy(),
            lengths_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids into texts. Invalid UTF-8 becomes the replacement character."""
        valid_ids = np.where((ids >= 0) & (ids < self.blank), ids, self.blank)
        data, ends = flatten_bytes(
            to_binary_array(self.spelling, self.spelling_offsets).take(valid_ids)
        )
        raw_texts = to_binary_array(data, ends[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _symbols(self, pieces: pa.Array) -> np.ndarray:
        """Return one symbol per byte or special token, with a ``blank`` after each piece."""
        data, offsets = flatten_bytes(pieces)
        symbols = self.byte_tokens[data]
        for token_bytes, token_id in self.special.items():
            if (piece_index := pc.index(pieces, token_bytes).as_py()) >= 0:
                symbols[offsets[piece_index] : offsets[piece_index + 1]] = MERGED_AWAY
                symbols[offsets[piece_index]] = token_id
        symbols = np.insert(symbols, offsets[1:], self.blank)
        return symbols[symbols != MERGED_AWAY]

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Run merge rounds, dropping pieces from the working array once they have no merges left."""
        output = np.full(len(symbols), MERGED_AWAY, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            lengths = np.diff(np.flatnonzero(symbols == self.blank), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
            )
            is_active = min_ranks != NO_MERGE
            finished = np.flatnonzero(~is_active)
            output[positions[finished]] = symbols[finished]

            if lengths.max() > 3 * self.longest_token:
                min_ranks = np.maximum(
                    min_ranks, _windowed_min_rank(ranks, self.longest_token)
                )
            candidates = np.flatnonzero((ranks == min_ranks) & (ranks != NO_MERGE))
            to_merge = _without_overlaps(candidates, ranks)
            symbols[to_merge] = self.merged_tokens[ranks[to_merge]]
            ranks[to_merge], is_active[to_merge + 1] = MERGED_AWAY, False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]

            merged = np.flatnonzero(ranks == MERGED_AWAY)
            for left in (merged - 1, merged):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        return output[output != MERGED_AWAY]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(_pack_pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )
        return ranks[pairs.indices.to_numpy()]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, without a shuffle. Null text has no tokens.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary
    value. ``decode_again`` also adds the round-tripped text as ``decoded`` in the same pass.
    """
    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if decode_again else ""
    kernel = partial(_encode, vocabulary, packed, decode_again)
    text = make_valid_utf8(col("text").cast("string"))
    return add_columns(docs, kernel, [text], schema, 2 * SLICE_BYTES)


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed ``token_ids`` into ``decoded``, skipping null and unknown ids."""
    return add_columns(
        rows, partial(_decode, vocabulary), ["token_ids"], "decoded string"
    )


def _encode(
    vocabulary: Vocabulary, packed: bool, decode_again: bool, texts: pa.Array
) -> list:
    ids, offsets = vocabulary.encode(texts)
    counts = np.diff(offsets)
    if packed:
        tokens = to_binary_array(
            ids.astype(PACKED_ID).view(np.uint8), offsets * PACKED_ID.itemsize
        )
    else:
        tokens = to_lists(ids, counts)
    return [
        tokens,
        counts,
        *([vocabulary.decode(ids, offsets)] if decode_again else []),
    ]


def _decode(vocabulary: Vocabulary, tokens: pa.Array) -> list:
    if pa.types.is_list(tokens.type):
        values, counts = from_lists(tokens)
        ids = values.fill_null(-1).to_numpy()
    else:
        data, offsets = flatten_bytes(tokens)
        counts = np.diff(offsets) // PACKED_ID.itemsize
        ids = data[concat_ranges(offsets[:-1], counts * PACKED_ID.itemsize)].view(
            PACKED_ID
        )
    return [vocabulary.decode(ids, lengths_to_offsets(counts))]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _windowed_min_rank(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return the minimum rank in a window of at least ``radius`` pairs on each side of each pair.

    A pair with that rank is guaranteed to merge. Only a token built from a lower-ranked pair could
    consume one of its symbols first, and no token is long enough to span that distance.
    """
    block_min = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, "edge"
    )
    return np.repeat(
        np.minimum.reduce([block_min[:-2], block_min[1:-1], block_min[2:]]), radius
    )[: len(ranks)]


def _without_overlaps(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Select every other pair, from the left, in each overlapping run (e.g. a repeated character).

    A run whose first pair is not in ``pairs`` is deferred, since its start may still change.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    )
    return pairs[
        ((pairs - run_starts) & 1 == 0) & (ranks[run_starts - 1] != ranks[pairs])
    ]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary file character: itself if visible, else U+0100 onwards."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _validate_merge_order(merges: np.ndarray, tokens: int) -> None:
    """Check that no merge creates a lower-ranked pair, which batched merging relies on."""
    ranks = np.arange(len(merges))
    creation_ranks = np.full(tokens, -1)
    np.maximum.at(creation_ranks, merges[:, 2], ranks)
    if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            "every merge must come after the merges that make its two tokens"
        )
