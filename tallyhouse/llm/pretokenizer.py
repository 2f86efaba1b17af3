r"""Pre-tokenization for byte-level BPE: split texts into pieces that merges cannot cross.

Boundaries are computed for a whole batch from each byte's character class and match this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import pre_tokenizers

from tallyhouse.llm.support.arrays import concat_ranges

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
LETTER, NUMBER, SPACE, OTHER = range(4)


def find_piece_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the start offset of each piece in the UTF-8 texts, followed by the total length.

    Each special token is a single piece, and the regex treats it as the end of the preceding text.
    """
    special_starts, special_ends = _find_special_tokens(data, offsets, special_tokens)
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[offsets] = is_text_boundary[special_starts] = is_text_boundary[
        special_ends
    ] = True
    classes = _classify_bytes(data)
    transitions = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    is_split = is_text_boundary.copy()
    is_split[transitions] = True

    # The last whitespace character before text is its own piece, but a plain space joins that text.
    after_space = transitions[
        (classes[transitions - 1] == SPACE) & ~is_text_boundary[transitions]
    ]
    last_space = after_space - 1
    is_split[after_space] = data[last_space] != ord(" ")
    while (is_continuation_byte := (data[last_space] & 0xC0) == 0x80).any():
        last_space -= is_continuation_byte
    is_split[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[: len(data)])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True

    is_split[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    return np.flatnonzero(is_split)


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    spans = []
    if longest_first := sorted(special_tokens, key=len, reverse=True):
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        raw = data.tobytes()
        for start, end in pairwise(offsets.tolist()):
            spans.extend(match.span() for match in pattern.finditer(raw, start, end))
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = np.frombuffer(
        data.tobytes().translate(bytes(_classify_code_points(range(256)))), np.uint8
    ).copy()
    is_non_ascii = data >= 0x80
    non_ascii = data[is_non_ascii]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    lookup[distinct_code_points] = _classify_code_points(distinct_code_points)
    classes[is_non_ascii] = lookup[code_points][np.cumsum(non_ascii >= 0xC0) - 1]
    return classes


def _classify_code_points(code_points: Iterable[int]) -> list[int]:
    """Classify code points via ``tokenizers``, as Unicode versions differ on what is a letter."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", SPACE: "\t"}
    return [
        next(
            (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + char)) == 1
            ),
            OTHER,
        )
        for char in map(chr, code_points)
    ]
