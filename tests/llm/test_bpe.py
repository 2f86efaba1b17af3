"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import os
from itertools import pairwise
from pathlib import Path
from random import Random
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tests.comparing import assert_rows
from tests.llm import texts
from tests.llm.brute_force import digest
from tests.llm.texts import DOC_TEXT_SCHEMA, EDGE_CASE_TEXTS

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
VOCABULARY = Vocabulary.from_file(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)

TEXT_FRAGMENTS = [
    *"  ''stmdreSvl1!.\n\t\r\x1c\x85\u00a0\u2003\u3000é²漢\u0301\U0001f600",
    "the",
    "aaa",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>", "'ll", "'ve", "'re", "\u0558"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def encode(batch: list, vocabulary: Vocabulary = VOCABULARY) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(batch, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def expected_ids(batch: list) -> list[list[int]]:
    return [LIBRARY.encode(text or "", add_special_tokens=False).ids for text in batch]


def write_tokenizer(merges: list[tuple[str, str]], folder: Path) -> str:
    """Write a tokenizer with only the 256 byte tokens and ``merges``, and return its path."""
    config = json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    tokens = [*map(LIBRARY.id_to_token, range(256)), *map("".join, merges)]
    config["model"] |= {
        "vocab": {token: id_ for id_, token in enumerate(tokens)},
        "merges": merges,
    }
    (folder / "tokenizer.json").write_text(json.dumps(config | {"added_tokens": []}))
    return str(folder / "tokenizer.json")


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encode_matches_reference_tokenizer(batch):
    assert encode(batch) == expected_ids(batch)


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer(ids):
    (text,) = VOCABULARY.decode(np.array(ids, int), np.array([0, len(ids)])).to_pylist()
    assert text == LIBRARY.decode(ids, skip_special_tokens=False)


def test_encodes_long_runs_long_words_and_full_vocabulary():
    batch = [char * count for char in "a.0 \n-é" for count in (2, 3, 5, 63, 1001)]
    batch.append("".join(Random(6).choices("etaoinshr", k=20_000)))
    batch += LIBRARY.decode_batch([[id_] for id_ in range(LIBRARY.get_vocab_size())])
    assert encode(batch) == expected_ids(batch)


def test_long_word_needs_far_fewer_merge_rounds_than_ranks():
    batch = ["".join(Random(7).choices(ascii_lowercase, k=200_000))]
    with patch.object(
        bpe, "_without_overlaps", wraps=bpe._without_overlaps
    ) as merge_round_spy:
        (ids,) = encode(batch)
    assert [ids] == expected_ids(batch)
    assert merge_round_spy.call_count < len(set(ids)) / 10


@pytest.mark.parametrize("seed", range(12))
def test_parallel_merges_preserve_rank_order(seed, tmp_path):
    rng, tokens, merges = Random(seed), [*"abc"], []
    while len(merges) < 14:
        pair = tuple(rng.choices(tokens, k=2))
        if len(token := "".join(pair)) <= 4 and token not in tokens:
            tokens.append(token)
            merges.append(pair)
    runs = [token * count for token in tokens for count in (1, 1, 2, 3, 16, 41)]
    batch = ["".join(rng.choices(runs, k=30)) for _ in range(100)]
    path = write_tokenizer(merges, tmp_path)
    expected = Tokenizer.from_file(path).encode_batch(batch, add_special_tokens=False)
    assert encode(batch, Vocabulary.from_file(path)) == [
        encoded.ids for encoded in expected
    ]


def test_rejects_out_of_order_merges(tmp_path):
    with pytest.raises(ValueError, match="every merge"):
        Vocabulary.from_file(write_tokenizer([("ab", "a"), ("a", "b")], tmp_path))


def test_special_tokens_can_be_encoded_as_plain_text():
    plain_vocab = Vocabulary.from_file(TOKENIZER_PATH, match_special=False)
    assert encode(["<|endoftext|>"]) == [[50256]]
    assert encode(["<|endoftext|>"], plain_vocab) == [
        sum(expected_ids(["<|", "endoftext", "|>"]), [])
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(build, packed):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, "again"), (None, "again")]
    docs_df = texts.with_conflicting_columns(
        build.frame(rows, DOC_TEXT_SCHEMA), "token_ids", "decoded"
    )
    decoded_df = decode_tokens(encode_texts(docs_df, VOCABULARY, packed), VOCABULARY)
    expected = [(id_, len(*expected_ids([text])), text or "") for id_, text in rows]
    assert_rows(decoded_df.select("doc_id", "n_tokens", "decoded"), expected)
    texts.assert_conflicting_columns_preserved(decoded_df)
    assert_rows(encode_texts(build.frame([], DOC_TEXT_SCHEMA), VOCABULARY, packed), [])


def test_decode_skips_null_and_unknown_ids(build):
    df = build.frame([(None,), ([],), ([None, -1, 64, 10**6],)], "token_ids array<int>")
    assert_rows(decode_tokens(df, VOCABULARY).select("decoded"), [("",), ("",), ("a",)])


def test_token_digests_match_reference_on_sample_data(spark, sample_dir):
    corpus = texts.load_sample_texts(sample_dir)
    expected = [
        (id_, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(corpus[id_]))
        for id_, ids in zip(corpus, expected_ids(corpus.values()), strict=True)
    ]
    assert_rows(queries.token_digests(spark, sample_dir), expected)
