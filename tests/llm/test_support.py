from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lpad, xxhash64

from tallyhouse.llm.embeddings import ROLE_PAIRS
from tallyhouse.llm.support.arrays import label_components
from tallyhouse.llm.support.batches import add_columns
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.frames import (
    SHUFFLE_CLEANUP,
    Steps,
    deduplicate_by_id,
    sample_by_hash,
)
from tallyhouse.llm.support.tiles import deal_into_tiles, map_tiles, find_matching_pairs
from tallyhouse.llm.support.words import Words, hash_sequences
from tests.comparing import assert_rows
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n\t\x1c", max_size=40), min_size=1, max_size=6
)


@pytest.fixture
def steps(spark):
    with Steps(spark, "test") as store:
        yield store


def is_same_partition(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS)
def test_word_and_window_hashes_are_equal_iff_contents_are_equal(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    expected = [brute_force.split_words(text) for text in texts]
    flat_words = [word for text in expected for word in text]
    indices = np.arange(len(words))
    assert [
        word.decode() for word in words.excerpts(indices, indices).to_pylist()
    ] == flat_words
    assert words.counts.tolist() == list(map(len, expected))
    assert is_same_partition(flat_words, words.hashes()) and is_same_partition(
        flat_words, words.codes()
    )
    bigrams = [pair for text in expected for pair in pairwise(text)]
    assert is_same_partition(
        bigrams, hash_sequences(words.hashes(), words.windows(2)[0], 2)
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_in_memory_connected_components_match_brute_force(edges):
    actual = label_components(30, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(actual)) == brute_force.find_connected_components(
        range(30), edges
    )


def test_contracts_long_path_and_star_graph_in_multiple_passes(build, steps):
    edges = [
        *pairwise(range(-20, 60)),
        *((leaf, 500) for leaf in range(100, 400)),
        (900, 900),
    ]
    actual = connected_components(
        build.frame(edges * 2, "a long, b long"), steps, remainder_links=25
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows(actual, brute_force.find_connected_components(nodes, edges).items())


def test_each_candidate_pair_is_compared_in_exactly_one_bounded_tile(build, steps):
    rng = Random(1)
    kind_by_id = {id_: rng.choice([0, 0, 1, 1, 1, 2, 3]) for id_ in range(300)}
    members = build.frame(
        [("hot", *row) for row in kind_by_id.items()], "g string, id long, kind int"
    )
    tiles = deal_into_tiles(members, ["g"], "id", ROLE_PAIRS, 16, steps)

    def list_pairs(roles, ids):
        ids = ids.to_numpy()
        left_indices, right_indices = find_matching_pairs(
            roles, lambda left, right: ids[left, None] != ids[right]
        )
        return np.minimum(ids[left_indices], ids[right_indices]), np.maximum(
            ids[left_indices], ids[right_indices]
        )

    expected = [
        p
        for p in combinations(kind_by_id, 2)
        if tuple(sorted(map(kind_by_id.get, p))) in ROLE_PAIRS
    ]
    actual = map_tiles(
        tiles, ["g", "tile"], ["role", "id"], list_pairs, "a long, b long"
    )
    assert_rows(actual, expected)
    assert max(Counter(row.tile for row in tiles.collect()).values()) < 4 * 16


def test_add_columns_bounds_slice_size_and_preserves_row_alignment(spark):
    df = spark.range(300).withColumn("text", lpad(col("id").cast("string"), 100, "0"))

    def kernel(texts):
        return texts.cast("int64"), [len(texts)] * len(texts)

    actual = add_columns(
        df, kernel, ["text"], "number long, slice int", slice_bytes=1000
    )
    assert all(row.id == row.number and row.slice < 10 for row in actual.collect())


def test_deduplicate_by_id_is_independent_of_row_order(build):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (1, None, 9),
        (2, None, None),
        (None, "c", 1),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = build.frame(ordered_rows * 2, "doc_id long, text string, extra int")
        assert_rows(deduplicate_by_id(docs), [(1, "b", 2), (2, None, None)])


def test_sample_by_hash_returns_rows_with_lowest_hashes(spark):
    df = spark.range(20_000)
    hash_col = xxhash64("id")
    assert sample_by_hash(df, hash_col, 50).collect() == df.orderBy(hash_col).take(50)


def test_checkpoint_store_keeps_only_result_and_restores_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    with Steps(spark, "test") as store:
        result = store.result(store.keep(spark.range(9).repartition(2)))
    assert result.count() == 9 and not store.folder.exists()
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_setting
