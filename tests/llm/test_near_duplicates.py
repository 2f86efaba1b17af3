from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.support.batches import lists_to_matrix
from tests.comparing import assert_rows
from tests.llm import brute_force, texts
from tests.llm.texts import (
    DOC_TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    generate_words,
)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_jaccard_estimate_is_unbiased_in_numpy_and_matches_spark(build, bits):
    rng = Random(bits)
    minhash = MinHash(1, 0.8, bits=bits)
    triples = [
        [generate_words(rng, size, 10**9) for size in (100, 50, 50)] for _ in range(60)
    ]
    left, right = (
        lists_to_matrix(
            minhash.sketch(pa.array([" ".join(t[0] + t[side]) for t in triples]))[2]
        )
        for side in (1, 2)
    )
    estimates = minhash.estimate_all(left, right)
    assert left.shape[1] * 64 == minhash.permutations * bits
    assert estimates.diagonal().mean() == pytest.approx(0.5, abs=0.02)
    assert estimates[np.triu_indices(60, 1)].mean() == pytest.approx(0, abs=0.01)
    pairs = build.frame(
        zip(left.tolist(), right.tolist()), "a array<long>, b array<long>"
    )
    spark_estimates = [
        row[0] for row in pairs.select(minhash.estimate("a", "b")).collect()
    ]
    assert spark_estimates == pytest.approx(estimates.diagonal())


def test_pairs_at_exact_threshold_pass_candidate_filters():
    rng, minhash = Random(3), MinHash(1, 0.8)
    for _ in range(300):
        words = generate_words(rng, 50, 10**9)
        *_, signatures, bands = minhash.sketch(
            pa.array([" ".join(words), " ".join(words[10:])])
        )
        signatures = lists_to_matrix(signatures)
        bands = lists_to_matrix(bands)
        assert (bands[0] == bands[1]).any()
        assert (
            minhash.estimate_all(signatures, signatures).min()
            >= minhash.lowest_estimate()
        )


@pytest.mark.parametrize(
    "words, threshold, block_rows", [(3, "0.85", 1024), (5, "0.8", 12)]
)
def test_clusters_match_brute_force(build, words, threshold, block_rows):
    rng = Random(words)
    template = generate_words(rng, 150)
    footer = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    corpus = [
        apply_random_edits(rng, template, rng.randrange(1, 9)) for _ in range(150)
    ]
    corpus += [generate_words(rng, rng.randrange(30)) + footer for _ in range(60)]
    corpus += [
        long_doc,
        long_doc[:29_000],
        long_doc[:15_000] + generate_words(rng, 15_000),
        generate_words(rng, 200),
    ]
    for _ in range(25):
        corpus.append(apply_random_edits(rng, corpus[-1], 3))
    corpus = assign_random_ids(rng, corpus + EDGE_CASE_TEXTS * 2)
    minhash = MinHash(words, float(threshold))
    actual = cluster_near_duplicates(
        build.frame(corpus.items(), DOC_TEXT_SCHEMA), minhash, block_rows
    )
    assert_rows(
        actual, brute_force.expected_near_duplicate_rows(corpus, words, threshold)
    )


def test_large_near_duplicate_group_needs_only_pivot_comparisons(build, monkeypatch):
    rng = Random(4)
    tiled_row_counts = []
    original_deal_into_tiles = near_duplicates.deal_into_tiles
    template = generate_words(rng, 200)
    docs = build.frame(
        enumerate(" ".join(apply_random_edits(rng, template, 1)) for _ in range(3000)),
        DOC_TEXT_SCHEMA,
    )

    def spy_on_tiling(members, *args):
        tiled_row_counts.append(members.count())
        return original_deal_into_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", spy_on_tiling)
    actual = cluster_near_duplicates(docs, block_rows=100)
    assert_rows(actual.groupBy("component_id").count(), [(0, 3000)])
    assert tiled_row_counts == [0]


def test_keeps_one_row_per_cluster_and_preserves_columns(build):
    words = generate_words(Random(5), 104)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [(1, " ".join(words))] * 2 + [
        (2, at_threshold),
        (3, below_threshold),
        (None, below_threshold),
    ]
    rows += [(4, "its own"), (4, below_threshold), (5, None), (6, None)]
    docs = texts.with_conflicting_columns(
        build.frame(rows, DOC_TEXT_SCHEMA), "kept", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), [(1,), (3,), (None,), (5,), (6,)])
    texts.assert_conflicting_columns_preserved(deduplicated, "kept", "component_id")


def test_empty_input_returns_no_clusters(build):
    assert_rows(cluster_near_duplicates(build.frame([], DOC_TEXT_SCHEMA)), [])


def test_rejects_settings_that_cannot_meet_false_negative_rate():
    with pytest.raises(ValueError, match="more permutations"):
        MinHash(threshold=0.01)
