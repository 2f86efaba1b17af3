import numpy as np

from tallyhouse.llm.embeddings import SearchConfig, cluster_embeddings
from tallyhouse.llm.multi_index import MultiIndex
from tests.comparing import assert_rows
from tests.llm import brute_force, texts

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_embedding_rows(vectors: np.ndarray, labels) -> list[tuple]:
    embeddings = vectors.astype(np.float32).tolist()
    return [(id_, *row) for id_, row in enumerate(zip(embeddings, labels, strict=True))]


def test_multi_index_visits_cells_in_distance_order():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 9))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array([np.append(a, b) for a in index.first for b in index.second])
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    for n_cells in (1, 4, 11, 36, 99):
        assert (index.nearest_cells(vectors, n_cells) == expected[:, :n_cells]).all()
    assert index.steps_to_reach(vectors[0], expected[0]).tolist() == list(range(1, 37))


def test_meets_target_recall_near_threshold_without_false_positives(build):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(3000, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors + 0.38 * rng.normal(size=base_vectors.shape)]
    )
    rows = make_embedding_rows(vectors, [id_ % 2 for id_ in range(6000)])
    expected = {
        id_: n_links
        for id_, n_links, *_ in brute_force.expected_embedding_rows(rows, 0.93)
    }
    actual = cluster_embeddings(
        build.frame(rows, VECTOR_SCHEMA), SearchConfig(cell_rows=8)
    ).collect()
    assert 2000 < sum(expected.values()) < 5000
    assert all(row.n_links <= expected[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.97 * sum(expected.values())


def test_meets_target_recall_for_each_embedding_size(build):
    rng, vectors = np.random.default_rng(4), []
    for n_pairs, dimensions in ((400, 16), (300, 64), (100, 56)):
        base_vectors = rng.normal(size=(n_pairs, dimensions))
        base_vectors[:, :16] *= 0.3
        # The higher-dimensional pairs are similar even though their first 16 components have opposite signs.
        paired_vectors = np.vstack(
            [base_vectors, base_vectors * np.where(np.arange(dimensions) < 16, -1, 1)]
        )
        paired_vectors[1] = paired_vectors[0]
        vectors += paired_vectors.astype(np.float32).tolist()
    rows = [
        (id_, vectors[index], 1)
        for id_, index in enumerate(rng.permutation(len(vectors)))
    ]
    actual = dict(
        cluster_embeddings(build.frame(rows, VECTOR_SCHEMA))[
            "vec_id", "n_links"
        ].collect()
    )
    for dimensions, min_recall in ((16, 0.97), (64, 0.97), (56, 1)):
        subset = [row for row in rows if len(row[1]) == dimensions]
        expected = {
            id_: n_links
            for id_, n_links, *_ in brute_force.expected_embedding_rows(subset, 0.93)
        }
        assert all(actual[id_] <= n_links for id_, n_links in expected.items())
        actual_total = sum(actual[id_] for id_ in expected)
        expected_total = sum(expected.values())
        assert actual_total >= min_recall * expected_total > 0


def test_counts_each_link_once_in_skewed_cells(build):
    rng = np.random.default_rng(3)
    centroid = rng.normal(size=16)
    std_devs = np.repeat([0, 0.03, 0.15, 0.3, 9], [150, 300, 150, 150, 300])[:, None]
    rows = make_embedding_rows(
        centroid + std_devs * rng.normal(size=(len(std_devs), 16)), [7] * len(std_devs)
    )
    config = SearchConfig(target_recall=1, recall_queries=len(rows), block_rows=24)
    actual = cluster_embeddings(build.frame(rows, VECTOR_SCHEMA), config)
    assert_rows(actual, brute_force.expected_embedding_rows(rows, 0.93))


def test_handles_edge_case_vectors_labels_and_ids(build):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ] * 2
    valid_vectors = [
        [1.0, 0.1],
        [1e30, 0.0],
        [1e-40, 0.0],
        [-1.0, 0.0],
        [3.0],
        [2.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (id_, vector, 1) for id_, vector in enumerate(invalid_vectors + valid_vectors)
    ]
    rows += [(50, [1.0, 0.0], None), (51, [1.0, 0.0], None), (52, [1.0, 0.0], 2)]
    expected = brute_force.expected_embedding_rows(rows, 0.93)
    duplicate_index = len(invalid_vectors)
    vectors = build.frame(
        [*rows, rows[duplicate_index], (None, [1.0, 0.0], 1)], VECTOR_SCHEMA
    )
    vectors = texts.with_conflicting_columns(vectors, "cell", "dimensions", "kept")
    actual = cluster_embeddings(vectors, SearchConfig(target_recall=1))
    assert_rows(actual, [*expected, expected[duplicate_index], (None, 0, None, True)])


def test_handles_empty_input_and_single_one_dimensional_vector(build):
    assert_rows(cluster_embeddings(build.frame([], VECTOR_SCHEMA)), [])
    assert_rows(
        cluster_embeddings(build.frame([(1, [2.0], 1)], VECTOR_SCHEMA)),
        [(1, 0, 1, True)],
    )
