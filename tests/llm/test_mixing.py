from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    apply_mix,
    measure_documents,
    plan_mix,
    assign_round_robin_weights,
)
from tests.comparing import assert_rows, collect_row_counts
from tests.llm import brute_force, texts
from tests.llm.texts import EDGE_CASE_TEXTS

DOCUMENT_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHT_SCHEMA = "source string, weight double"
SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(build):
    counts = {"tiny": 1, "small": 6, None: 15, "large": 70, "unweighted": 8}
    rows = [
        (id_, source, 10, 1.0) for id_, source in enumerate(Counter(counts).elements())
    ]
    weights = [
        ("tiny", 5.0),
        ("small", 1.0),
        (None, 1.0),
        ("large", 1.0),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        build.frame(rows, DOCUMENT_METRICS_SCHEMA), build.frame(weights, WEIGHT_SCHEMA)
    )
    actual = plan.groupBy("source", "target").agg(
        F.min("copies"), F.max("copies"), F.sum("taken")
    )
    expected = [
        ("tiny", 30, 3, 3, 30),
        ("small", 180, 3, 3, 180),
        (None, 395, 2, 3, 390),
    ]
    assert_rows(
        actual, [*expected, ("large", 395, 0, 1, 390), ("unweighted", 0, 0, 0, 0)]
    )


def test_sampling_is_quality_weighted_and_deterministic(spark, build):
    columns = (
        "id AS doc_id",
        "'s' AS source",
        "1 AS size",
        "if(id % 2 = 0, 4, 1) AS quality",
    )
    docs = spark.range(40_000).selectExpr(*columns)
    weights = build.frame([("s", 1.0)], WEIGHT_SCHEMA)

    def sample_doc_ids(df, budget: int, seed: int = 0) -> set:
        plan = plan_mix(df, weights, budget, seed=seed)
        return {row.doc_id for row in plan.filter("copies = 1").collect()}

    sample = sample_doc_ids(docs, 2000)
    assert len(sample) == 2000
    assert sum(id_ % 2 == 0 for id_ in sample) / 2000 == pytest.approx(0.8, abs=0.03)
    assert (
        sample_doc_ids(docs.repartition(7), 1000)
        < sample
        != sample_doc_ids(docs, 2000, seed=1)
    )


def test_handles_edge_case_sizes_quality_scores_and_ids(build):
    rows = [
        (1, "a", 4, None),
        (1, "a", 2, 1.0),
        (2, "a", None, 0.0),
        (None, "a", 9, 1.0),
    ]
    rows += [
        (3, "a", 4, float("nan")),
        (4, "a", 4, float("inf")),
        (5, "empty", 0, -1.0),
    ]
    weights = build.frame([("a", 1.0), ("a", None), ("empty", 1.0)], WEIGHT_SCHEMA)
    plan = plan_mix(build.frame(rows, DOCUMENT_METRICS_SCHEMA), weights, budget=1000)
    expected = [(1, 36, 12), (2, 36, 0), (3, 36, 12), (4, 36, 12), (5, 0, 0)]
    assert_rows(plan.select("doc_id", "target", "taken"), expected)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(build):
    names = ["", "B", "a", "\uff5e", "\U0001f600", None]
    docs = build.frame([(name,) for name in names[::-1] * 2], "source string")
    assert_rows(
        assign_round_robin_weights(docs, (5, 2, 1)),
        zip(names, [5, 2, 1] * 2, strict=True),
    )


def test_apply_mix_upsamples_whole_documents_and_preserves_columns(build):
    rows = [
        (id_, text, [None, "a"][id_ % 2])
        for id_, text in enumerate([*EDGE_CASE_TEXTS, "#$%! A1"])
    ]
    docs = texts.with_conflicting_columns(
        build.frame(rows, SOURCE_DOCUMENT_SCHEMA), "size", "quality"
    )
    quality_by_id = dict(measure_documents(docs).select("doc_id", "quality").collect())
    assert (
        quality_by_id[len(EDGE_CASE_TEXTS)]
        < 0.1
        < quality_by_id[EDGE_CASE_TEXTS.index("two words")]
        == 1
    )

    plan = queries.default_mix(docs)
    assert_rows(
        plan.select("size"), [(len(brute_force.split_words(row[1])),) for row in rows]
    )
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    expected = Counter({rows[row.doc_id]: row.copies for row in plan.collect()})
    assert collect_row_counts(mixed.select("doc_id", "text", "source")) == expected
    texts.assert_conflicting_columns_preserved(mixed, "size", "quality")


def test_empty_input_returns_empty_plan(build):
    assert_rows(queries.default_mix(build.frame([], SOURCE_DOCUMENT_SCHEMA)), [])


def test_sample_data_sources_are_within_half_a_document_of_target(spark, sample_dir):
    corpus = texts.load_sample_texts(sample_dir)
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert (
            row.taken
            <= 3 * row.size
            == 3 * len(brute_force.split_words(corpus.pop(row.doc_id)))
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    assert not corpus
    for name, target in brute_force.compute_source_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        rows = rows_by_source[name]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[name],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
