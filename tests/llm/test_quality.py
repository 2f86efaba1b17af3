from random import Random

import pytest

from tallyhouse.llm import quality, queries
from tallyhouse.llm.quality import (
    Policy,
    Rule,
    apply_policy,
    build_quality_ledger,
    compute_rule_ablations,
)
from tests.comparing import assert_rows
from tests.llm import brute_force, texts
from tests.llm.texts import DOC_TEXT_SCHEMA, EDGE_CASE_TEXTS, generate_words

WORDS = [f"word{word}" for word in generate_words(Random(7), 60)]
TEXT_BY_FAILED_RULE = {
    None: " ".join(WORDS),
    quality.TOO_FEW_WORDS: " ".join(WORDS[:9]),
    quality.REPEATED_PHRASES: " ".join(WORDS + WORDS[:7]),
    quality.MANY_SYMBOLS: "# ".join(WORDS),
    quality.REPEATED_LINES: "\nmenu\nhome\n".join(WORDS),
    quality.ODD_WORD_LENGTH: " ".join(word * 4 for word in WORDS),
    quality.FEW_LETTERS: " ".join(map(str, range(100, 160))),
    quality.SHOUTING: " ".join(WORDS).upper(),
}


@pytest.fixture
def ledger(build):
    return build_quality_ledger(
        build.frame(
            enumerate([*TEXT_BY_FAILED_RULE.values(), "NO WAY"]), DOC_TEXT_SCHEMA
        )
    )


def test_metrics_match_brute_force_on_edge_case_and_random_texts(build):
    rng, fragments = Random(8), [*"aab  \n\n\r\t#|Z9é", "a b a b a "]
    corpus = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=size % 60)) for size in range(600)
    ]
    rows = [*enumerate(corpus), (0, "again"), (None, "again")]
    actual = build_quality_ledger(
        texts.with_conflicting_columns(build.frame(rows, DOC_TEXT_SCHEMA), "n_words")
    )
    expected = [(id_, *brute_force.compute_quality_metrics(text)) for id_, text in rows]
    assert_rows(actual.select("doc_id", *quality.MEASUREMENTS), expected)
    texts.assert_conflicting_columns_preserved(actual)


def test_each_rule_sets_its_own_bit(ledger):
    bits = [
        row.failure_bits & quality.STANDARD.mask
        for row in ledger.sort("doc_id").collect()
    ]
    assert bits == [
        *(1 << rule.bit if rule else 0 for rule in TEXT_BY_FAILED_RULE),
        0b1000001,
    ]


def test_applies_policies_to_stored_ledger_without_source_text(spark, ledger, tmp_path):
    ledger.write.parquet(str(tmp_path / "ledger"))
    stored_ledger = spark.read.parquet(str(tmp_path / "ledger"))
    extended_policy = Policy(
        "newer-1", (*quality.BASE.rules, Rule(40, "long", "n_words > 1000"))
    )
    for policy, expected_counts in [
        (quality.BASE, {True: 6, False: 3}),
        (quality.STANDARD, {True: 1, False: 8}),
        (extended_policy, {None: 6, False: 3}),
    ]:
        assert_rows(
            apply_policy(stored_ledger, policy).groupBy("kept").count(),
            expected_counts.items(),
        )


def test_ablations_count_rejections_unique_to_each_rule(ledger):
    policy = Policy("two-1", (quality.TOO_FEW_WORDS, quality.SHOUTING))
    total_words = sum(row.n_words for row in ledger.collect())
    expected = [("too_few_words", 2, 11, 1, 9, 7, total_words - 62)]
    expected += [("shouting", 2, 62, 1, 60, 7, total_words - 11)]
    assert_rows(compute_rule_ablations(ledger, policy), expected)


def test_empty_input_returns_no_rows(build):
    empty_ledger = build_quality_ledger(build.frame([], DOC_TEXT_SCHEMA))
    assert_rows(apply_policy(empty_ledger), [])
    assert_rows(compute_rule_ablations(empty_ledger), [])


def test_two_rules_cannot_share_a_bit(build):
    with pytest.raises(ValueError, match="bit of its own"):
        build_quality_ledger(
            build.frame([], DOC_TEXT_SCHEMA), [quality.SHORT, Rule(7, "other", "true")]
        )


def test_sample_data_metrics_are_exact_and_verdicts_agree_with_labels(
    spark, sample_dir
):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for id_, text in texts.load_sample_texts(sample_dir).items():
        n_words, *_, n_repeat_words = counts = brute_force.compute_quality_metrics(
            text
        )[:5]
        assert actual[id_][1:7] == (
            *counts,
            n_words < 10 or 5 * n_repeat_words > n_words,
        )
    labels = texts.table_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        actual[id_].kept == label
        for id_, label in labels
        if not actual[id_].base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)

    n_kept = sum(row.kept for row in actual.values())
    for ablation in queries.quality_rule_ablations(spark, sample_dir).collect():
        assert ablation.docs_kept_without == n_kept + ablation.docs_only_failed
