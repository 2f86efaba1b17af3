"""Rule-based quality filtering: scan the texts once, then evaluate policies as bitmasks.

The ledger has one row per document with its metrics and one bit per failed rule. Once it is
persisted, new policies and rule ablations can be evaluated without rescanning the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.llm.support.arrays import (
    coverage_mask,
    differs_from_previous,
    group_sums,
    splitmix64,
)
from tallyhouse.llm.support.batches import add_columns
from tallyhouse.llm.support.words import (
    Words,
    between,
    hash_sequences,
    hash_spans,
    is_space,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of REPEAT_WORDS words that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_letter_words": "words with an ASCII letter or any character beyond ASCII",
    "n_capitals": "letters from A to Z",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that fails a document when its SQL predicate on ``MEASUREMENTS`` is true.

    Persisted ledgers depend on ``bit`` (0 to 62), so a modified rule needs a new bit and name.
    """

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return _rule_bitmask(self.rules)


TOO_FEW_WORDS = Rule(0, "too_few_words", "n_words < 10")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words")
MANY_SYMBOLS = Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words")
REPEATED_LINES = Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines")
ODD_WORD_LENGTH = Rule(
    4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"
)
FEW_LETTERS = Rule(5, "few_letters", "100 * n_letter_words < 60 * n_words")
SHOUTING = Rule(6, "shouting", "100 * n_capitals > 40 * word_chars")
SHORT = Rule(7, "short", "n_words < 50")
SOME_SYMBOLS = Rule(8, "some_symbols", "100 * n_symbols > 10 * n_words")
SOME_REPEATED_LINES = Rule(9, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines")

BASE = Policy("base-1", (TOO_FEW_WORDS, REPEATED_PHRASES))
STANDARD = Policy(
    "standard-1",
    (*BASE.rules, MANY_SYMBOLS, REPEATED_LINES, ODD_WORD_LENGTH, FEW_LETTERS, SHOUTING),
)
STRICT = Policy("strict-1", (*STANDARD.rules, SHORT, SOME_SYMBOLS, SOME_REPEATED_LINES))


def build_quality_ledger(
    docs: DataFrame, rules: Sequence[Rule] = STRICT.rules
) -> DataFrame:
    """Replace ``text`` with the ``MEASUREMENTS`` columns, ``failure_bits`` and ``evaluated_bits``.

    Rows are evaluated independently, without a shuffle. Null text is treated as empty.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    metrics = add_columns(docs, _measure, [col("text").cast("string")], schema).drop(
        "text"
    )
    failures = (when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    return metrics.withColumns(
        {
            "failure_bits": sum(failures, lit(0).cast("long")),
            "evaluated_bits": lit(_rule_bitmask(rules)).cast("long"),
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Evaluate the policy against the ledger and add the ``policy`` and ``kept`` columns.

    ``kept`` is null if no rule failed but the row was not evaluated against every policy rule.
    """
    failed = col("failure_bits").bitwiseAND(policy.mask) != 0
    fully_evaluated = col("evaluated_bits").bitwiseAND(policy.mask) == policy.mask
    passed = when(failed, False).when(fully_evaluated, True)
    return ledger.withColumns({"policy": lit(policy.version), "kept": passed})


def compute_rule_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each policy rule, count the documents and words that fail it, fail only that rule, and
    would pass the policy without it. An empty ledger returns no rows."""
    pattern_counts = ledger.groupBy(
        col("failure_bits").bitwiseAND(policy.mask).alias("bits")
    ).agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("long").alias("bit")
        )
        for rule in policy.rules
    )
    failure_bits = col("bits")
    rule_bit = col("bit")
    conditions = {
        "failed": failure_bits.bitwiseAND(rule_bit) != 0,
        "only_failed": failure_bits == rule_bit,
        "kept_without": failure_bits.bitwiseAND(bitwise_not(rule_bit)) == 0,
    }
    totals = (
        F.sum(when(condition, col(unit)).otherwise(0)).alias(f"{unit}_{name}")
        for name, condition in conditions.items()
        for unit in ("docs", "words")
    )
    return (
        pattern_counts.select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(*totals)
    )


def _rule_bitmask(rules: Iterable[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


def _measure(texts: pa.Array) -> tuple:
    words = Words(texts)
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_offsets[:-1], dtype=np.int64)

    is_uppercase = between(data, "A", "Z")
    is_letter = is_uppercase | between(data, "a", "z") | (data >= 0x80)
    is_char_start = (data & 0xC0) != 0x80
    n_lines, n_distinct_lines = _count_lines(words)
    return (
        words.counts,
        count_per_text(is_char_start & ~is_space(data)),
        count_per_text(np.logical_or.reduce([data == symbol for symbol in SYMBOLS])),
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
        group_sums(np.logical_or.reduceat(is_letter, words.starts), words.offsets),
        count_per_text(is_uppercase),
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(words.text_offsets, starts, "right") - 1
    _, first_idx = np.unique(
        hash_spans(words.data, starts, ends) + splitmix64(text_idx), return_index=True
    )
    return tuple(
        np.bincount(idx, minlength=len(words.counts))
        for idx in (text_idx, text_idx[first_idx])
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, text_idx = words.windows(REPEAT_WORDS)
    keys = hash_sequences(words.hashes(), starts, REPEAT_WORDS) + splitmix64(text_idx)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~differs_from_previous(keys[order]))
    repeat_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    return group_sums(
        coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WORDS),
        words.offsets,
    )
