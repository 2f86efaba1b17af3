"""Multi-label toxicity classification with a classifier chain.

Features are length-normalized rates of byte n-grams within words, so a model learns stems in any
language and tolerates an isolated match in a long text. Spark aggregates them over the labelled
sample and selects all informative ones. The chain is fitted on that matrix in Spark tasks, and
scores whole texts without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exists,
    greatest,
    isnotnull,
    lit,
    log,
    make_valid_utf8,
    min_by,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.classifier_chain import (
    MIN_LOG_RATIO,
    PLAUSIBLE,
    Features,
    CategoryClassifier,
    compute_feature_evidence,
    fit_chain,
    predict_chain,
)
from tallyhouse.llm.near_duplicates import cluster_with_checkpoints
from tallyhouse.llm.stored_features import StoredFeatures
from tallyhouse.llm.support.arrays import owners
from tallyhouse.llm.support.batches import add_columns, map_slices, to_lists
from tallyhouse.llm.support.frames import (
    Steps,
    deduplicate_by_id,
    sample_by_hash,
    named,
    unique_column_name,
)
from tallyhouse.llm.support.words import (
    between,
    sliding_uint64,
    flatten_bytes,
    wrap_values,
)
from tallyhouse.operators.joins import broadcast_if_small

GRAM_BYTES = (4, 5, 6, 8)
SIEVE_BITS = 20
RATE_BYTES = 600
BLOCK_ROWS = 512
# Extracting and counting the n-grams of a slice of texts can take 170 times its size in memory.
GRAM_SLICE_BYTES = 2**18

# Common English seed words that identify the subcategory of a text labelled toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "destroy", "die", "hurt", "kill", "shoot", "strangle"),
}


@dataclass(frozen=True)
class Training:
    """Sampling and cross-validation settings, independent of corpus size.

    Exact and near duplicates with the same labels count as one document. At most ``sample_rows``
    documents are sampled by a hash of their id, and every feature informative in them is used.
    """

    sample_rows: int = 20_000
    folds: int = 5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain with out-of-fold ``accuracy`` per category (NaN if unlabelled)."""

    categories: tuple[str, ...]
    grams: np.ndarray
    links: list[CategoryClassifier]
    accuracy: dict[str, float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict one row per category. Texts with no selected feature get the same low scores."""
        return predict_chain(self.links, _features(self.grams, texts)).T


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    config: Training = Training(),
) -> ToxicityModel:
    """Fit a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category.

    The last of ``categories`` is the overall label. Each unlabelled entry of ``seeds`` prepends a
    subcategory to the chain: the overall positives that contain one of its seed words. A null label
    excludes the row from that category's training, and duplicate labels resolve to their maximum.
    """
    label_aggs = {
        name: (F.max(named(name).cast("int")) > 0).cast("double") for name in categories
    }
    targets = {
        name: col("known")[len(categories) - 1] * _contains_any_word(words).cast("int")
        for name, words in seeds.items()
        if name not in label_aggs
    } | {name: col("known")[index] for index, name in enumerate(categories)}
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(array(*label_aggs.values()).alias("known"))
        .filter(exists("known", isnotnull))
        .withColumn("lot", xxhash64(lit(config.seed), "doc_id"))
    )
    with Steps(docs.sparkSession, "toxicity") as checkpoints:
        valid_labels = broadcast_if_small(checkpoints.keep(valid_labels))
        texts = docs.select("doc_id", _clean_text().alias("text")).join(
            valid_labels, "doc_id"
        )
        texts = checkpoints.keep(deduplicate_by_id(texts))
        sample_size = min(texts.count(), config.sample_rows)
        sampled_hashes = sample_by_hash(
            checkpoints.keep(_deduplicate_sample_hashes(texts, checkpoints)),
            col("lot"),
            sample_size,
        )
        block = pmod("lot", lit(max(math.ceil(sample_size / BLOCK_ROWS), 1))).alias(
            "block"
        )
        sample = texts.join(broadcast(sampled_hashes), "lot")
        sample = sample.select(
            block, "lot", "text", array(*targets.values()).alias("labels")
        )
        sample = checkpoints.keep(sample)
        ngrams = _select_features(sample, len(targets))
        schema = "columns array<long>, values array<double>"
        kernel = partial(_feature_lists, ngrams)
        featurized = add_columns(sample, kernel, ["text"], schema, GRAM_SLICE_BYTES)
        features = StoredFeatures.keep(
            featurized.drop("text", "labels"), len(ngrams), checkpoints
        )
        label_table = sample.drop("text").toArrow()
        label_table = label_table.sort_by(
            [("block", "ascending"), ("lot", "ascending")]
        )
        y_true = _label_matrix(label_table["labels"].combine_chunks(), len(targets))
        classifiers, oof_scores = fit_chain(
            features, y_true, label_table["lot"].to_numpy() % config.folds
        )

    num_correct = ((oof_scores > 0.5) == y_true).sum(axis=0)
    num_labelled = (~np.isnan(y_true)).sum(axis=0)
    accuracy = np.where(
        num_labelled > 0, num_correct / np.maximum(num_labelled, 1), np.nan
    )
    return ToxicityModel(
        tuple(targets), ngrams, classifiers, dict(zip(targets, accuracy.tolist()))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``<category>_score`` and ``kept``, true if the overall score is at most ``threshold``.

    Rows are scored independently, and null text is treated as empty. A model trained without
    labels always returns 0.5.
    """
    score_columns = [f"{category}_score" for category in model.categories]
    schema = ", ".join(f"`{name}` double" for name in score_columns)
    scored = add_columns(
        docs, model.probabilities, [_clean_text()], schema, GRAM_SLICE_BYTES
    )
    return scored.withColumn("kept", named(score_columns[-1]) <= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` marks as ``kept``, with the original columns."""
    score_column = unique_column_name(docs, "score")
    scored = add_columns(
        docs,
        lambda texts: model.probabilities(texts)[-1:],
        [_clean_text()],
        f"{score_column} double",
        GRAM_SLICE_BYTES,
    )
    return scored.filter(col(score_column) <= threshold).drop(score_column)


def _clean_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def _contains_any_word(words: Sequence[str]) -> Column:
    return col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")


def _deduplicate_sample_hashes(texts: DataFrame, checkpoints: Steps) -> DataFrame:
    """Return one sampling hash (``lot``) per group of exact or near duplicates with equal labels.

    Counting every duplicate would make a text's neutral words look predictive of its label.
    Duplicates with different labels are kept, since the few words that differ may be informative.
    """
    clusters = cluster_with_checkpoints(
        texts.select(col("lot").alias("doc_id"), "text"), checkpoints
    )
    cluster_id = when(col("n_shingles") > 0, col("component_id"))
    return (
        clusters.select(col("doc_id").alias("lot"), cluster_id.alias("group"))
        .join(texts, "lot")
        .groupBy("group", "known")
        .agg(min_by("lot", "doc_id").alias("lot"))
        .select("lot")
    )


def _select_features(sample: DataFrame, num_categories: int) -> np.ndarray:
    """Return the sorted n-grams that are clearly more frequent in some category's positives."""
    classes = [(index, value) for index in range(num_categories) for value in (1, 0)]
    class_counts = sample.agg(
        *(count_if(col("labels")[index] == value) for index, value in classes)
    ).first()
    sum_columns = [
        *(f"category_{index}_is_{value}" for index, value in classes),
        "squares",
    ]
    schema = ", ".join(["gram long", *(f"{name} double" for name in sum_columns)])
    labelled = sample.select("text", "labels")
    partial_sums = map_slices(labelled, _sum_features, schema, GRAM_SLICE_BYTES)
    sums = partial_sums.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )

    scores = [lit(0.0)]
    for offset in range(0, len(classes), 2):
        category_sums = map(col, (*sum_columns[offset : offset + 2], "squares"))
        log_ratio, statistic = compute_feature_evidence(
            *category_sums, *class_counts[offset : offset + 2], log=log
        )
        scores.append(when(log_ratio >= MIN_LOG_RATIO, statistic))
    selected = sums.filter(greatest(*scores) >= PLAUSIBLE).select("gram")
    return np.sort(selected.toArrow()["gram"].to_numpy().view(np.uint64))


def _label_matrix(labels: pa.ListArray, num_categories: int = -1) -> np.ndarray:
    return (
        labels.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(labels), num_categories)
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad the texts, replacing non-alphanumeric ASCII with spaces."""
    data, offsets = flatten_bytes(wrap_values(pc.utf8_lower(texts), b" ", b" "))
    is_word_byte = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    return np.where(is_word_byte, data, np.uint8(ord(" "))), offsets


def _extract_ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the positions and values of byte n-grams with no interior space."""
    values = np.ascontiguousarray(sliding_uint64(data))
    is_word_byte = np.append(data != ord(" "), np.zeros(8, bool))
    for length in GRAM_BYTES:
        interior_masks = (
            is_word_byte[offset : len(data) + offset] for offset in range(1, length - 1)
        )
        positions = np.flatnonzero(np.logical_and.reduce(list(interior_masks)))
        yield positions, values[positions] & np.uint64(2 ** (8 * length) - 1)


def _counts_to_rates(counts: np.ndarray, text_bytes: np.ndarray) -> np.ndarray:
    """Convert counts to occurrences per ``RATE_BYTES``, capped at 1.

    Rates are rounded up to multiples of 1/1024, so their sums are exact in any order.
    """
    return np.minimum(
        np.ceil(1024 * counts * RATE_BYTES / (text_bytes + RATE_BYTES)) / 1024, 1
    )


def _sum_features(texts: pa.Array, labels: pa.ListArray) -> list:
    """Per n-gram, sum rates over each category's positives and negatives, and squares overall."""
    data, offsets = _normalize_texts(texts)
    by_length = [
        np.split(ngrams, np.searchsorted(positions, offsets[1:-1]))
        for positions, ngrams in _extract_ngrams(data)
    ]
    by_text = (np.concatenate(parts) for parts in zip(*by_length, strict=True))
    ngrams, counts = zip(
        *(np.unique(text_ngrams, return_counts=True) for text_ngrams in by_text),
        strict=True,
    )
    rows = owners(np.array([len(text_ngrams) for text_ngrams in ngrams]))
    encoded = pa.array(np.concatenate(ngrams).view(np.int64)).dictionary_encode()
    columns = encoded.indices.to_numpy().astype(np.int64)
    values = _counts_to_rates(np.concatenate(counts), np.diff(offsets)[rows])
    features = Features(rows, columns, values, (len(texts), len(encoded.dictionary)))
    class_masks = (
        label == value for label in _label_matrix(labels).T for value in (1, 0)
    )
    sums = map(features.column_sums, class_masks)
    return [encoded.dictionary, *sums, features.column_squares()]


def _features(known: np.ndarray, texts: pa.Array) -> Features:
    """Build the matrix of n-gram rates for the sorted vocabulary ``known``.

    A hash pre-filter avoids most binary searches.
    """

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        return (
            values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SIEVE_BITS)
        ).view(np.int64)

    prefilter = np.zeros(2**SIEVE_BITS, bool)
    prefilter[hash_to_slot(known)] = True
    data, offsets = _normalize_texts(texts)
    flat_indices = []
    for positions, ngrams in _extract_ngrams(data):
        candidates = np.flatnonzero(prefilter[hash_to_slot(ngrams)])
        column = np.searchsorted(known[:-1], ngrams[candidates])
        is_match = known[column] == ngrams[candidates]
        row = np.searchsorted(offsets, positions[candidates[is_match]], "right") - 1
        flat_indices.append(row * len(known) + column[is_match])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(known), 1))
    return Features(
        rows,
        columns,
        _counts_to_rates(counts, np.diff(offsets)[rows]),
        (len(texts), len(known)),
    )


def _feature_lists(known: np.ndarray, texts: pa.Array) -> list:
    features = _features(known, texts)
    counts = np.bincount(features.rows, minlength=len(texts))
    return [to_lists(features.columns, counts), to_lists(features.values, counts)]
