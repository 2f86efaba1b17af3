"""Mix data sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit in its target size. The remainder is a
weighted sample without replacement: each document gets an exponentially distributed key divided by
its quality weight, and documents are selected in ascending key order until the target is reached.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.support.batches import add_columns
from tallyhouse.llm.support.frames import Steps, deduplicate_by_id, unique_column_name
from tallyhouse.llm.support.words import Words, between, is_space
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordered import with_row_number, with_running_totals

# Quality weights are clamped to this range; missing values default to 1.
LOWEST_QUALITY, HIGHEST_QUALITY = 1e-9, 1e9


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words and ``quality`` for :func:`plan_mix`.

    The quality weight is the squared fraction of bytes that are whitespace, lowercase letters or
    non-ASCII. It is near 1 for prose and low for all-caps text, markup and numeric tables.
    """
    text = col("text").cast("string")
    doc_stats = add_columns(docs, _measure, [text], "size long, quality double")
    return doc_stats.select("doc_id", "source", "size", "quality")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    weight_idx = (col("place") - 1) % len(weights)
    weight = lit([float(value) for value in weights])[weight_idx.cast("int")]
    with Steps(docs.sparkSession, "sources") as checkpoints:
        numbered = with_row_number(
            sources, [asc_nulls_last("source")], "place", checkpoints
        )
        return checkpoints.result(numbered.select("source", weight.alias("weight")))


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document in ``doc_stats`` to include in the mix.

    ``budget`` defaults to the total size and is split across sources in proportion to ``weights``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. Documents are never split, so a source can miss its target by up to half a document.

    The result has ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken``, and is deterministic for the given rows and seed. Null is treated as a regular
    source, sources without a positive weight contribute nothing, and null sizes count as 0. Rows
    are deduplicated by id, keeping the largest, and rows with a null id are dropped.
    """
    quality = coalesce(nanvl(col("quality").cast("double"), lit(1.0)), lit(1.0))
    quality = least(greatest(quality, lit(LOWEST_QUALITY)), lit(HIGHEST_QUALITY))
    attributes = struct(
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        struct("source").alias("group"),
        quality.alias("quality"),
    )
    with Steps(doc_stats.sparkSession, "mixing") as checkpoints:
        by_id = doc_stats.filter(isnotnull("doc_id")).groupBy("doc_id")
        docs = checkpoints.keep(
            by_id.agg(F.max(attributes).alias("largest")).select("doc_id", "largest.*")
        )
        source_stats = checkpoints.keep(_get_source_stats(docs, weights))
        target = _compute_target_size(source_stats, budget, max_epochs)
        docs_with_targets = docs.join(
            broadcast_if_small(source_stats.withColumn("target", target)), "group"
        )
        return checkpoints.result(_sample_documents(docs_with_targets, seed))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` count in the plan, leaving its columns unchanged."""
    copies_col = unique_column_name(docs, "copies")
    copy_counts = plan.filter(col("copies") > 0).select(
        "doc_id", col("copies").alias(copies_col)
    )
    repeated = deduplicate_by_id(docs).join(copy_counts, "doc_id")
    repeated = repeated.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(copies_col)
    return docs.limit(0).unionByName(repeated)


def _measure(texts: pa.Array) -> tuple:
    words = Words(texts)
    is_prose = (
        is_space(words.data) | between(words.data, "a", "z") | (words.data >= 0x80)
    )
    prose_bytes = np.add.reduceat(is_prose, words.text_offsets[:-1], dtype=np.int64)
    return words.counts, (prose_bytes / np.diff(words.text_offsets)) ** 2


def _get_source_stats(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's size and weight, using the ``group`` struct as a null-safe join key."""
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(struct("source").alias("group")).agg(
        F.max(weight).alias("weight")
    )
    size_aggs = F.sum("size").alias("source_size"), count("*").alias("docs")
    return (
        docs.groupBy("group")
        .agg(*size_aggs)
        .join(source_weights, "group", "left")
        .fillna(0.0, "weight")
    )


def _compute_target_size(
    source_stats: DataFrame, budget: float | None, max_epochs: int
) -> Column:
    """Compute target sizes by raising the words per unit weight until no more sources are capped."""
    weight = col("weight")
    max_size = col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_size <= weight * words_per_weight)
        total_size, n_capped, capped_size, uncapped_weight = source_stats.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return least(max_size.cast("double"), weight * words_per_weight)
        prev_n_capped = n_capped
        words_per_weight = max(
            words_per_weight,
            ((total_size if budget is None else budget) - capped_size)
            / float(uncapped_weight),
        )


def _sample_documents(docs_with_targets: DataFrame, seed: int) -> DataFrame:
    """Allocate full epochs, then sample documents whose midpoint is within the remaining target.

    Keys are compared in log space, where their density is below 1/e for any weights. Bucketing at
    a width of 1/sqrt(n) therefore splits the sort of n documents into buckets of under sqrt(n) rows.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
    sample_key = log(-log(uniform) / col("quality"))
    keyed = docs_with_targets.withColumn(
        "lot", struct(sample_key.alias("key"), "doc_id")
    )
    bucket = floor(col("lot.key") * sqrt("docs"))
    running_totals = with_running_totals(
        keyed, ["group"], "lot", {"so_far": "size"}, bucket
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("so_far") - col("size") / 2 < remainder).cast("long")
    return running_totals.select(
        "doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )
