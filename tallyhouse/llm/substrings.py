"""Substring deduplication: remove previously seen passages using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is split into indexed blocks, and each block is greedily
factorized against earlier ones. Two lossless optimizations avoid quadratic cost:

- A window containing a phrase that is unique in the corpus cannot have a duplicate. Counting a
  sparse, content-defined sample of phrases prunes most text before indexing.
- A single earlier occurrence of a window is sufficient, so each block is joined only to reference
  blocks that contain an earlier occurrence of one of its windows, at most one per window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
)

from tallyhouse.llm.lempel_ziv import FACTOR_SCHEMA, parse_blocks
from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.batches import (
    SLICE_BYTES,
    add_columns,
    from_lists,
    map_slices,
)
from tallyhouse.llm.support.frames import Steps, deduplicate_by_id, unique_column_name
from tallyhouse.llm.support.words import Words, to_binary_array, hash_sequences

WINDOW = 50
BLOCK_WINDOWS = 256


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Return duplicate word spans (``doc_id``, 0-based ``start``, ``length``) and their sources.

    Spans may overlap. Together they cover exactly the sequences of ``window`` words that also
    start earlier, either in a document with a lower id or in the same document. Rows are
    deduplicated by id, keeping the greatest text, and rows with a null id are ignored.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    with Steps(docs.sparkSession, "substrings") as checkpoints:
        with_phrases = texts.join(_find_unique_phrases(texts, window), "doc_id", "left")
        split_blocks = partial(_split_into_blocks, window, block_windows)
        blocks = checkpoints.keep(
            map_slices(
                with_phrases, split_blocks, "doc_id long, start int, text binary"
            )
        )
        parse_inputs = _join_reference_blocks(
            blocks, checkpoints.keep(_find_reference_blocks(blocks, window))
        )
        return checkpoints.result(
            map_slices(parse_inputs, partial(parse_blocks, window), FACTOR_SCHEMA)
        )


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove :func:`find_duplicate_spans` matches from ``text``; add ``n_words`` and ``n_removed``.

    Words are removed with their trailing whitespace; all other text is preserved. Null text stays
    null. Rows are deduplicated by id, and rows with a null id keep their full text.
    """
    spans = find_duplicate_spans(docs, window, block_windows)
    return _remove_spans(docs, spans, "n_words", "n_removed")


def drop_duplicate_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Like :func:`remove_duplicate_spans`, but add no columns and drop fully removed documents."""
    n_words_col = unique_column_name(docs, "n_words")
    n_removed_col = unique_column_name(docs, "n_removed")
    cleaned = _remove_spans(
        docs, find_duplicate_spans(docs, window), n_words_col, n_removed_col
    )
    should_keep = (col(n_removed_col) == 0) | (col(n_removed_col) < col(n_words_col))
    # Filter with a generator: Spark would push a predicate down and run the UDF twice per text.
    explode_filter = explode(array_repeat(lit(0), should_keep.cast("int")))
    return cleaned.withColumn(n_words_col, explode_filter).drop(
        n_words_col, n_removed_col
    )


def _remove_spans(
    docs: DataFrame, duplicate_spans: DataFrame, n_words_col: str, n_removed_col: str
) -> DataFrame:
    spans_col = unique_column_name(docs, "spans")
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias(spans_col)
    )
    with_spans = docs.filter(isnull("doc_id")).unionByName(
        deduplicate_by_id(docs).join(spans_by_doc, "doc_id", "left"),
        allowMissingColumns=True,
    )
    inputs = [col("text").cast("string"), spans_col]
    schema = f"text string, {n_words_col} long, {n_removed_col} long"
    return add_columns(with_spans, _remove_words, inputs, schema).drop(spans_col)


def _phrase_length(window: int) -> int:
    return window // 2 + 1


def _find_unique_phrases(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the start offsets of sampled phrases that occur once in the corpus."""
    sample_phrases = partial(_select_syncmers, _phrase_length(window))
    return (
        map_slices(texts, sample_phrases, "phrase long, doc_id long, start int")
        .groupBy("phrase")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc_id", "start")),
        )
        .filter(col("n") == 1)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("unique"))
    )


def _select_syncmers(length: int, ids: pa.Array, texts: pa.Array) -> tuple:
    """Select the phrases that start or end with their minimum word hash (closed syncmers).

    Selection depends only on the phrase, so all its occurrences are counted. Every window contains
    a selected phrase, because its minimum-hash word has half a window on at least one side.
    """
    words = Words(texts)
    hashes = words.hashes()
    starts, text_idx = words.windows(length)
    rolling_min, width = hashes, 1
    while width < length:
        step = min(width, length - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    is_syncmer = rolling_min[starts] == np.minimum(
        hashes[starts], hashes[starts + length - 1]
    )
    starts = starts[is_syncmer]
    text_idx = text_idx[is_syncmer]
    phrase_hashes = hash_sequences(hashes, starts, length).view(np.int64)
    return phrase_hashes, ids.to_numpy()[text_idx], starts - words.offsets[text_idx]


def _split_into_blocks(
    window: int,
    block_windows: int,
    ids: pa.Array,
    texts: pa.Array,
    unique: pa.ListArray,
) -> tuple:
    """Group windows with no unique phrase into blocks, which overlap so no window is split."""
    words = Words(texts)
    phrase_starts, phrase_counts = from_lists(unique)
    phrase_offsets = (
        np.repeat(words.offsets[:-1], phrase_counts) + phrase_starts.to_numpy()
    )
    first_containing_window = np.maximum(
        phrase_offsets + _phrase_length(window) - window, 0
    )
    is_candidate = np.zeros(len(words), bool)
    is_candidate[words.windows(window)[0]] = True
    is_candidate &= ~arrays.coverage_mask(
        len(words), first_containing_window, phrase_offsets + 1
    )

    run_starts, run_ends = arrays.find_runs(is_candidate)
    block_counts = -((run_starts - run_ends) // block_windows)
    first_word = (
        np.repeat(run_starts, block_counts)
        + arrays.concat_ranges(0, block_counts) * block_windows
    )
    last_word = (
        np.minimum(first_word + block_windows, np.repeat(run_ends, block_counts))
        + window
        - 2
    )
    text_idx = np.searchsorted(words.offsets, first_word, "right") - 1
    return (
        ids.to_numpy()[text_idx],
        first_word - words.offsets[text_idx],
        words.excerpts(first_word, last_word),
    )


def _find_reference_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Pair each block with reference blocks that contain an earlier occurrence of its windows."""
    schema = "key long, doc_id long, start int, source_id long, source_start int"
    index = map_slices(blocks, partial(_index_windows, window), schema, 2 * SLICE_BYTES)
    window_spec = Window.partitionBy("key").orderBy("doc_id", "start")
    source_exprs = {
        source_col: coalesce(source_col, lag(block_col).over(window_spec))
        for source_col, block_col in (
            ("source_id", "doc_id"),
            ("source_start", "start"),
        )
    }
    return (
        index.withColumns(source_exprs)
        .drop("key")
        .filter(isnotnull("source_id"))
        .distinct()
    )


def _index_windows(
    window: int, ids: pa.Array, starts: pa.Array, texts: pa.Array
) -> tuple:
    """Emit an index entry for the first occurrence of each window in these blocks.

    Later occurrences are resolved locally and shuffled under per-block keys. This avoids skew: a
    passage shared by most documents emits its key once per slice rather than once per document.
    """
    order = np.lexsort((starts.to_numpy(), ids.to_numpy()))
    ids = ids.take(order)
    starts = starts.take(order)
    words = Words(texts.take(order))
    window_starts, block_idx = words.windows(window)
    keys = hash_sequences(words.hashes(), window_starts, window)
    key_order = np.argsort(keys, kind="stable")
    keys = keys[key_order]
    block_idx = block_idx[key_order]

    is_first = arrays.differs_from_previous(keys)
    repeat_idx = np.flatnonzero(~is_first & arrays.differs_from_previous(block_idx))
    target_idx, source_idx = np.divmod(
        np.unique(block_idx[repeat_idx] * len(ids) + block_idx[repeat_idx - 1]),
        len(ids),
    )
    block_keys = arrays.splitmix64(ids.to_numpy()) + starts.to_numpy().astype(np.uint64)

    row_idx = np.concatenate([block_idx[is_first], target_idx])
    sources = pa.concat_arrays(
        [pa.nulls(is_first.sum(), pa.int64()), pa.array(source_idx)]
    )
    all_keys = np.concatenate([keys[is_first], block_keys[target_idx]]).view(np.int64)
    return (
        all_keys,
        ids.take(row_idx),
        starts.take(row_idx),
        ids.take(sources),
        starts.take(sources),
    )


def _join_reference_blocks(blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Return one array per block, containing its reference blocks followed by the block itself."""
    block = struct("doc_id", "start", "text")
    sources = blocks.select("doc_id", "start", block).toDF(
        "source_id", "source_start", "block"
    )
    references = (
        block_pairs.join(sources, ["source_id", "source_start"])
        .groupBy("doc_id", "start")
        .agg(sort_array(collect_list("block")).alias("references"))
    )
    parse_input = coalesce(array_append("references", block), array(block))
    return blocks.join(references, ["doc_id", "start"], "left").select(
        parse_input.alias("job")
    )


def _remove_words(texts: pa.Array, spans: pa.ListArray) -> tuple:
    words = Words(texts)
    spans, span_counts = from_lists(spans)
    starts = (
        np.repeat(words.offsets[:-1], span_counts) + spans.field("start").to_numpy()
    )
    is_removed = arrays.coverage_mask(
        len(words), starts, starts + spans.field("length").to_numpy()
    )

    # Segment each text into leading whitespace, words with trailing whitespace, and its terminator.
    text_ends = words.text_offsets[1:] - 1
    insert_idx = np.column_stack([words.offsets[:-1], words.offsets[1:]]).ravel()
    text_bounds = np.column_stack([words.text_offsets[:-1], text_ends]).ravel()
    lengths = np.diff(
        np.insert(words.starts, insert_idx, text_bounds), append=len(words.data)
    )
    keep_mask = np.insert(~is_removed, insert_idx, np.tile([True, False], len(texts)))
    offsets = arrays.lengths_to_offsets(lengths * keep_mask)[
        words.offsets + 2 * np.arange(len(texts) + 1)
    ]
    cleaned = to_binary_array(words.data[np.repeat(keep_mask, lengths)], offsets).view(
        pa.large_string()
    )

    row_idx = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return (
        cleaned.take(row_idx),
        words.counts,
        arrays.group_sums(is_removed, words.offsets),
    )
