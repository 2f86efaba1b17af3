"""URL allowlist and blocklist matching using Bloom filter cascades instead of joins.

A URL has one lookup key, a host suffix plus a path prefix, for each rule shape (verdict, host label
count and path length) that could match it. The cascade is built over all keys in the corpus, so
lookups for them are exact. Pages are classified without being shuffled, so skew adds no cost even
if one host has a third of all pages.
"""

import json
import math
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from tallyhouse.llm.bloom import BloomFilterCascade, build_cascade
from tallyhouse.llm.support.arrays import group_sums, lengths_to_offsets
from tallyhouse.llm.support.batches import add_columns, from_lists, to_lists
from tallyhouse.llm.support.frames import unique_column_name
from tallyhouse.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# At under 48 bits per rule for a trillion pages, a cascade of this many rules stays below 60 MB.
RULES_PER_CASCADE = 10_000_000


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` or null, and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to ``?`` or ``#``. Both are empty for a URL that is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null path matches any path. The longest rule takes
    precedence, and ties resolve to ``block``. Rules without a host or a known verdict are ignored.
    More than ``rules_per_cascade`` rules are applied in several passes, to bound the size of the
    cascade sent to each task.
    """
    valid_rules = _filter_valid_rules(rules)
    shapes = valid_rules.groupBy("verdict", *_host_path_lengths()).count().collect()
    num_passes = math.ceil(sum(shape["count"] for shape in shapes) / rules_per_cascade)

    url = coalesce(col("url").cast("string"), lit(""))
    matches_column = unique_column_name(pages, "matches")
    classified = pages.withColumns(
        {
            "host": _lower(regexp_extract(url, HOST_AND_PATH, 1)),
            "path": regexp_extract(url, HOST_AND_PATH, 2),
            matches_column: array().cast("array<string>"),
        }
    )
    keys = _url_keys(shapes)
    for pass_index in range(num_passes):
        classified = materialize(classified) if pass_index else classified
        rule_keys = valid_rules.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        ).select("key")
        cascade = build_cascade(
            rule_keys,
            classified.select(explode(keys)),
            classified.count() * len(shapes),
        )
        append_matches = partial(_append_cascade_matches, cascade)
        classified = add_columns(
            classified,
            append_matches,
            [keys, matches_column],
            f"{matches_column} array<string>",
        )

    best_match = array_max(
        transform(matches_column, lambda key: struct(length(key), key.alias("key")))
    )
    rule = regexp_replace(best_match["key"], r"^\w+ ", "")
    verdict = coalesce(substring_index(best_match["key"], " ", 1), lit(default))
    return classified.withColumns({"rule": rule, "verdict": verdict}).drop(
        matches_column
    )


def _lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _host_path_lengths() -> tuple[Column, Column]:
    """Return the host label count and path length. Even large rule lists have few combinations."""
    return size(split("host", r"\.")).alias("labels"), length("path").alias("chars")


def _url_keys(shapes: list[Row]) -> Column:
    """Build a lookup key for each rule shape that is no longer than the URL's host and path."""
    shapes_literal = lit(json.dumps([shape.asDict() for shape in shapes]))
    shapes_literal = from_json(
        shapes_literal, "array<struct<verdict string, labels int, chars int>>"
    )
    num_labels, path_length = _host_path_lengths()

    def build_key(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape.labels)
        return _rule_key(shape.verdict, host, left("path", shape.chars))

    return transform(
        F.filter(
            shapes_literal,
            lambda s: (s.chars <= path_length) & (s.labels <= num_labels),
        ),
        build_key,
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize the rules, drop the invalid ones and add a lookup ``key``."""
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    return (
        rules.select(
            _lower(host).alias("host"), coalesce(path, lit("")).alias("path"), verdict
        )
        .filter(verdict.isin(ALLOW, BLOCK) & (host != "") & ~host.contains("/"))
        .filter((path == "") | path.startswith("/"))
        .withColumn("key", _rule_key(verdict, host, path))
    )


def _append_cascade_matches(
    cascade: BloomFilterCascade, keys: pa.ListArray, earlier: pa.ListArray
) -> list:
    """Combine each URL's ``earlier`` matches with those of its ``keys`` found in the cascade."""
    (keys, counts), (earlier, earlier_counts) = from_lists(keys), from_lists(earlier)
    is_match = cascade.contains(keys)
    counts = group_sums(is_match, lengths_to_offsets(counts))
    url_indices = np.repeat(
        np.tile(np.arange(len(counts)), 2), np.append(earlier_counts, counts)
    )
    matches = pa.concat_arrays([earlier, keys.filter(is_match)])
    return [to_lists(matches.take(np.argsort(url_indices)), earlier_counts + counts)]
