"""Cluster near-duplicate documents with b-bit MinHash, verifying matches on full shingle sets.

1. Documents with identical shingle sets are linked to the one with the minimum id, which represents
   them in later stages.
2. Documents that share an LSH band form a bucket. Each is first compared with its bucket's *pivot*,
   the minimum id. This resolves a group of near-exact duplicates of any size in linear time.
3. If a bucket still contains several clusters, their members are compared in bounded tiles. Bucket
   size is not capped, and members of the largest cluster are not compared with each other again.

Pairs are first filtered by the similarity estimated from their packed signatures. Texts are fetched
only for the remaining pairs, and each is shuffled once per candidate block instead of once per pair.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.minhash import SKETCH_SCHEMA, MinHash
from tallyhouse.llm.support.arrays import (
    differs_from_previous,
    label_components,
    owners,
)
from tallyhouse.llm.support.batches import add_columns, lists_to_matrix, to_lists
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.frames import Steps, deduplicate_by_id
from tallyhouse.llm.support.tiles import deal_into_tiles, map_tiles, find_matching_pairs
from tallyhouse.operators.joins import lookup_join, assign_shard, shard_count

BLOCK_ROWS = 1024
# When sizing text blocks, this many shingles count as one extra row.
SHINGLES_PER_ROW = 512
MATRIX_CELLS = 2**22

UNSETTLED, IN_LARGEST_CLASS = range(2)
MEETINGS = [(UNSETTLED, UNSETTLED), (UNSETTLED, IN_LARGEST_CLASS)]


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Texts
    that are null or have no words never match. Rows that share an id are treated as one document,
    which can match on any of its texts. Rows with a null id are kept and have no component.
    """
    with Steps(docs.sparkSession, "near-duplicates") as checkpoints:
        return checkpoints.result(
            cluster_with_checkpoints(docs, checkpoints, minhash, block_rows)
        )


def cluster_with_checkpoints(
    docs: DataFrame,
    checkpoints: Steps,
    minhash: MinHash = MinHash(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents as in :func:`cluster_near_duplicates`, using the given checkpoint store.

    The result is only readable until ``checkpoints`` is cleaned up.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    with_sketches = add_columns(texts, minhash.sketch, ["text"], SKETCH_SCHEMA)
    sketches = checkpoints.keep(with_sketches.drop("text"))
    edges = checkpoints.keep(_links(texts, sketches, minhash, block_rows, checkpoints))
    components = connected_components(edges, checkpoints).withColumnRenamed(
        "node", "doc_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, plus all rows with a null id."""
    duplicate_ids = (
        cluster_near_duplicates(docs, minhash).filter(~col("kept")).select("doc_id")
    )
    deduplicated = deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "left_anti")
    return docs.filter(isnull("doc_id")).unionByName(deduplicated)


def _links(
    texts: DataFrame,
    sketches: DataFrame,
    minhash: MinHash,
    block_rows: int,
    checkpoints: Steps,
) -> DataFrame:
    """Return enough edges (``doc_id``, ``other``) to connect the members of each cluster."""
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    )
    unique_sketches = checkpoints.keep(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )
    exact_edges = (
        valid_sketches.join(
            unique_sketches.select("digest", col("doc_id").alias("other")), "digest"
        )
        .filter(col("doc_id") != col("other"))
        .select("doc_id", "other")
    )

    members = checkpoints.keep(_get_bucket_members(unique_sketches))
    candidates = checkpoints.keep(
        _get_candidates(members, unique_sketches, texts, block_rows)
    )
    probes = _get_pivot_probes(members, candidates, minhash)
    pivot_edges = checkpoints.keep(_verify_candidates(probes, candidates, minhash))
    probes = _get_remaining_probes(
        members, candidates, pivot_edges, minhash, block_rows, checkpoints
    )
    return exact_edges.union(pivot_edges).union(
        _verify_candidates(probes, candidates, minhash)
    )


def _get_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``pivot`` and ``size`` for buckets with multiple documents."""
    entries = unique_sketches.select("doc_id", explode("bands").alias("bucket"))
    pivot = F.min("doc_id").alias("pivot")
    buckets = entries.groupBy("bucket").agg(pivot, count("*").alias("size"))
    return lookup_join(entries, buckets.filter(col("size") > 1), ["bucket"])


def _get_candidates(
    members: DataFrame, unique_sketches: DataFrame, texts: DataFrame, block_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``signature``, ``block`` and ``text`` for documents that share a bucket.

    Documents are grouped by their minimum pivot and sharded into blocks, so each document's
    candidate matches span few blocks. A small group of duplicates fits in one block.
    """
    min_pivots = members.groupBy("doc_id").agg(F.min("pivot").alias("home"))
    with_pivots = unique_sketches.select("doc_id", "signature", "n_shingles").join(
        min_pivots, "doc_id"
    )
    weighted_rows = count("*") + F.sum("n_shingles") / SHINGLES_PER_ROW
    block_counts = with_pivots.groupBy("home").agg(
        shard_count(weighted_rows, block_rows).alias("blocks")
    )
    block_id = xxhash64("home", assign_shard("doc_id", "blocks")).alias("block")
    with_blocks = lookup_join(with_pivots, block_counts, ["home"]).select(
        "doc_id", "signature", block_id
    )
    return with_blocks.join(texts, "doc_id").distinct()


def _get_pivot_probes(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return probes for the document-pivot pairs that pass the signature filter.

    A *probe* is a ``doc_id`` and the ``blocks`` that contain its candidate matches.
    """
    pairs = (
        members.filter(col("doc_id") != col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    signatures = candidates.select("doc_id", "signature", "block")
    candidate_pairs = (
        pairs.join(signatures, "doc_id")
        .join(signatures.toDF("pivot", "pivot_signature", "pivot_block"), "pivot")
        .filter(
            minhash.estimate("signature", "pivot_signature")
            >= minhash.lowest_estimate()
        )
    )
    symmetric_probes = (
        struct(col(id_col).alias("doc_id"), array(block_col).alias("blocks"))
        for id_col, block_col in (("doc_id", "pivot_block"), ("pivot", "block"))
    )
    return candidate_pairs.select(inline(array(*symmetric_probes)))


def _get_remaining_probes(
    members: DataFrame,
    candidates: DataFrame,
    edges: DataFrame,
    minhash: MinHash,
    block_rows: int,
    checkpoints: Steps,
) -> DataFrame:
    """Return probes for candidate pairs in a bucket that ``edges`` have not yet clustered together."""
    clusters = edges.groupBy("doc_id").agg(F.min("other").alias("class"))
    clustered_members = checkpoints.keep(
        members.filter(col("doc_id") != col("pivot"))
        .filter(col("size") > 2)
        .join(clusters, "doc_id", "left")
        .select("bucket", "doc_id", coalesce("class", "doc_id").alias("class"))
    )
    unresolved_buckets = (
        clustered_members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "class"))["class"].alias("largest"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    kind = when(col("class") == col("largest"), IN_LARGEST_CLASS).otherwise(UNSETTLED)
    members_to_compare = checkpoints.keep(
        lookup_join(clustered_members, unresolved_buckets, ["bucket"])
        .join(candidates.drop("text"), "doc_id")
        .select("bucket", "doc_id", "class", "block", "signature", kind.alias("kind"))
    )
    return map_tiles(
        deal_into_tiles(
            members_to_compare, ["bucket"], "doc_id", MEETINGS, block_rows, checkpoints
        ),
        ["bucket", "tile"],
        ["role", "doc_id", "class", "block", "signature"],
        partial(_screen_tile, minhash, minhash.lowest_estimate()),
        "doc_id long, blocks array<long>",
    )


def _screen_tile(
    minhash: MinHash, lowest: float, roles, ids, classes, blocks, signatures
):
    classes, signatures = classes.to_numpy(), lists_to_matrix(signatures)

    def is_candidate_pair(left: slice, right: slice) -> np.ndarray:
        is_cross_cluster = classes[left, None] != classes[right]
        return is_cross_cluster & (
            minhash.estimate_all(signatures[left], signatures[right]) >= lowest
        )

    left_idx, right_idx = find_matching_pairs(roles, is_candidate_pair)
    if not len(left_idx):
        return None
    block_ids, block_idx = np.unique(blocks.to_numpy(), return_inverse=True)
    probe_mask = np.zeros((len(ids), len(block_ids)), bool)
    probe_mask[left_idx, block_idx[right_idx]] = probe_mask[
        right_idx, block_idx[left_idx]
    ] = True
    counts = probe_mask.sum(axis=1)
    return ids.to_numpy()[counts > 0], to_lists(
        block_ids[np.nonzero(probe_mask)[1]], counts[counts > 0]
    )


def _verify_candidates(
    probes: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Co-locate texts that probe each other's blocks and return edges for verified matches."""
    # A pivot may probe every block of a large group, so salt its aggregation to limit skew.
    salt = when(size("blocks") == 1, col("blocks")[0])
    probed_blocks = (
        probes.groupBy("doc_id", salt)
        .agg(array_distinct(flatten(collect_set("blocks"))).alias("blocks"))
        .select("doc_id", explode("blocks").alias("visited"))
    )
    tiles = probed_blocks.join(candidates, "doc_id").withColumns(
        {"low": least("block", "visited"), "high": greatest("block", "visited")}
    )
    kernel = partial(_link_tile, minhash)
    return map_tiles(
        tiles, ["low", "high"], ["doc_id", "text"], kernel, "doc_id long, other long"
    )


def _link_tile(minhash: MinHash, ids: pa.Array, texts: pa.Array) -> tuple:
    """Cluster a tile by exact Jaccard similarity and link each text to the first in its cluster."""
    sets = minhash.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in sets])
    intersection = _intersection_sizes(np.concatenate(sets), sizes)
    union = sizes[:, None] + sizes - intersection
    threshold = Fraction(minhash.threshold).limit_denominator(10**6)
    is_match = (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    ids = ids.to_numpy()
    component_ids = ids[label_components(len(ids), *np.nonzero(np.triu(is_match, 1)))]
    return ids[ids != component_ids], component_ids[ids != component_ids]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, using incidence matrix products."""
    order = np.argsort(shingles)
    is_first = differs_from_previous(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True)[: len(is_first)])
    row = owners(sizes)[order][is_shared]
    column = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = column.max(initial=-1) + 1
    chunk_width = max(MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(column, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[row[chunk], column[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
