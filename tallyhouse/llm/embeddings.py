"""Cluster near-duplicate embeddings using an inverted multi-index.

Each vector is a *resident* of its nearest (primary) cell and probes as many next-nearest cells as
the target recall requires, joining them as a *guest*. It only probes cells with a higher id than
its primary cell, so each pair is compared at most once and matches can be counted without
materialising the pairs. All matches are verified in double precision.

In a dense cell, the vectors within half the threshold angle of a chosen resident form its *core*.
Any two of them match by the triangle inequality, so a large group of duplicates is counted without
pairwise comparisons.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    min_by,
    nullif,
    pmod,
    reduce,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.multi_index import MultiIndex, to_unit_vectors
from tallyhouse.llm.support.arrays import label_components
from tallyhouse.llm.support.batches import add_columns, map_slices, matrix_to_lists
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.frames import Steps, deduplicate_by_id, sample_by_hash
from tallyhouse.llm.support.tiles import deal_into_tiles, map_tiles, find_matching_pairs
from tallyhouse.operators.joins import broadcast_if_small, lookup_join

log = logging.getLogger(__name__)

RESIDENT, CORE_RESIDENT, GUEST, CORE_GUEST = range(4)
ROLE_PAIRS = [*((RESIDENT, kind) for kind in range(4)), (CORE_RESIDENT, GUEST)]
CELL_KEY = ["label", "dimensions", "cell"]

CENTROIDS_RANGE = (4, 4096)
# Verify cells in sequential waves to limit disk usage to about two copies of each vector.
PROBES_PER_WAVE = 4
# Maximum number of vector components to collect as a sample or broadcast as core centres.
MAX_VALUES = 8_000_000
# Keep slices small: each vector in a slice needs a distance to every centroid or query.
VECTOR_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the approximate neighbour search.

    Codebooks are fitted on at most ``sample_rows`` vectors and sized so that a cell holds about
    ``cell_rows`` vectors per label. Recall is measured by comparing ``recall_queries`` sampled
    vectors against all rows. Both steps run separately for each embedding dimension. A task
    compares two blocks of about ``block_rows`` rows at a time.
    """

    threshold: float = 0.93
    target_recall: float = 0.99
    sample_rows: int = 32_768
    recall_queries: int = 512
    cell_rows: int = 256
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError("the threshold and the target recall must lie in (0, 1]")


def cluster_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two ``embedding`` vectors match if they have the same ``label`` and dimension and the search
    finds them with a cosine similarity at or above the threshold. ``component_id`` is the minimum
    id in the connected component, and that vector is kept. A vector never matches if it or its
    label is null, it is empty or zero, or it contains a null or non-finite value. Rows are
    deduplicated by id for matching, using the greatest valid vector. Rows with a null id are kept
    and have no component.
    """
    ids = embeddings.select(col("vec_id").cast("long"))
    with Steps(embeddings.sparkSession, "embeddings") as checkpoints:
        matches = _find_matches(
            checkpoints.keep(_filter_valid_embeddings(embeddings)), config, checkpoints
        )
        edges = matches.filter(col("vec_id") != col("other")).select("vec_id", "other")
        components = connected_components(edges, checkpoints).withColumnRenamed(
            "node", "vec_id"
        )
        link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        component_id = coalesce("component_id", "vec_id")
        return checkpoints.result(
            ids.join(link_counts, "vec_id", "left")
            .join(components, "vec_id", "left")
            .select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_embeddings = embeddings.filter(
        isnotnull("label") & is_finite & is_nonzero
    ).select(
        col("vec_id").cast("long"),
        "embedding",
        "label",
        size("embedding").alias("dimensions"),
    )
    return deduplicate_by_id(valid_embeddings, "vec_id", "embedding")


def _find_matches(
    vectors: DataFrame, config: SearchConfig, checkpoints: Steps
) -> DataFrame:
    """Return ``vec_id``, a partial ``n_links`` count and an ``other`` id in the same component."""
    schema = "vec_id long, n_links long, other long"
    if not (indexed_dims := _get_indexed_dimensions(vectors, config)):
        return vectors.sparkSession.createDataFrame([], schema)
    fitted = {
        dimensions: _fit_index(vectors, n_rows, dimensions, config)
        for n_rows, dimensions in indexed_dims
    }
    n_probes = max(n_probes for _, n_probes in fitted.values())

    probe_cells = partial(_probe_cells, fitted)
    indexed = add_columns(
        vectors, probe_cells, ["embedding"], "cells array<int>", VECTOR_SLICE_BYTES
    )
    indexed = checkpoints.keep(indexed)
    cores = checkpoints.keep(_find_dense_cores(indexed, config, checkpoints))
    members = _assign_cell_members(indexed, cores, checkpoints)
    tiles = deal_into_tiles(
        members, CELL_KEY, "vec_id", ROLE_PAIRS, config.block_rows, checkpoints
    )

    tile_keys = [*CELL_KEY, "tile"]
    input_cols = ["role", "vec_id", "embedding"]
    verify = partial(_verify_tile, config.threshold)
    n_waves = math.ceil(n_probes / PROBES_PER_WAVE)
    matches = checkpoints.keep(_get_core_matches(cores))
    for wave in range(n_waves):
        wave_tiles = tiles.filter(pmod(xxhash64(*CELL_KEY), lit(n_waves)) == wave)
        matches = matches.union(
            checkpoints.keep(
                map_tiles(wave_tiles, tile_keys, input_cols, verify, schema)
            )
        )
    return matches


def _get_indexed_dimensions(
    vectors: DataFrame, config: SearchConfig
) -> list[tuple[int, int]]:
    """Return (largest label's row count, dimension) for each embedding dimension to index.

    The dimension with the largest label is always indexed. Others are skipped if each of their
    labels fits in one cell, since brute-force comparison is then cheaper.
    """
    label_counts = vectors.groupBy("label", "dimensions").count()
    max_counts = label_counts.groupBy("dimensions").agg(F.max("count").alias("rows"))
    dim_stats = sorted(max_counts.select("rows", "dimensions").collect(), reverse=True)
    return dim_stats[:1] + [
        stats for stats in dim_stats[1:] if stats.rows > config.cell_rows
    ]


def _probe_cells(
    fitted: dict[int, tuple[MultiIndex, int]], lists: pa.ListArray
) -> list:
    """Return each vector's nearest cells in its dimension's index, or cell 0 if there is none."""
    lengths = lists.value_lengths().to_numpy()
    row_indices = []
    cells = []
    for dimensions in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dimensions)
        nearest = np.zeros((len(rows), 1), np.int64)
        if dimensions in fitted:
            index, n_probes = fitted[dimensions]
            nearest = index.nearest_cells(
                to_unit_vectors(lists.take(rows), dimensions), n_probes
            )
        row_indices.append(rows)
        cells.append(matrix_to_lists(nearest))
    return [pa.concat_arrays(cells).take(np.argsort(np.concatenate(row_indices)))]


def _fit_index(
    vectors: DataFrame, n_rows: int, dimensions: int, config: SearchConfig
) -> tuple[MultiIndex, int]:
    """Fit an index for labels of up to ``n_rows`` vectors and return it with its probe count.

    The probe count must meet the target recall both for the sampled queries' true neighbours and
    for synthetic neighbours at exactly the threshold, since near-exact duplicates can dominate the
    true neighbours.
    """
    vectors = vectors.filter(col("dimensions") == dimensions).drop("dimensions")
    sample_size = min(config.sample_rows, math.ceil(MAX_VALUES / dimensions))
    sample = sample_by_hash(vectors, _sample_hash(config), sample_size).toArrow()
    points = to_unit_vectors(sample["embedding"].combine_chunks(), dimensions)
    rng = np.random.default_rng(config.seed)
    n_centroids = int(np.clip(math.sqrt(n_rows / config.cell_rows), *CENTROIDS_RANGE))
    training_points = _deduplicate_points(points, rng)
    index = MultiIndex.fit(training_points, n_centroids, rng)

    queries = sample[: config.recall_queries]
    true_histogram = _count_neighbours_by_probe(
        vectors, queries, index, config.threshold
    )
    anchors = training_points[
        rng.integers(len(training_points), size=4 * config.recall_queries)
    ]
    primary_cells = index.nearest_cells(
        _random_vectors_at_cosine(anchors, config.threshold, rng), 1
    )
    synthetic_histogram = np.bincount(
        np.concatenate(list(map(index.steps_to_reach, anchors, primary_cells)))
    )

    n_probes = 1
    for histogram in (true_histogram, synthetic_histogram):
        required_pairs = config.target_recall * histogram.sum()
        n_probes = max(
            n_probes, int(np.searchsorted(np.cumsum(histogram), required_pairs))
        )
    recalled_pairs = true_histogram[: n_probes + 1].sum()
    log.info(
        "%d cells reach %d of %d brute-force neighbours",
        n_probes,
        recalled_pairs,
        true_histogram.sum(),
    )
    return index, n_probes


def _sample_hash(config: SearchConfig) -> Column:
    return xxhash64(lit(config.seed), "vec_id")


def _deduplicate_points(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Keep one point per LSH bucket, using 24 random hyperplanes.

    Duplicates would otherwise attract several centroids and be split across cells.
    """
    hash_bits = (points - points.mean(axis=0)) @ rng.normal(
        size=(points.shape[1], 24)
    ) > 0
    return points[np.unique(hash_bits @ 2 ** np.arange(24), return_index=True)[1]]


def _random_vectors_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def _count_neighbours_by_probe(
    vectors: DataFrame, queries: pa.Table, index: MultiIndex, threshold: float
) -> np.ndarray:
    """Count the queries' brute-force neighbours by the number of probes needed to find them."""
    query_vectors = to_unit_vectors(
        queries["embedding"].combine_chunks(), index.dimensions
    )
    query_ids = queries["vec_id"].to_numpy()
    query_labels = queries["label"].to_numpy()

    def count_neighbours(
        ids: pa.Array, labels: pa.Array, lists: pa.ListArray
    ) -> np.ndarray:
        batch_vectors = to_unit_vectors(lists, index.dimensions)
        is_neighbour = (query_vectors @ batch_vectors.T >= threshold) & (
            query_ids[:, None] != ids.to_numpy()
        )
        is_neighbour &= query_labels[:, None] == labels.to_numpy(zero_copy_only=False)
        primary_cells = index.nearest_cells(batch_vectors, 1)[:, 0]
        results = [np.empty((2, 0), np.int64)]
        for query_idx in np.flatnonzero(is_neighbour.any(axis=1)):
            cells, pair_counts = np.unique(
                primary_cells[is_neighbour[query_idx]], return_counts=True
            )
            results.append(
                [index.steps_to_reach(query_vectors[query_idx], cells), pair_counts]
            )
        return np.hstack(results)

    inputs = vectors.select("vec_id", "label", "embedding")
    partial_counts = map_slices(
        inputs, count_neighbours, "steps long, pairs long", VECTOR_SLICE_BYTES
    )
    probe_ranks, pair_counts = (
        partial_counts.groupBy("steps").sum("pairs").toArrow().columns
    )
    return np.bincount(probe_ranks.to_numpy(), pair_counts.to_numpy())


def _explode_probes(indexed: DataFrame) -> DataFrame:
    """Return one row per vector and probed ``cell``; ``is_resident`` flags the primary cell."""
    primary_cell = col("cells")[0]
    probes = indexed.withColumn("cell", explode("cells")).filter(
        col("cell") >= primary_cell
    )
    return probes.withColumn("is_resident", col("cell") == primary_cell)


def _find_dense_cores(
    indexed: DataFrame, config: SearchConfig, checkpoints: Steps
) -> DataFrame:
    """Return the probes that fall in the core of a dense cell, with the core's ``centre_id``."""
    candidate_centre = struct(
        col("vec_id").alias("centre_id"), col("embedding").alias("centre")
    )
    centres = checkpoints.keep(
        indexed.withColumn("cell", col("cells")[0])
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("n"),
            min_by(candidate_centre, _sample_hash(config)).alias("drawn"),
        )
        .filter(col("n") > config.block_rows)
        .select(*CELL_KEY, "drawn.*")
    )
    max_dimensions = centres.agg(F.max("dimensions")).first()[0] or 1
    # The margin prevents rounding errors from adding a vector to the core.
    core_cosine = math.cos(math.acos(config.threshold) / 2) + 1e-9
    return (
        _explode_probes(indexed)
        .join(broadcast_if_small(centres, MAX_VALUES // max_dimensions), CELL_KEY)
        .filter(_cosine("embedding", "centre").between(core_cosine, 1 + 1e-9))
        .select(*CELL_KEY, "vec_id", "is_resident", "centre_id")
    )


def _assign_cell_members(
    indexed: DataFrame, cores: DataFrame, checkpoints: Steps
) -> DataFrame:
    """Tag each probe with its ``kind``: resident or guest, inside or outside the core."""
    core_cells = checkpoints.keep(
        cores.groupBy("vec_id").agg(collect_list("cell").alias("core_cells"))
    )
    in_core = array_contains("core_cells", col("cell"))
    kind = when(col("is_resident"), when(in_core, CORE_RESIDENT).otherwise(RESIDENT))
    kind = kind.otherwise(when(in_core, CORE_GUEST).otherwise(GUEST))
    with_core_cells = indexed.join(broadcast_if_small(core_cells), "vec_id", "left")
    return _explode_probes(with_core_cells).select(
        *CELL_KEY, "vec_id", "embedding", kind.alias("kind")
    )


def _cosine(left_col: str, right_col: str) -> Column:
    """Return the cosine similarity, or null for vectors so small that squaring loses precision."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return reduce(products, lit(0.0), lambda acc, product: acc + product)

    def norm(vector: str) -> Column:
        return nullif(greatest(sqrt(dot(vector, vector)), lit(1e-100)), lit(1e-100))

    return dot(left_col, right_col) / (norm(left_col) * norm(right_col))


def _get_core_matches(cores: DataFrame) -> DataFrame:
    """Count matches within each core: residents match all other members, guests only residents."""
    resident_count = count_if("is_resident").alias("residents")
    core_sizes = cores.groupBy(*CELL_KEY).agg(count("*").alias("all"), resident_count)
    n_links = when(col("is_resident"), col("all") - 1).otherwise(col("residents"))
    with_sizes = lookup_join(cores, core_sizes, CELL_KEY)
    return with_sizes.select(
        "vec_id", n_links.alias("n_links"), col("centre_id").alias("other")
    )


def _verify_tile(threshold: float, roles: pa.Array, ids: pa.Array, lists: pa.ListArray):
    vectors = to_unit_vectors(lists, len(lists[0]))
    left_idx, right_idx = find_matching_pairs(
        roles, lambda a, b: vectors[a] @ vectors[b].T >= threshold
    )
    if not len(left_idx):
        return None
    n_links = np.bincount(np.append(left_idx, right_idx), minlength=len(ids))
    matched = np.flatnonzero(n_links)
    ids = ids.to_numpy()
    return (
        ids[matched],
        n_links[matched],
        ids[label_components(len(ids), left_idx, right_idx)[matched]],
    )
