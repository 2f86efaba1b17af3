"""Inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with a separate codebook. Two codebooks of k centroids
define a grid of k * k cells, so a vector's distance to every cell can be derived from only 2 * k
centroid distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.support.arrays import lengths_to_offsets
from tallyhouse.llm.support.batches import from_lists

KMEANS_ITERATIONS = 12
KMEANS_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            *(_kmeans(half, min(n_centroids, len(sample)), rng) for half in halves)
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells in order, by multi-sequence traversal.

        Both codebooks are sorted by distance. The frontier holds the nearest unvisited cell in each
        row of the sorted grid, and each step selects the closest of them. Steps are vectorised
        across all input vectors.
        """
        n_centroids = len(self.second)
        n_probes, depth = min(n_probes, n_centroids * n_centroids), min(
            n_probes, n_centroids
        )
        row_dists, col_dists = self._distances(vectors)
        rows, columns = (
            np.argsort(d, axis=1, kind="stable")[:, :depth]
            for d in (row_dists, col_dists)
        )
        row_dists, col_dists = np.take_along_axis(
            row_dists, rows, 1
        ), np.take_along_axis(col_dists, columns, 1)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        vec_idx = np.arange(len(vectors))
        frontier = row_dists + col_dists[:, :1]
        cursors = np.zeros(row_dists.shape, np.int64)
        cells = np.empty((len(vectors), n_probes), np.int64)
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            cells[:, step] = (
                rows[vec_idx, row] * n_centroids
                + columns[vec_idx, cursors[vec_idx, row]]
            )
            cursors[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + col_dists[vec_idx, cursors[vec_idx, row]]
            )
        return cells

    def steps_to_reach(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the probes needed to reach each of ``cells`` from ``vector``."""
        row_dists, col_dists = (
            distances[0] for distances in self._distances(vector[None])
        )
        row, column = np.divmod(cells, len(col_dists))
        max_col_dists = (row_dists[row] + col_dists[column] + 1e-12)[
            :, None
        ] - row_dists
        return np.searchsorted(np.sort(col_dists), max_col_dists, "right").sum(axis=1)

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _distances(first_half, self.first), _distances(second_half, self.second)


def to_unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return the L2-normalised vectors as a float64 matrix with ``dimensions`` columns."""
    values, lengths = from_lists(vectors)
    values = values.to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    return values.reshape(len(vectors), dimensions)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    chunks = np.split(points, range(KMEANS_CHUNK_ROWS, len(points), KMEANS_CHUNK_ROWS))
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=n_centroids)
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
