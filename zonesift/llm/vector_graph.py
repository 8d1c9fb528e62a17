"""Proximity graph over one shard of unit vectors, with robust pruning and search (Subramanya et al., 2019)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_NEAREST_CANDIDATES, _FARTHER_CANDIDATES = 8, 24
_ALPHA = 1.2
_BEAM_WIDTH = 8
_MAX_BATCH_ELEMENTS = 1 << 20
# Approximate cost of one cosine similarity between gathered vectors, relative to one within a matrix multiplication.
_GATHER_COST = 16


def normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with L2-normalized rows."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def search_margin(threshold: float) -> float:
    """Return the minimum cosine similarity at which a search keeps expanding, equivalent to 1.5 times the radius."""
    return 1 - 1.5**2 * (1 - threshold) - 1e-6


def iter_row_slices(num_rows: int, elements_per_row: int) -> Iterator[slice]:
    """Yield row slices small enough to bound memory usage per batch."""
    batch_size = max(_MAX_BATCH_ELEMENTS // max(elements_per_row, 1), 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def build_pruned_edges(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's candidate neighbours by distance, a keep mask, and its nearest-neighbour cosine similarity.

    Candidates are the nearest neighbours plus farther ones at geometrically spaced ranks, so that some edges lead out
    of dense clusters. A candidate is pruned if it is much closer to a retained neighbour than to the vector itself.
    """
    num_vectors = len(vectors)
    vectors_f32 = vectors.astype(np.float32)
    far_ranks = np.geomspace(
        _NEAREST_CANDIDATES, max(num_vectors - 1, 1), _FARTHER_CANDIDATES
    ).astype(int)
    ranks = np.intersect1d(
        [*range(_NEAREST_CANDIDATES), *far_ranks], np.arange(num_vectors - 1)
    )
    candidates = np.empty((num_vectors, len(ranks)), int)
    keep_mask = np.ones((num_vectors, len(ranks)), bool)
    nearest_cosines = np.empty(num_vectors)
    for block in iter_row_slices(
        num_vectors, num_vectors + len(ranks) * vectors.shape[1]
    ):
        distances = 1 - vectors_f32[block] @ vectors_f32.T
        np.fill_diagonal(distances[:, block], np.inf)
        candidates[block], nearest_cosines[block] = distances.argsort(axis=1)[
            :, ranks
        ], 1 - distances.min(axis=1)
        candidate_distances = np.take_along_axis(distances, candidates[block], 1)
        candidate_vectors = vectors_f32[candidates[block]]
        dominates = (
            _ALPHA**2 * (1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1))
            <= candidate_distances[:, None, :]
        )
        for i in range(len(ranks)):
            keep_mask[block, i + 1 :] &= ~(
                keep_mask[block, i, None] & dominates[:, i, i + 1 :]
            )
    return candidates, keep_mask, nearest_cosines


class ShardGraph:
    """A graph of unit vectors with edges from ``sources`` to ``targets``. ``sources`` must be sorted ascending."""

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self.vectors = vectors
        self.single = vectors.astype(np.float32)
        self.medoid = (vectors @ vectors.sum(axis=0)).argmax()
        edge_slots = np.arange(len(sources)) - sources.searchsorted(sources)
        self.onward = np.full(
            (len(vectors), edge_slots.max(initial=0) + 1), self.medoid
        )
        self.onward[sources, edge_slots] = targets
        self.adjacent = np.zeros((len(vectors), len(vectors)), bool)
        self.adjacent[sources, targets] = self.adjacent[targets, sources] = True

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Run a greedy beam search from the medoid and return the indices of the closest vectors found per query."""
        beam = np.full((len(queries), _BEAM_WIDTH), self.medoid)
        cosines = np.full((len(queries), _BEAM_WIDTH), -np.inf)
        pending = np.zeros(beam.shape, bool)
        visited = np.zeros((len(queries), len(self.vectors)), bool)
        cosines[:, 0], pending[:, 0], visited[:, self.medoid] = (
            queries @ self.single[self.medoid],
            True,
            True,
        )
        while len(active := np.flatnonzero(pending.any(axis=1))):
            best = pending[active].argmax(axis=1)
            pending[active, best] = False
            neighbours = self.onward[beam[active, best]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            scores = np.where(
                unvisited,
                (self.single[neighbours] @ queries[active, :, None])[..., 0],
                -np.inf,
            )
            order = np.argsort(-np.hstack([cosines[active], scores]), axis=1)[
                :, :_BEAM_WIDTH
            ]
            for current, new in (
                (beam, neighbours),
                (cosines, scores),
                (pending, unvisited),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), order, 1
                )
        return beam

    def _cosines(self, queries: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query-vector pair in ``mask``, and ``-inf`` for all other pairs."""
        if np.count_nonzero(mask) * _GATHER_COST > mask.size:
            return np.where(mask, queries @ self.vectors.T, -np.inf)
        cosines = np.full(mask.shape, -np.inf)
        pairs = np.argwhere(mask)
        for block in iter_row_slices(len(pairs), queries.shape[1]):
            query_indices, vector_indices = pairs[block].T
            cosines[query_indices, vector_indices] = np.einsum(
                "ij,ij->i", queries[query_indices], self.vectors[vector_indices]
            )
        return cosines

    def _expand(
        self, queries: np.ndarray, seeds: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Search breadth-first from the seeds over undirected edges, expanding only vectors within the search margin."""
        candidates, visited, matches = np.zeros(
            (3, len(queries), len(self.vectors)), bool
        )
        np.put_along_axis(candidates, seeds, True, 1)
        while candidates.any():
            visited |= candidates
            cosines = self._cosines(queries, candidates)
            matches |= cosines >= threshold
            frontier = cosines >= search_margin(threshold)
            in_frontier = frontier.any(axis=0)
            candidates = (
                frontier[:, in_frontier].astype(np.float32)
                @ self.adjacent[in_frontier].astype(np.float32)
                > 0
            ) & ~visited
        return matches

    def in_range(
        self, queries: np.ndarray, entry_points: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a per-query mask of the vectors found with a float64 cosine similarity of at least ``threshold``.

        Each query's entry point is a vector already known to be close to it.
        """
        matches = np.empty((len(queries), len(self.vectors)), bool)
        for block in iter_row_slices(
            len(queries), len(self.vectors) + self.onward.shape[1] * queries.shape[1]
        ):
            seeds = np.column_stack(
                [self._descend(queries[block].astype(np.float32)), entry_points[block]]
            )
            matches[block] = self._expand(queries[block], seeds, threshold)
        return matches
