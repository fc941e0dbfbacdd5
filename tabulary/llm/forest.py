"""A forest of random projection trees with overlapping splits (spill trees).

Each node splits on a random hyperplane through the centroid of its points. Vectors near the
hyperplane spill into both children, so near neighbours are rarely separated, and using multiple
trees compensates for those that are. Projection directions are drawn from a shared pool by node
hash, and only the upper levels store centroids, so the forest stays small at any depth.
"""

import math
import warnings
from dataclasses import dataclass

import numpy as np

from tabulary.llm import arrays
from tabulary.llm.arrays import Ragged

_POOL_DIRECTIONS = 2_048
_FITTED_LEVELS = 7
_NODE_BITS = 40
_TRIALS = 2_000
# Pseudo-count of points at the origin; shrinks the centroids of small nodes towards zero.
_CENTROID_PRIOR = 8
_MIN_CLUSTER_SAMPLES = 8


@dataclass(frozen=True)
class ForestSettings:
    """Similarity threshold and search settings for near-duplicate vectors.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be near duplicates.
        recall: Target recall. Trees are added until this fraction of trial pairs at exactly the
            threshold share a leaf. Recall is higher for more similar pairs.
        leaf_size: Target number of vectors per leaf.
        spill: Margin around a hyperplane within which a vector is routed to both children, as a
            multiple of the distance at the threshold.
        max_trees: Maximum number of trees. A warning is issued if `recall` requires more.
        sample_rows: Maximum number of vectors sampled to fit hyperplanes and build trial pairs.
        seed: Random seed for the projection directions.
    """

    threshold: float = 0.9
    recall: float = 0.99
    leaf_size: int = 512
    spill: float = 0.25
    max_trees: int = 128
    sample_rows: int = 4_096
    seed: int = 0


class Forest:
    """Spill trees sized for `population` vectors and fitted to an L2-normalized sample of them."""

    def __init__(self, sample: np.ndarray, population: int, settings: ForestSettings):
        rng = np.random.default_rng(settings.seed)
        self._threshold = settings.threshold
        self._margin = settings.spill * math.sqrt(2 - 2 * settings.threshold)
        self._directions = rng.standard_normal(
            (_POOL_DIRECTIONS, sample.shape[1]), np.float32
        )

        # Hyperplanes can't split a cluster of near duplicates, so treat each cluster as one point.
        batches = np.array_split(sample, -(-len(sample) // 512))
        cluster_ids = np.concatenate(
            [(batch @ sample.T >= self._threshold).argmax(axis=1) for batch in batches]
        )
        representatives, cluster_sizes = np.unique(cluster_ids, return_counts=True)
        scale = population / len(sample)
        large_clusters = representatives[
            (cluster_sizes >= _MIN_CLUSTER_SAMPLES)
            & (cluster_sizes * scale > settings.leaf_size)
        ]
        centroids = np.array(
            [
                sample[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in large_clusters
            ]
        )
        self._clumps = l2_normalize(centroids.reshape(-1, sample.shape[1]))

        reduction_per_level = 2 / (1 + math.erf(self._margin / math.sqrt(2)))
        num_levels = math.log(
            len(representatives) * scale / settings.leaf_size, reduction_per_level
        )
        self.depth = max(math.ceil(num_levels), 1)
        self._centres: list[np.ndarray] = []
        self._grow(sample[representatives].astype(np.float32), settings, rng)

    @property
    def trees(self) -> int:
        """The number of trees."""
        return len(self._centres)

    def leaves(self, vectors: np.ndarray) -> Ragged:
        """Return the leaf IDs for each unit vector. IDs are unique across the forest."""
        vectors = vectors.astype(np.float32)
        assignments = [
            self._descend(vectors, tree_id, self.depth) for tree_id in range(self.trees)
        ]
        rows, leaf_ids = map(np.concatenate, zip(*assignments))
        bounds = arrays.offsets(np.bincount(rows, minlength=len(vectors)))
        return Ragged(leaf_ids[np.argsort(rows, kind="stable")], bounds)

    def cliques(self, vectors: np.ndarray) -> np.ndarray:
        """Return the first large cluster within half the threshold angle of each unit vector, or -1.

        By the triangle inequality, all vectors assigned to a cluster are pairwise near duplicates.
        """
        is_close = (
            vectors @ self._clumps.T >= math.sqrt((1 + self._threshold) / 2) + 1e-9
        )
        return np.column_stack([~is_close.any(axis=1), is_close]).argmax(axis=1) - 1

    def _grow(
        self, points: np.ndarray, settings: ForestSettings, rng: np.random.Generator
    ):
        anchors = points[rng.integers(len(points), size=_TRIALS)]
        noise = rng.standard_normal(anchors.shape, np.float32)
        orthogonal = l2_normalize(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = (
            self._threshold * anchors + math.sqrt(1 - self._threshold**2) * orthogonal
        )
        for tree_id in range(settings.max_trees):
            self._plant(points, tree_id)
            assignments = [
                np.column_stack(self._descend(v, tree_id, self.depth))
                for v in (anchors, neighbours)
            ]
            row_leaf_pairs, counts = np.unique(
                np.concatenate(assignments), axis=0, return_counts=True
            )
            anchors, neighbours = (
                np.delete(v, row_leaf_pairs[counts > 1, 0], axis=0)
                for v in (anchors, neighbours)
            )
            if len(anchors) <= (1 - settings.recall) * _TRIALS:
                return
        recall = 1 - len(anchors) / _TRIALS
        warnings.warn(f"Recall at the threshold is only {recall:.2f}", stacklevel=2)

    def _plant(self, points: np.ndarray, tree_id: int) -> None:
        """Add a tree and fit the centroids of its upper nodes level by level."""
        num_levels = min(self.depth, _FITTED_LEVELS)
        centroids = np.zeros((1 << num_levels, points.shape[1]), np.float32)
        self._centres.append(centroids)
        for level in range(num_levels):
            rows, nodes = self._descend(points, tree_id, level)
            for node in np.unique(nodes):
                node_points = points[rows[nodes == node]]
                centroids[node % len(centroids)] = node_points.sum(axis=0) / (
                    len(node_points) + _CENTROID_PRIOR
                )

    def _descend(self, vectors: np.ndarray, tree_id: int, depth: int):
        """Traverse a tree to `depth` and return the resulting (row, node) pairs.

        Node `n` has children `2n` and `2n + 1`. Spills per path are capped, which limits the number
        of leaves for a vector that lies near many hyperplanes.
        """
        rows = np.arange(len(vectors))
        nodes = np.ones_like(rows)
        spill_budget = np.full_like(rows, 2 + self.depth // 8)
        for level in range(depth):
            direction_ids = (
                arrays.mix64((tree_id << _NODE_BITS | nodes).view(np.uint64))
                % _POOL_DIRECTIONS
            )
            centroids = self._centres[tree_id][
                nodes >> max(level + 1 - _FITTED_LEVELS, 0)
            ]
            projections = np.einsum(
                "ij,ij->i", vectors[rows] - centroids, self._directions[direction_ids]
            )
            should_spill = (np.abs(projections) < self._margin) & (spill_budget > 0)
            nodes = 2 * nodes + (projections > 0)
            spill_budget = spill_budget - should_spill
            nodes = np.append(nodes, nodes[should_spill] ^ 1)
            rows = np.append(rows, rows[should_spill])
            spill_budget = np.append(spill_budget, spill_budget[should_spill])
        return rows, tree_id << _NODE_BITS | nodes


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring can't overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
