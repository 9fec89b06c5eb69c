"""Fit a vector router on a sample by partitioning its k-NN graph and training a classifier.

This follows Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

MAX_IMBALANCE = 0.1
REFINEMENT_STEPS = 30
TRAINING_STEPS = 300
TRAINING_BATCH_SIZE = 1024


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps a normalized vector to a partition."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, graph: np.ndarray, num_parts: int, seed: int
    ) -> "Router":
        """Train a router to predict the partitions of point i's neighbours, ``graph[i]``."""
        rng = np.random.default_rng(seed)
        labels = partition_graph(points, graph, num_parts, rng)
        center = points.mean(axis=0)
        scale = np.sqrt(points.var(axis=0).mean()) or 1.0
        inputs = np.column_stack([(points - center) / scale, np.ones(len(points))])
        # The reciprocal of the loss's maximum curvature is a safe learning rate for any data.
        learning_rate = 2 / np.linalg.eigvalsh(inputs.T @ inputs / len(inputs))[-1]
        weights, velocity = np.zeros((2, inputs.shape[1], num_parts))
        for _ in range(TRAINING_STEPS):
            batch = rng.integers(len(inputs), size=TRAINING_BATCH_SIZE)
            targets = _count_labels(labels[graph[batch]], num_parts) / graph.shape[1]
            error = _softmax(inputs[batch] @ weights) - targets
            velocity = 0.9 * velocity - learning_rate * inputs[batch].T @ error / len(
                batch
            )
            weights += velocity
        return cls(weights[:-1] / scale, weights[-1] - center @ weights[:-1] / scale)

    @property
    def parts(self) -> int:
        return len(self.biases)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_vectors(vectors) @ self.weights + self.biases

    def balanced(self, points: np.ndarray) -> "Router":
        """Return a router with biases adjusted to spread the points evenly across partitions."""
        logits = self.logits(points)
        bias_shift = np.zeros(self.parts)
        top_two = np.sort(logits, axis=1)[:, -2:]
        step_size = np.median(top_two[:, -1] - top_two[:, 0]) / 2
        for _ in range(REFINEMENT_STEPS):
            sizes = np.bincount(
                (logits + bias_shift).argmax(axis=1), minlength=self.parts
            )
            bias_shift -= step_size * np.minimum(sizes / sizes.mean() - 1, 1)
        return Router(self.weights, self.biases + bias_shift)


@dataclass(frozen=True)
class RouterTree:
    """A two-level router. ``below`` maps each subdivided top-level partition to its router."""

    top: Router
    below: Mapping[int, Router] = field(default_factory=dict)

    @property
    def parts(self) -> int:
        return int(self._firsts[-1])

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition in which each vector is stored."""
        coarse = self.top.logits(vectors).argmax(axis=1)
        fine = self._firsts[coarse]
        for part in self.below.keys() & set(coarse.tolist()):
            fine[coarse == part] += (
                self.below[part].logits(vectors[coarse == part]).argmax(axis=1)
            )
        return fine

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank each vector's partitions by descending joint probability across both levels."""
        scores = np.repeat(self.top.logits(vectors), np.diff(self._firsts), axis=1)
        for part, router in self.below.items():
            logits = router.logits(vectors)
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            scores[:, self._firsts[part] : self._firsts[part + 1]] += log_probs
        return np.argsort(-scores, axis=1, kind="stable")

    @cached_property
    def _firsts(self) -> np.ndarray:
        children = (self.below.get(part) for part in range(self.top.parts))
        return np.cumsum([0, *(router.parts if router else 1 for router in children)])


def find_nearest_points(
    points: np.ndarray, query_indices: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of each query point and its ``degree`` nearest neighbours."""
    k = min(degree + 1, len(points))
    return np.argpartition(points[query_indices] @ points.T, -k, axis=1)[:, -k:].copy()


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Return partition labels that cut few edges, with sizes within ``MAX_IMBALANCE`` of the mean.

    Starts from equal-sized partitions, then greedily moves points to the partition they share the
    most edges with, in descending order of gain and subject to the size limits.
    """
    labels = np.zeros(len(points), int)
    _bisect(points, np.arange(len(points)), range(num_parts), labels)
    mean = len(points) / num_parts
    min_size = int(mean * (1 - MAX_IMBALANCE))
    max_size = int(np.ceil(mean * (1 + MAX_IMBALANCE)))
    for _ in range(REFINEMENT_STEPS):
        edge_counts = _count_labels(labels[graph], num_parts)
        np.add.at(edge_counts, (graph, labels[:, None]), 1)
        best_part = edge_counts.argmax(axis=1)
        gain = edge_counts.max(axis=1) - edge_counts[np.arange(len(points)), labels]
        # Skip a random half of the points so that neighbours do not swap partitions indefinitely.
        candidates = np.flatnonzero((gain > 0) & (rng.random(len(points)) < 0.5))
        sizes = np.bincount(labels, minlength=num_parts)
        for point in candidates[np.argsort(-gain[candidates], kind="stable")]:
            if sizes[best_part[point]] < max_size and sizes[labels[point]] > min_size:
                sizes[labels[point]] -= 1
                sizes[best_part[point]] += 1
                labels[point] = best_part[point]
    return labels


def _bisect(
    points: np.ndarray, indices: np.ndarray, part_ids: range, labels: np.ndarray
) -> None:
    """Recursively split points along their principal axis, assigning ``labels`` in place."""
    if len(part_ids) == 1:
        labels[indices] = part_ids[0]
        return
    centered = points[indices] - points[indices].mean(axis=0)
    axis = np.linalg.eigh(centered.T @ centered)[1][:, -1]
    ordered = indices[np.argsort(centered @ axis, kind="stable")]
    half = len(part_ids) // 2
    split_index = len(indices) * half // len(part_ids)
    _bisect(points, ordered[:split_index], part_ids[:half], labels)
    _bisect(points, ordered[split_index:], part_ids[half:], labels)


def _count_labels(labels: np.ndarray, num_parts: int) -> np.ndarray:
    bins = labels + num_parts * np.arange(len(labels))[:, None]
    return np.bincount(bins.ravel(), minlength=num_parts * len(labels)).reshape(
        -1, num_parts
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
