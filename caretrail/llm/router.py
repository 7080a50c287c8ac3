"""Learn a balanced partitioning of a vector space from a sample, and a classifier that assigns vectors to it.

This follows Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search" (2020): split the sample's k-NN graph into equal-sized partitions, then train a model to predict
which partitions contain a vector's neighbours. Repeating this within each partition produces thousands
of partitions from samples of a few thousand vectors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from caretrail.llm.spans import sizes_to_offsets

_GRAPH_DEGREE = 10
_SAMPLES_PER_PART = 32
_VECTORS_PER_BATCH = 256
_PARTITION_PASSES = 30
_TRAINING_STEPS = 100


def _split_into_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors, range(_VECTORS_PER_BATCH, len(vectors), _VECTORS_PER_BATCH)
    )


def _build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, excluding the vector itself."""
    block_indices = (
        np.argpartition(-block @ vectors.T, (0, _GRAPH_DEGREE), axis=1)
        for block in _split_into_blocks(vectors)
    )
    return np.concatenate(
        [indices[:, 1 : _GRAPH_DEGREE + 1].copy() for indices in block_indices]
    )


def balanced_partition(
    neighbours: np.ndarray, num_partitions: int, seed: int
) -> np.ndarray:
    """Assign nodes to equal-sized partitions with a small edge cut. Row i of `neighbours` is node i's adjacency list.

    Each pass propagates labels two hops along the edges, then reassigns nodes by their affinity to each
    partition. Two hops are enough for partitions to form from a random initialization.
    """
    num_nodes, degree = neighbours.shape
    node_ids = np.arange(num_nodes).repeat(degree)
    sources = np.append(node_ids, neighbours)
    targets = np.append(neighbours, node_ids)
    rng = np.random.default_rng(seed)
    labels = rng.permutation(num_nodes) % num_partitions
    for _ in range(_PARTITION_PASSES):
        votes = np.bincount(
            sources * num_partitions + labels[targets],
            minlength=num_nodes * num_partitions,
        ).reshape(num_nodes, num_partitions)
        affinity = votes * degree / 4 + sum(votes[column] for column in neighbours.T)
        labels = _assign_balanced(affinity + rng.random(affinity.shape))
    return labels


def _assign_balanced(affinity: np.ndarray) -> np.ndarray:
    """Greedily assign each node to its best partition with spare capacity, prioritizing nodes by affinity."""
    num_nodes, num_partitions = affinity.shape
    labels = np.full(num_nodes, -1)
    capacity = np.bincount(
        np.arange(num_nodes) % num_partitions, minlength=num_partitions
    )
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        capacity -= np.bincount(preferred[accepted], minlength=num_partitions)
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, max_partitions: int, seed: int) -> Router:
        """Partition the k-NN graph of distinct unit vectors and fit a router. Sample size caps the partition count."""
        num_partitions = min(max_partitions, len(sample) // _SAMPLES_PER_PART)
        if num_partitions < 2:
            return cls.single(sample.shape[1])
        graph = _build_knn_graph(sample)
        return cls.fit(
            sample,
            graph,
            balanced_partition(graph, num_partitions, seed),
            num_partitions,
        )

    @classmethod
    def single(cls, dimensions: int) -> Router:
        """Create a router with a single partition."""
        return cls(np.zeros((dimensions, 1)), np.zeros(1))

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        labels: np.ndarray,
        num_partitions: int,
    ) -> Router:
        """Train on soft labels averaged over each vector and its neighbours, using gradient descent with momentum."""
        one_hot = np.eye(num_partitions, dtype=np.float32)[labels]
        targets = (one_hot + sum(one_hot[column] for column in neighbours.T)) / (
            1 + neighbours.shape[1]
        )
        mean = vectors.mean(axis=0)
        # Scale to at most unit variance in every direction, so that one learning rate works for any data.
        scale = np.linalg.norm(vectors - mean, 2) / np.sqrt(len(vectors)) or 1.0
        inputs = np.column_stack(
            [(vectors - mean) / scale, np.ones(len(vectors))]
        ).astype(np.float32)
        weights = velocity = np.zeros((inputs.shape[1], num_partitions), np.float32)
        for _ in range(_TRAINING_STEPS):
            logits = inputs @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            velocity = 0.9 * velocity + inputs.T @ (
                targets - exp_logits / exp_logits.sum(axis=1, keepdims=True)
            ) / len(inputs)
            weights = weights + 2 * velocity
        coefficients = weights[:-1].astype(float) / scale
        return cls(coefficients, weights[-1] - mean @ coefficients)

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (vectors @ self.weights + self.bias).argmax(axis=1)

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = vectors @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class RouterTree:
    """A two-level router in which a branch router splits each `root` partition into leaf partitions."""

    root: Router
    branches: tuple[Router, ...]

    def as_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the routers as concatenated arrays, root first, with their partition counts in `parts`."""
        routers = (self.root, *self.branches)
        return {
            "weights": np.hstack([router.weights for router in routers]),
            "bias": np.hstack([router.bias for router in routers]),
            "parts": np.array([router.partitions for router in routers]),
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> RouterTree:
        offsets = np.cumsum(arrays["parts"])[:-1]
        root, *branches = map(
            Router,
            np.hsplit(arrays["weights"], offsets),
            np.hsplit(arrays["bias"], offsets),
        )
        return cls(root, tuple(branches))

    @cached_property
    def _first_leaves(self) -> np.ndarray:
        return sizes_to_offsets([branch.partitions for branch in self.branches])

    @property
    def partitions(self) -> int:
        return int(self._first_leaves[-1])

    @property
    def dimensions(self) -> int:
        return len(self.root.weights)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's storage partition: the most probable leaf of its most probable branch."""
        branch_ids = self.root.file(vectors)
        leaf_ids = self._first_leaves[branch_ids]
        for branch_id in np.unique(branch_ids):
            leaf_ids[branch_ids == branch_id] += self.branches[branch_id].file(
                vectors[branch_ids == branch_id]
            )
        return leaf_ids

    def route(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return `probes` partitions per vector: its storage partition first, then the most probable others."""
        if probes == 1:
            return self.file(vectors)[:, None]
        return np.concatenate(
            [
                self._ranking(block)[:, :probes].astype(np.int32)
                for block in _split_into_blocks(vectors)
            ]
        )

    def _ranking(self, vectors: np.ndarray) -> np.ndarray:
        root_log_probs = self.root.log_probabilities(vectors).repeat(
            np.diff(self._first_leaves), axis=1
        )
        joint_log_probs = root_log_probs + np.hstack(
            [branch.log_probabilities(vectors) for branch in self.branches]
        )
        joint_log_probs[np.arange(len(vectors)), self.file(vectors)] = np.inf
        return np.argsort(-joint_log_probs, axis=1, kind="stable")
