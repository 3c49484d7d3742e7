"""Gradient-boosted trees trained on a bounded sample and evaluated as a column expression.

Trees are complete and stored in level order, so the expression is the same small loop for any
model. Unlike an MLlib model, it can score the elements of an array without exploding the row.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, lit

from intake_analytics.llm.findings import bind_once
from intake_analytics.llm.rows import nested_literal

L2_REGULARIZATION = 1.0

_TREES_SCHEMA = (
    "array<struct<features: array<int>, limits: array<double>, leaves: array<double>>>"
)


class Tree(NamedTuple):
    """A complete binary decision tree stored in level order.

    Node ``i`` branches to ``2i + 2`` if its feature exceeds the split threshold ``limits[i]``,
    and to ``2i + 1`` otherwise.
    """

    features: list[int]
    limits: list[float]
    leaves: list[float]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(samples), int)
        for _ in range(len(self.features).bit_length()):
            values = samples[np.arange(len(samples)), np.take(self.features, nodes)]
            nodes = 2 * nodes + 1 + (values > np.take(self.limits, nodes))
        return np.take(self.leaves, nodes - len(self.features))


class BoostedTrees(NamedTuple):
    """A tree ensemble that predicts ``sigmoid(slope * margin + intercept)``.

    The margin is the sum of the tree predictions.
    """

    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        return sum(tree.predict(samples) for tree in self.trees)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self.margins(samples) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for an array column of features."""
        num_internal_nodes = len(self.trees[0].features)
        levels = array_repeat(lit(0), num_internal_nodes.bit_length())
        trees = nested_literal([tree._asdict() for tree in self.trees], _TREES_SCHEMA)

        def predict(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                exceeds_threshold = row[tree["features"][node]] > tree["limits"][node]
                return 2 * node + 1 + exceeds_threshold.cast("int")

            return tree["leaves"][
                aggregate(levels, lit(0), descend) - num_internal_nodes
            ]

        margin = bind_once(
            features,
            lambda row: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict(tree, row)
            ),
        )
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    count: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit ``count`` trees to minimise the logistic loss, taking one Newton step per tree."""
    trees, margins = [], np.zeros(len(samples))
    encoded_features = [np.unique(column, return_inverse=True) for column in samples.T]
    for _ in range(count):
        probs = _logistic(margins)
        trees.append(
            _grow_tree(
                encoded_features,
                labels - probs,
                probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        margins += trees[-1].predict(samples)
    return BoostedTrees(trees)


def calibrate(
    model: BoostedTrees, samples: np.ndarray, labels: np.ndarray
) -> BoostedTrees:
    """Fit slope and intercept on held-out samples by Platt scaling (1999) with smoothed labels."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([model.margins(samples), np.ones(len(samples))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = _logistic(design_matrix @ weights)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return BoostedTrees(model.trees, *weights.tolist())


def find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``min_precision`` on held-out data, or 1.0."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities > threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0


def _grow_tree(
    encoded_features: list[tuple[np.ndarray, np.ndarray]],
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level, splitting all nodes of a level at once.

    Each feature is dictionary-encoded as its distinct values and each row's index into them.
    """
    features, thresholds, nodes = [], [], np.zeros(len(gradients), int)
    bin_matrix = np.stack([bins for _, bins in encoded_features])
    for level in range(depth):
        gains = [
            _split_gains(
                nodes * len(values) + bins, (2**level, len(values)), gradients, hessians
            )
            for values, bins in encoded_features
        ]
        best_features = np.argmax([gain.max(axis=1) for gain in gains], axis=0)
        best_bins = np.array(
            [gains[f][node].argmax() for node, f in enumerate(best_features)]
        )
        features += best_features.tolist()
        thresholds += [
            float(encoded_features[f][0][b]) for f, b in zip(best_features, best_bins)
        ]
        nodes = 2 * nodes + (
            bin_matrix[best_features[nodes], np.arange(len(nodes))] > best_bins[nodes]
        )
    grad_sum, hess_sum = (
        np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
    )
    return Tree(
        features,
        thresholds,
        (learning_rate * grad_sum / (hess_sum + L2_REGULARIZATION)).tolist(),
    )


def _split_gains(
    histogram_bins: np.ndarray,
    shape: tuple[int, int],
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the gain of splitting each node at each feature value, up to a per-node constant."""
    cum_grad, cum_hess = (
        np.bincount(histogram_bins, values, shape[0] * shape[1])
        .reshape(shape)
        .cumsum(axis=1)
        for values in (gradients, hessians)
    )
    right_gain = (cum_grad[:, -1:] - cum_grad) ** 2 / (
        cum_hess[:, -1:] - cum_hess + L2_REGULARIZATION
    )
    return cum_grad**2 / (cum_hess + L2_REGULARIZATION) + right_gain


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
