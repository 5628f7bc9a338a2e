"""A factorisation machine for binary classification: a linear model plus low-rank pairwise feature interactions."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tidegate.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

_BATCH_SIZE = 64
_EPOCHS = 3
_MIN_STEPS = 200
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.01
_REGULARISATION = 0.01


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature matrix: per-row ``counts`` (at least 1), flattened feature indices (``slots``) and ``values``."""

    counts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        positions = concat_ranges(
            counts_to_offsets(self.counts)[row_indices], self.counts[row_indices]
        )
        return SparseRows(
            self.counts[row_indices], self.slots[positions], self.values[positions]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. The last axis of ``terms`` must align with the flattened features."""
        return np.add.reduceat(terms, counts_to_offsets(self.counts)[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier whose ``parameters`` have one column per feature: its linear weight, then its latent factors.

    The interaction weight of two features is the dot product of their factors. A constant feature is the intercept.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, num_features: int, rank: int
    ) -> FactorisationMachine:
        """Minimise the logistic loss with AdaGrad. Training is deterministic for the same rows in the same order.

        Features not seen in training have no effect, so an empty training set gives a probability of 0.5 for every row.
        """
        rng = np.random.default_rng(0)
        model = cls(np.zeros((1 + rank, num_features)))
        seen_features = np.unique(rows.slots)
        model.parameters[1:, seen_features] = rng.normal(
            0, _INIT_SCALE, (rank, len(seen_features))
        )
        grad_sq_sum = np.ones_like(model.parameters)
        num_batches = math.ceil(len(labels) / _BATCH_SIZE)
        for _ in range(
            max(_EPOCHS, math.ceil(_MIN_STEPS / num_batches)) if num_batches else 0
        ):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), num_batches
            ):
                feature_ids, gradient = model.gradient(
                    rows.take(batch_indices), labels[batch_indices]
                )
                gradient += _REGULARISATION * model.parameters[:, feature_ids]
                grad_sq_sum[:, feature_ids] += gradient**2
                model.parameters[:, feature_ids] -= (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[:, feature_ids])
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices present in ``rows`` and the gradient of the total loss for their parameters."""
        probabilities, terms, sums = self._forward(rows)
        row_indices = counts_to_parent_indices(rows.counts)
        grads = sums.take(row_indices, axis=1) - terms
        grads[0] = 1
        grads *= (probabilities - labels)[row_indices] * rows.values
        feature_ids, inverse = np.unique(rows.slots, return_inverse=True)
        return feature_ids, np.array([np.bincount(inverse, grad) for grad in grads])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing interactions in linear time as (square of sum - sum of squares) / 2."""
        terms = self.parameters.take(rows.slots, axis=1) * rows.values
        sums = rows.sums(terms)
        interactions = (
            (sums[1:] ** 2).sum(axis=0)
            - rows.sums(np.einsum("ij,ij->j", terms[1:], terms[1:]))
        ) / 2
        return np.exp(-np.logaddexp(0, -sums[0] - interactions)), terms, sums
