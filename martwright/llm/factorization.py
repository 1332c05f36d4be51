"""A second-order factorisation machine for binary classification (Rendle, 2010).

The interaction weight of features i and j is the dot product <v_i, v_j> of their latent factors.
The sum over all pairs equals ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2, so the cost per row is
linear rather than quadratic in the number of non-zero features.
"""

from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, sequence_indices, concat_ranges

_BATCH_ROWS = 64
_LEARNING_RATE = 0.02
# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.999
_EPSILON = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """Sparse (feature, value) rows in CSR layout. Rows must be non-empty, with unique features."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one `parameters` column per feature: its linear weight, then latent factors."""

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self._forward(rows)[0])

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the parameters."""
        logits, terms, row_sums = self._forward(rows)
        row_indices = sequence_indices(np.diff(rows.offsets))
        entry_grads = row_sums[:, row_indices] - terms
        entry_grads[0] = 1
        entry_grads *= (
            (_sigmoid(logits) - labels)[row_indices] * rows.values / len(labels)
        )
        num_features = self.parameters.shape[1]
        return np.stack(
            [np.bincount(rows.features, grad, num_features) for grad in entry_grads]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        row_sums = rows.sums(terms)
        sum_of_squares = rows.sums(np.einsum("ij,ij->j", terms[1:], terms[1:]))
        return (
            row_sums[0] + ((row_sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2,
            terms,
            row_sums,
        )


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    l2_penalties: np.ndarray,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Fit with mini-batch Adam and per-feature L2 regularisation, using a fixed random seed."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.01, (1 + rank, len(l2_penalties)))
    first_moment, second_moment = np.zeros((2, *parameters.shape))
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradient = FactorizationMachine(parameters).gradient(
            rows.take(batch_indices), labels[batch_indices]
        )
        gradient += l2_penalties * parameters
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps) / (1 - _MOMENTUM**step)
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + _EPSILON)
        )
    return FactorizationMachine(parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
