"""Newton's method for logistic regression, structured so that many models can share each pass over a table.

Each step only needs sums over the rows: ``compute_loss_terms`` computes them for one block, ``sum_loss_terms``
aggregates the blocks in Spark, and ``FitState.advance`` takes the step. Convergence takes about seven steps. The
first weight is the intercept, which is never penalized.
"""

from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column

MAX_STEPS = 100
# A fit has converged when the next step's predicted relative decrease in the objective is below this value.
TOLERANCE = 1e-10
# Damping keeps the Hessian invertible with duplicate features, and the size limit clips steps where the loss is
# flat. Neither changes the optimum.
_DAMPING = 1e-9
_MAX_STEP_SIZE = 10.0


def compute_loss_terms(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and Hessian of a block of rows as one vector. The first input must be 1."""
    log_odds = inputs @ weights
    min_odds = np.exp(-np.abs(log_odds))
    max_prob = 1 / (1 + min_odds)
    loss = np.log1p(min_odds).sum() + np.maximum(log_odds, 0).sum() - labels @ log_odds
    gradient = (np.where(log_odds > 0, max_prob, min_odds * max_prob) - labels) @ inputs
    weighted_inputs = inputs * (max_prob * np.sqrt(min_odds))[:, None]
    return np.concatenate(
        [[loss], gradient, (weighted_inputs.T @ weighted_inputs).ravel()]
    )


def sum_loss_terms(terms: Column) -> Column:
    """Return an aggregate expression that sums ``compute_loss_terms`` arrays element-wise."""
    return vector_to_array(Summarizer.sum(array_to_vector(terms)))


class FitState(NamedTuple):
    """The best ``weights`` so far, their ``objective``, and the next ``trial`` weights (None once converged)."""

    objective: float
    weights: np.ndarray
    trial: np.ndarray | None

    @classmethod
    def start(cls, initial_weights: np.ndarray) -> Self:
        """Create a state that evaluates ``initial_weights`` first."""
        return cls(np.inf, initial_weights, initial_weights)

    def advance(self, terms: np.ndarray, c: float, penalty: str) -> Self:
        """Take a Newton step using the summed loss ``terms`` of the trial weights, or halve a step that overshot."""
        trial, n_weights = self.trial, len(self.trial)
        objective = c * terms[0] + _compute_penalty(trial, penalty)
        if objective > self.objective:
            return self._replace(trial=(self.weights + trial) / 2)

        gradient = c * terms[1 : n_weights + 1]
        hessian = c * terms[n_weights + 1 :].reshape(n_weights, n_weights)
        hessian += _DAMPING * np.diag(hessian.diagonal() + 1)
        solver = _solve_lasso if penalty == "l1" else _solve_ridge
        step = solver(hessian, hessian @ trial - gradient) - trial
        predicted_decrease = (
            _compute_penalty(trial, penalty)
            - _compute_penalty(trial + step, penalty)
            - gradient @ step
        )
        if predicted_decrease <= TOLERANCE * max(objective, 1):
            return type(self)(objective, trial, None)
        return type(self)(
            objective, trial, trial + step * min(1, _MAX_STEP_SIZE / np.abs(step).max())
        )


def _compute_penalty(weights: np.ndarray, penalty: str) -> float:
    return (
        np.abs(weights[1:]).sum() if penalty == "l1" else weights[1:] @ weights[1:] / 2
    )


def _solve_ridge(curvature: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Return the ``w`` that minimizes ``w @ curvature @ w / 2 - pull @ w`` plus the L2 penalty."""
    return np.linalg.solve(curvature + np.diag(np.arange(len(pull)) > 0), pull)


def _solve_lasso(curvature: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Return the ``w`` that minimizes ``w @ curvature @ w / 2 - pull @ w`` plus the L1 penalty.

    Each iteration picks the signs with a coordinate descent sweep, then solves for the weights in the active set.
    """
    weights = np.zeros(len(pull))
    is_penalized = np.arange(len(pull)) > 0
    for _ in range(MAX_STEPS * len(pull)):
        previous_weights = weights.copy()
        for index, row in enumerate(curvature):
            partial_residual = pull[index] - row @ weights + row[index] * weights[index]
            weights[index] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - is_penalized[index], 0)
                / row[index]
            )
        signs = np.sign(weights) * is_penalized
        is_active = weights != 0
        solution = np.zeros(len(pull))
        solution[is_active] = np.linalg.solve(
            curvature[np.ix_(is_active, is_active)], (pull - signs)[is_active]
        )
        sign_flipped = solution * signs < 0
        weights += (solution - weights) * np.min(
            weights[sign_flipped] / (weights - solution)[sign_flipped], initial=1
        )
        if np.allclose(weights, previous_weights, rtol=1e-9, atol=1e-12):
            break
    return weights
