"""Logistic regression fits, checked against a simple but slow reference solver."""

import random
from dataclasses import replace

import numpy as np
import pytest
from riskloom.models import grouped_logistic
from riskloom.models.newton import MAX_STEPS, FitState, compute_loss_terms
from riskloom.plans.training import queries
from riskloom.schema import NUMERIC_FEATURES, MODEL_CATEGORICAL_FEATURES, MODEL_FEATURES
from tests.awkward_tables import cohort, patient
from tests.support import collect_rows_by_key, write_tables


def column_array(rows, name):
    return np.array([row[name] for row in rows], float)


def scaled_inputs(rows, feature_names):
    columns = {name: column_array(rows, name) for name in feature_names}
    scaled = {
        name: (values - values.mean()) / (values.std() or 1)
        for name, values in columns.items()
    }
    return {"intercept": np.ones(len(rows)), **scaled}


def encoded_inputs(rows):
    categories = [
        (name, value)
        for name in MODEL_CATEGORICAL_FEATURES
        for value in sorted({row[name] for row in rows})[1:]
    ]
    indicators = {
        f"{name}_{value}": column_array(rows, name) == value
        for name, value in categories
    }
    return scaled_inputs(rows, NUMERIC_FEATURES) | indicators


def design_matrix(columns):
    return np.column_stack(list(columns.values()))


def objective(features, labels, weights, c=1.0, penalty="l2"):
    loss = np.logaddexp(0, (features @ weights) * (1 - 2 * labels)).sum()
    return c * loss + (
        np.abs(weights[1:]).sum() if penalty == "l1" else (weights[1:] ** 2).sum() / 2
    )


def reference_fit(features, labels, c=1.0, penalty="l2"):
    """Fit reference weights using proximal gradient descent with momentum."""
    step_size = 4 / (c * np.linalg.norm(features, 2) ** 2)
    shrinkage = step_size * (np.arange(features.shape[1]) > 0)
    weights = lookahead = np.zeros(features.shape[1])
    for step in range(3_000):
        updated = (
            lookahead
            - step_size
            * c
            * (1 / (1 + np.exp(-features @ lookahead)) - labels)
            @ features
        )
        updated = (
            np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
            if penalty == "l1"
            else updated / (1 + shrinkage)
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


@pytest.mark.parametrize("penalty", ["l1", "l2"])
@pytest.mark.parametrize("c", [0.1, 10.0])
@pytest.mark.parametrize("seed", range(6))
def test_newton_solver_converges_with_duplicate_zero_and_separating_features(
    penalty, c, seed
):
    rng = np.random.default_rng(seed)
    samples = rng.normal(size=(6 + 30 * seed, 4))
    labels = (samples[:, 0] + (seed % 2) * rng.normal(size=len(samples)) > 0).astype(
        float
    )
    features = np.column_stack(
        [
            np.ones(len(samples)),
            samples,
            samples[:, :2],
            0 * labels,
            samples[:, 1] > 0,
            samples[:, 1] <= 0,
        ]
    )
    fit = FitState.start(np.zeros(features.shape[1]))
    for _ in range(MAX_STEPS):
        if fit.trial is not None:
            fit = fit.advance(
                compute_loss_terms(features, labels, fit.trial), c, penalty
            )
    assert fit.trial is None
    assert fit.objective == pytest.approx(
        objective(features, labels, fit.weights, c, penalty)
    )
    assert fit.objective <= objective(
        features, labels, reference_fit(features, labels, c, penalty), c, penalty
    ) * (1 + 1e-8)


@pytest.mark.parametrize("block_rows", [10_000, 40])
def test_per_source_fits_match_reference_optimum(
    spark, awkward_rows, tmp_path, monkeypatch, block_rows
):
    monkeypatch.setattr(grouped_logistic, "BLOCK_ROWS", block_rows)
    conflicting_rows = [
        patient(random.Random(0))
        | {"record_id": label, "target": label, "source": "twins"}
        for label in (0, 1)
    ]
    rng = random.Random(2)
    imbalanced_rows = [
        patient(rng) | {"record_id": 9 + i, "target": int(i == 0), "source": "rare"}
        for i in range(150)
    ]
    rows = awkward_rows["cohort"] + conflicting_rows + imbalanced_rows
    fits_by_source = collect_rows_by_key(
        queries.logistic_per_source(spark, write_tables(tmp_path, {"cohort": rows})),
        "source",
    )
    assert set(fits_by_source) == {row["source"] for row in rows} - {"all ill"}
    for source, fit in fits_by_source.items():
        source_rows = [row for row in rows if row["source"] == source]
        features = design_matrix(scaled_inputs(source_rows, MODEL_FEATURES))
        labels = column_array(source_rows, "target")
        expected_objective = pytest.approx(
            objective(features, labels, reference_fit(features, labels)), rel=1e-6
        )
        assert (fit["records"], fit["positives"], fit["objective"]) == (
            len(source_rows),
            labels.sum(),
            expected_objective,
        )
        assert (
            objective(features, labels, np.array([fit["intercept"], *fit["weights"]]))
            == expected_objective
        )
