"""The three training jobs and their published artifacts."""

import json
from dataclasses import replace

import pytest
from riskloom.models.package import ModelPackage
from riskloom.plans.training import queries
from riskloom.sources.formats import read_document, read_parquet
from riskloom.sources.tables import read_table
from tests.support import collect_rows_by_key


def cells(scored_rows):
    pairs = [(row["target"], row["prediction"]) for row in scored_rows]
    return {
        "tp": pairs.count((1, 1)),
        "fp": pairs.count((0, 1)),
        "fn": pairs.count((1, 0)),
        "tn": pairs.count((0, 0)),
    }


def test_retraining_promotes_only_a_better_model(spark, sample_dir, tmp_path):
    package = ModelPackage.from_terms(read_table(spark, sample_dir, "model_terms"))
    baseline = replace(
        package, model=replace(package.model, weights=[0.0] * len(package.model.terms))
    )
    baseline.save(spark, f"{tmp_path}/coin")
    first_run, second_run = (
        collect_rows_by_key(
            queries.retrain_and_promote(
                spark, sample_dir, str(tmp_path), f"{tmp_path}/{served_dir}"
            ),
            "model_name",
        )
        for served_dir in ("coin", "best_model")
    )
    (promoted,) = (row for row in first_run.values() if row["promoted"])
    assert (
        first_run["served"]["roc_auc"] == 0.5
        and first_run["served"]["train_size"] is None
    )
    assert all(
        0.85 < first_run[name]["roc_auc"] <= promoted["roc_auc"]
        for name in ("logistic_regression", "random_forest")
    )
    assert {(row["best_model"], row["promoted"]) for row in second_run.values()} == {
        ("served", False)
    }
    assert (
        ModelPackage.load(spark, f"{tmp_path}/best_model").name
        == promoted["model_name"]
    )
    parent_runs = (
        read_table(spark, str(tmp_path), "training_runs")
        .where("parent_run_id IS NULL")
        .collect()
    )
    assert [float(dict(run.params)["best_model_score"]) for run in parent_runs] == [
        promoted["roc_auc"]
    ] * 2
