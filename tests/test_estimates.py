"""Tests that sketch-based approximations stay within their error bounds."""

import math
import random
from collections import defaultdict

import pytest

from riskloom.plans.cleaning.queries import approx_median_imputation
from riskloom.plans.evaluation.queries import approx_roc_auc
from riskloom.plans.monitoring.queries import approx_latency_percentiles
from riskloom.plans.profiling.queries import approx_quantile_profile
from riskloom.schema import NUMERIC_FEATURES
from tests.awkward_tables import START_TIME
from tests.support import (
    is_finite,
    collect_rows_by_key,
    collect_rows,
    run_plain_sql,
    write_tables,
)

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def tables(awkward_rows):
    """Return the edge-case rows plus enough distinct synthetic values to force the sketches to compress."""
    rng = random.Random(3)
    ids = range(10**6, 10**6 + ROW_COUNT)
    exams = [
        {
            "exam_id": i,
            "age": rng.gauss(50, 9),
            "oldpeak": rng.choice([0, rng.expovariate(1)]),
        }
        for i in ids
    ]
    log_entries = [
        {
            "entry_id": i,
            "started_at": START_TIME,
            "endpoint": "/big",
            "latency_s": rng.random() ** 4,
        }
        for i in ids
    ]
    model_fields = {"model_name": "narrow", "data_split": "test"}
    scores = [
        model_fields | {"actual": i % 2, "probability": 0.5 + rng.gauss(i % 2, 1) / 1e9}
        for i in ids
    ]
    return {
        "exams": [row | {"chol": None} for row in awkward_rows["exams"] + exams],
        "access_log": awkward_rows["access_log"] + log_entries,
        "scored_outcomes": awkward_rows["scored_outcomes"] + scores,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tables):
    return write_tables(tmp_path_factory.mktemp("estimates"), tables, files=3)


def assert_near_rank(estimate, sorted_values, quantile):
    max_index = len(sorted_values) - 1
    assert (
        sorted_values[math.floor((quantile - 0.001) * max_index)]
        <= estimate
        <= sorted_values[math.ceil((quantile + 0.001) * max_index)]
    )


def test_approx_quartiles_and_outlier_counts(spark, data_dir, tables):
    profile = collect_rows_by_key(approx_quantile_profile(spark, data_dir), "feature")
    assert [value for value in profile.pop("chol").values() if value is not None] == [
        "chol",
        0,
        0,
    ]
    assert len(profile) == 4
    for name, row in profile.items():
        values = sorted(filter(is_finite, (exam.get(name) for exam in tables["exams"])))
        for column, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_near_rank(row[column], values, quantile)
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row["upper_bound"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])
        assert row["outliers"] == sum(
            not row["lower_bound"] <= value <= row["upper_bound"] for value in values
        )


def test_imputes_missing_values_with_one_approx_median_per_feature(
    spark, data_dir, tables
):
    imputed = collect_rows_by_key(approx_median_imputation(spark, data_dir), "exam_id")
    fill_values = defaultdict(set)
    for exam in tables["exams"]:
        row = imputed[exam["exam_id"]]
        assert row["filled"] == [
            name for name in NUMERIC_FEATURES if not is_finite(exam.get(name))
        ]
        assert all(
            row[name] == exam[name]
            for name in NUMERIC_FEATURES
            if name not in row["filled"]
        )
        for name in row["filled"]:
            fill_values[name].add(row[name])
    assert fill_values.pop("chol") == {0}
    for name, (fill_value,) in fill_values.items():
        assert_near_rank(
            fill_value,
            sorted(filter(is_finite, (exam.get(name) for exam in tables["exams"]))),
            0.5,
        )


def test_approx_latency_percentiles(spark, data_dir, tables):
    latencies = defaultdict(dict)
    for entry in tables["access_log"]:
        if is_finite(entry["latency_s"]):
            latencies[entry["started_at"].date(), entry["endpoint"]][
                entry["entry_id"]
            ] = entry["latency_s"]
    estimates = collect_rows_by_key(
        approx_latency_percentiles(spark, data_dir), "day", "endpoint"
    )
    assert set(estimates) == set(latencies)
    for key, row in estimates.items():
        values = sorted(latencies[key].values())
        assert (row["n"], row["max_latency_s"], row["meets_latency"]) == (
            len(values),
            values[-1],
            row["p95"] < 0.1,
        )
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert_near_rank(row[column], values, quantile)


def test_approx_roc_auc_with_ties_and_narrow_score_range(spark, data_dir):
    estimates = collect_rows_by_key(
        approx_roc_auc(spark, data_dir), "model_name", "data_split"
    )
    exact_rows = run_plain_sql("classification_metrics", data_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        row = estimates[exact["model_name"], exact["data_split"]]
        assert (row["positives"], row["negatives"]) == (
            exact["positives"],
            exact["records"] - exact["positives"],
        )
        assert row["roc_auc"] == pytest.approx(exact["roc_auc"], abs=0.002)


def test_empty_tables(spark, empty_dir):
    assert [
        row["n"] for row in collect_rows(approx_quantile_profile(spark, empty_dir))
    ] == [0] * 5
    for query in (approx_median_imputation, approx_latency_percentiles, approx_roc_auc):
        assert query(spark, empty_dir).isEmpty()
