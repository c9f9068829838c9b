"""Tests for random forests, using node-level comparisons and reference tree traversals."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.errors import MissingOutputError
from riskloom.models import forest, forest_growth, forest_model, tree_steps
from riskloom.models.package import ModelPackage
from riskloom.models.tree_steps import (
    HistogramCells,
    ForestSpec,
    Trees,
    bootstrap_weights,
)
from riskloom.plans.scoring.queries import score_cohort_forest
from riskloom.plans.training import queries
from riskloom.sources.tables import read_table
from tests.support import (
    assert_matches_plain_sql,
    assert_same_rows,
    collect_rows_by_key,
    collect_rows,
    write_tables,
)


def impurity(weights, labels):
    return 2 * (weights @ labels) * (weights @ (1 - labels)) / weights.sum()


def reference_prediction(nodes, features):
    tree_predictions = []
    for node in (node for node in nodes.values() if node["is_root"]):
        while node["feature"]:
            node = nodes[
                (
                    node["left_id"]
                    if features[node["feature"]] <= node["threshold"]
                    else node["right_id"]
                )
            ]
        tree_predictions.append(node["positive_share"])
    return np.mean(tree_predictions)


def test_bootstrap_weights_are_poisson_and_uncorrelated_across_trees():
    weights_a, weights_b = (
        bootstrap_weights(np.arange(100_000), tree) for tree in (0, 1)
    )
    assert [
        weights_a.mean(),
        weights_a.var(),
        np.mean(weights_a == 0),
    ] == pytest.approx([1, 1, np.exp(-1)], abs=0.02)
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.02


@pytest.mark.parametrize("values", [[], [0, 255], [256, 2**16], [2**32 - 1, 2**40]])
def test_histogram_cells_serialization_round_trip(values):
    cells = HistogramCells._make(
        np.array(values, np.int64) >> shift
        for shift in range(len(HistogramCells._fields))
    )
    assert np.array_equal(HistogramCells.from_bytes(cells.to_bytes()), cells)


def test_large_forest_scores_match_without_collecting_nodes(
    spark, awkward_dir, monkeypatch, caplog
):
    cohort, nodes = (
        read_table(spark, awkward_dir, name) for name in ("cohort", "forest_nodes")
    )
    duplicated_df = cohort.union(cohort)
    expected = collect_rows(ModelPackage.from_nodes(nodes).score(duplicated_df))
    monkeypatch.setattr(forest_model, "TASK_NODES", 30)
    monkeypatch.setattr(
        type(nodes),
        "toArrow",
        lambda _: pytest.fail("The nodes were gathered in one process."),
    )
    package = ModelPackage.from_nodes(nodes)
    assert_same_rows(
        [row.asDict() for row in package.score(duplicated_df).collect()], expected
    )
    assert package.score(cohort.where("false")).collect() == []
    assert "do not exist" not in caplog.text


def random_trees(min_leaf):
    """Return trees with unsplit roots, along with the records and bin matrix of 600 random rows."""
    rng = np.random.default_rng(7)
    bins_per_feature = [2, 3, 40, 300]
    spec = ForestSpec(
        np.arange(3),
        np.arange(3),
        np.full(3, min_leaf),
        47,
        2,
        list(map(np.arange, bins_per_feature)),
        42,
    )
    records = np.empty(600, spec.record_type)
    for name, limit in {
        "row_hash": 2**62,
        "fold": 3,
        "actual": 2,
        "bins": bins_per_feature,
    }.items():
        records[name] = rng.integers(limit, size=records[name].shape)
    return (
        Trees.roots(spec, len(records)),
        records,
        forest_growth.to_bin_matrix(records),
    )


def sorted_node_rows(trees, records, bins):
    trees.finish(records, bins)
    return forest._build_node_table(list("abcd"), trees).sort_by("node_id")


@pytest.mark.parametrize("min_leaf", [2, 7, 150, 1_000])
def test_pruning_and_regrowing_matches_training_with_larger_min_leaf(min_leaf):
    unpruned, records, bins = random_trees(1)
    unpruned.finish(records, bins)
    assert sorted_node_rows(
        unpruned.cut_back(min_leaf), records, bins
    ) == sorted_node_rows(*random_trees(min_leaf))


@pytest.mark.parametrize(
    ("name", "value"),
    [("_SLICE_ROWS", 50), ("_DENSE_CELLS", 0), ("_DENSE_CELLS", 1_000)],
)
def test_trees_are_independent_of_histogram_strategy(monkeypatch, name, value):
    expected = sorted_node_rows(*random_trees(1))
    monkeypatch.setattr(tree_steps, name, value)
    assert sorted_node_rows(*random_trees(1)) == expected


@pytest.mark.parametrize("task_nodes", [10_000, 30, 8])
def test_scores_stored_forest_with_malformed_nodes(
    spark, awkward_rows, tmp_path, monkeypatch, caplog, task_nodes
):
    monkeypatch.setattr(forest_model, "TASK_NODES", task_nodes)
    overrides = [
        {},
        {},
        {"left_id": None},
        {},
        {"threshold": None},
        {},
        {"right_id": 10**9},
    ]
    nodes = [
        node | overrides[i % len(overrides)]
        for i, node in enumerate(awkward_rows["forest_nodes"])
    ]
    data_dir = write_tables(
        tmp_path, {"cohort": awkward_rows["cohort"], "forest_nodes": nodes}
    )
    assert_matches_plain_sql(
        score_cohort_forest(spark, data_dir), "score_cohort_forest", data_dir
    )
    incomplete_nodes = [
        node
        for node in nodes
        if node.get("feature") and None in (node["left_id"], node["threshold"])
    ]
    assert (
        f"{len(incomplete_nodes)} nodes of the forest lack" in caplog.text
        and "children that do not exist" in caplog.text
    )


def test_scores_stored_tree_of_arbitrary_depth(spark, awkward_rows, tmp_path):
    nodes = [{"node_id": 300, "tree_no": 0, "is_root": False, "positive_share": 1.0}]
    for depth in range(300):
        leaf = {
            "node_id": -depth - 1,
            "tree_no": 0,
            "is_root": False,
            "positive_share": depth / 300,
        }
        split = {
            "feature": "chol",
            "threshold": depth,
            "left_id": -depth - 1,
            "right_id": depth + 1,
        }
        nodes += [leaf, leaf | split | {"node_id": depth, "is_root": depth == 0}]
    data_dir = write_tables(
        tmp_path, {"cohort": awkward_rows["cohort"], "forest_nodes": nodes}
    )
    scored = collect_rows_by_key(score_cohort_forest(spark, data_dir), "record_id")
    assert all(
        scored[row["record_id"]]["probability"] == min(row["chol"] / 300, 1)
        for row in awkward_rows["cohort"]
    )


def test_empty_or_cyclic_forest_raises(spark, awkward_dir):
    cohort, nodes = (
        read_table(spark, awkward_dir, name) for name in ("cohort", "forest_nodes")
    )
    with pytest.raises(MissingOutputError, match="no trees"):
        ModelPackage.from_nodes(nodes.where("false")).score(cohort)
    with pytest.raises(Exception, match="has a cycle"):
        ModelPackage.from_nodes(nodes.withColumn("left_id", col("node_id"))).score(
            cohort
        ).collect()
