"""Tests that no forest training task holds the histograms for an entire tree level in memory."""

import pytest

from riskloom.models import forest_growth
from riskloom.models.tree_steps import Trees
from riskloom.plans.scoring.queries import landed_files_to_served_scores
from riskloom.plans.training import queries
from tests.support import collect_rows_by_key


@pytest.fixture(autouse=True)
def little_room_for_counts(monkeypatch):
    """Scale task limits down to the test tables and fail any task that merges too many histogram cells at once."""
    original_add_up = Trees.add_up

    def add_up_with_limit(trees, parts):
        if (cell_count := sum(len(part.node) for part in parts)) > 6_000:
            raise MemoryError(f"A task holds {cell_count} cells.")
        return original_add_up(trees, parts)

    monkeypatch.setattr(Trees, "add_up", add_up_with_limit)
    limits = {
        "BLOCK_ROWS": 1_000,
        "MAX_PART_CELLS": 5_000,
        "MAX_COLLECTED_CELLS": 5_000,
        "CONCURRENT_ACTIONS": 1,
    }
    for name, value in limits.items():
        monkeypatch.setitem(vars(forest_growth), name, value)


def test_forest_retraining_stays_within_memory_limit(
    spark, awkward_dir, awkward_rows, tmp_path
):
    results_by_model = collect_rows_by_key(
        queries.retrain_and_promote(spark, awkward_dir, str(tmp_path)), "model_name"
    )
    assert results_by_model.keys() == {"served", "logistic_regression", "random_forest"}
    assert results_by_model["random_forest"]["test_size"] == len(awkward_rows["cohort"])


def test_end_to_end_forest_training_stays_within_memory_limit(
    spark, awkward_dir, tmp_path
):
    responses = collect_rows_by_key(
        landed_files_to_served_scores(spark, awkward_dir, str(tmp_path)), "request_id"
    )
    assert responses and all(0 <= row["probability"] <= 1 for row in responses.values())
