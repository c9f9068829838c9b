"""Test source mixing against a reference implementation that allocates the budget iteratively."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from riskloom.llm.queries import source_mix, plan_standard_mix
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.get("source")] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_balanced(plan, rows, tolerance):
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
        for row in plan
    )
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=tolerance
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-200 < row["rate"] < 2 and row["size"]
        ]
        assert np.allclose(tilts, tilts[:1])


def test_plan_is_balanced_and_order_independent_with_skew_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["Zebra", "ähnlich", "", "web", "b"] * 90 + [None] * 600
    rows = [
        {"doc_id": doc_id, "source": source, "text": "w " * rng.randint(1, 300)}
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        *make_edge_case_rows(5000),
        *[rows[0]] * 200,
        {"doc_id": 7000, "source": "blank", "text": None},
    ]
    plan = collect_rows(plan_standard_mix(documents(spark, rows, clashing=True)))
    assert_balanced(plan, rows, tolerance=0.002)
    assert_same_rows(
        collect_rows(plan_standard_mix(documents(spark, rows[::-1]).repartition(5))),
        plan,
    )


def test_apply_mix_downsamples_and_upsamples_whole_rows(spark):
    rows = [
        row
        for source in ("a", "b", None)
        for row in make_documents(["one two"] * 10, source=source)
    ]
    docs = documents(spark, rows, clashing=True)
    mixed_df = apply_mix(
        docs, plan_mix(docs, named_weights({"a": 5, None: 1}), max_copies=3)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 25, None: 5}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_or_empty_texts(spark, texts):
    plan = plan_mix(documents(spark, make_documents(texts)), cyclic_weights([1]))
    assert plan.select("target", "taken").collect() == [(0, 0)] * len(texts)


def test_sample_corpus_mix_is_balanced(spark, sample_dir, sample_documents):
    assert_balanced(
        collect_rows(source_mix(spark, sample_dir)),
        sample_documents.values(),
        tolerance=0.01,
    )
