"""Tests for toxic passage detection, using a brute-force reference and held-out accuracy. The insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import fit_toxicity_model, find_maximal_segments
from riskloom.runtime import create_local_dataframe
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows_by_key, pairwise_auc

INSULTS = ["zorch", "blarg", "snerd"]


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def reference_segments(scores, start, end):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    if not candidates or max(candidates)[0] <= 0:
        return []
    score, _, a, b = max(candidates)
    return [
        *reference_segments(scores, start, a),
        (a, b, score),
        *reference_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            [generate_text(n, 60, "abc"), *rng.choices(INSULTS, k=3 * (n % 5 == 0))]
        )
        for n in range(300)
    ]
    near_duplicates = [
        f"{generate_text('copied', 50, 'xyz')} zorch {i}" for i in range(100)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(400)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (1000, 0),
        (1001, 0),
        (1100, 0),
        (99_999, 1),
    ]
    docs = documents(
        spark,
        [*make_documents(texts + near_duplicates), *make_edge_case_rows()],
        clashing=True,
    )
    return fit_toxicity_model(docs, make_labels_df(spark, labels), rows_per_class=200)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 4]), max_size=25))
def test_maximal_segments_match_reference(scores):
    positions = [pos for pos, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[pos] for pos in positions], -1
    ) == reference_segments(scores, 0, len(scores))


def test_locates_each_toxic_passage_in_long_text(spark, model):
    clean_text = generate_text("calm", 5000, "abc")
    scored = model.score(
        documents(
            spark,
            make_documents(
                [f"{clean_text} zorch a BLARG,snerd {clean_text} blarg zorch snerd!"]
            ),
        )
    ).first()
    assert [(passage.start, passage.end) for passage in scored.passages] == [
        (5000, 5004),
        (10_004, 10_007),
    ]
    assert scored.score > 0.9


def test_edge_case_rows_and_clean_text_from_toxic_near_duplicates_score_low(
    spark, model
):
    rows = [
        *make_edge_case_rows(),
        *make_documents([generate_text("copied", 50, "xyz")]),
    ]
    scored = model.score(documents(spark, rows, clashing=True)).collect()
    assert len(scored) == len(rows) and all(
        0 < row.score < 0.1 and not row.passages for row in scored
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = documents(spark, make_documents(["zorch", None]))
    model = fit_toxicity_model(docs, make_labels_df(spark, labels))
    assert all(row.score < 0.5 for row in model.score(docs).collect())
    assert model.score(documents(spark, [])).collect() == []


def test_sample_corpus_held_out_accuracy_and_auc(spark, sample_dir, sample_documents):
    scored = collect_rows_by_key(toxicity_scores(spark, sample_dir), "doc_id")
    assert scored.keys() == sample_documents.keys()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [
        label | scored[label["doc_id"]]
        for label in labels
        if scored[label["doc_id"]]["held_out"]
    ]
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) > 0.93
    assert (
        pairwise_auc(
            [row["toxic"] for row in held_out], [row["score"] for row in held_out]
        )
        > 0.8
    )
