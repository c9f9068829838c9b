"""Test fingerprint similarity estimates against the exact generalised Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from riskloom.llm import fingerprints
from riskloom.llm.fingerprints import (
    fingerprint_texts,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def generalised_jaccard(first, second):
    a, b = (
        Counter({word: 1 + math.log(n) for word, n in Counter(text.split()).items()})
        for text in (first, second)
    )
    return (a & b).total() / (a | b).total()


def test_sample_collision_rate_approximates_jaccard_similarity(spark):
    pairs = [
        ("a b c", "a b c"),
        ("a b c", "d e f"),
        ("a", "a " * 20),
        ("a " * 50 + "b", "a " + "b " * 7),
        (generate_text(1, 400), f"{generate_text(1, 300)} {generate_text(2, 100)}"),
        (generate_text(3, 200), f"{generate_text(3, 200)} " * 3),
    ]
    docs = documents(spark, make_documents(text for pair in pairs for text in pair))
    fingerprints_by_id = dict(
        fingerprint_texts(docs, ["doc_id"], samples=4000).collect()
    )
    estimates = (
        estimate_similarity(
            lit(fingerprints_by_id[2 * i]), lit(fingerprints_by_id[2 * i + 1])
        )
        for i in range(len(pairs))
    )
    expected = [generalised_jaccard(*pair) for pair in pairs]
    assert list(spark.range(1).select(*estimates).first()) == pytest.approx(
        expected, abs=0.03
    )


def test_horizon_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = documents(
        spark,
        make_documents(generate_text(size, size, "abc") for size in (1, 30, 500, 5000)),
    )
    with_pruning = dict(fingerprint_texts(docs, ["doc_id"]).collect())
    monkeypatch.setattr(fingerprints, "HORIZON", math.inf)
    assert dict(fingerprint_texts(docs, ["doc_id"]).collect()) == with_pruning


def test_edge_case_fingerprints_depend_only_on_words(spark):
    rows = [*make_edge_case_rows(), *make_documents(["One two", "two\tONE "])]
    results = with_fingerprints(documents(spark, rows, clashing=True)).collect()
    assert len(results) == len(rows) and all(
        len(row.fingerprint) == 256 for row in results
    )
    pairs = {
        (frozenset((row.text or "").lower().split()), row.fingerprint)
        for row in results
    }
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in results})


def test_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).count() == 0
