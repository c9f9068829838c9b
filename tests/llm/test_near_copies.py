"""Test the Jaccard similarity join and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.near_copies import JaccardJoin
from riskloom.llm.plain_sql import NEAR_DUPLICATE_GROUPS_SQL
from riskloom.llm.queries import near_copy_groups
from riskloom.llm.scratch import ScratchDirectory
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def shingle_sets(rows, shingle_size):
    word_lists = [split_words(row["text"]) for row in rows]
    return [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(bool(words), len(words) - shingle_size + 1))
        }
        for words in word_lists
    ]


def reference_similar_pairs(sets, threshold_percent):
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            yield a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])


def reference_components(rows, shingle_size, threshold_percent):
    sets, labels = shingle_sets(rows, shingle_size), list(range(len(rows)))
    for a, b, _ in reference_similar_pairs(sets, threshold_percent):
        old_label, new_label = labels[a], labels[b]
        labels = [new_label if label == old_label else label for label in labels]
    for row, shingles, row_label in zip(rows, sets, labels):
        ids = [
            other["doc_id"] for other, label in zip(rows, labels) if label == row_label
        ]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield dict(
            zip(RESULT_COLUMNS, (row["doc_id"], len(shingles), min_id, len(ids)))
        )


def make_near_duplicate_clusters():
    """Yield a large cluster near the similarity threshold, a sliding-window chain, and texts with a shared prefix."""
    rng = random.Random(1)
    base_words = generate_text("base", 80).split()
    chain_words = generate_text("river", 200).split()
    for i in range(120):
        edited_words = list(base_words)
        for _ in range(rng.randint(1, 3)):
            edited_words[rng.randrange(len(base_words))] = (
                f"edit{rng.randrange(3) if i % 2 else i}"
            )
        yield " ".join(edited_words)
    yield from (
        " ".join(chain_words[start : start + 100])
        for start in rng.sample(range(0, 100, 4), 22)
    )
    yield from (
        f"{generate_text('shared', 40)} {generate_text(i, i)}" for i in range(15)
    )
    yield from (
        "one",
        "ONE",
        " one\t",
        "one two",
        "two one",
        "É",
        "a a a a",
        "a a a a a a a",
    )


@pytest.mark.parametrize("join", [JaccardJoin(3, 90), JaccardJoin(5, 80, orders=2)])
def test_groups_match_reference_on_clusters_and_edge_cases(spark, join):
    rows = [*make_documents(make_near_duplicate_clusters()), *make_edge_case_rows()]
    grouped_df = join.group(documents(spark, rows, clashing=True))
    assert_same_rows(
        collect_rows(grouped_df.select(*RESULT_COLUMNS)),
        list(reference_components(rows, join.words, join.percent)),
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    texts = list(dict.fromkeys(make_near_duplicate_clusters()))
    actual = (
        JaccardJoin(3, 85).links(documents(spark, make_documents(texts * 2))).collect()
    )
    assert sorted(actual) == list(
        reference_similar_pairs(shingle_sets(make_documents(texts), 3), 85)
    )


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    texts = ["a b c d", "a b c d e", "f g h", "f g h i", "", None]
    rows = [
        *make_documents(texts),
        *make_documents(texts[:1]),
        {"doc_id": None, "text": "A B C D"},
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = JaccardJoin(words=1, percent=80).drop_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 4, 5]


def test_empty_input(spark):
    assert JaccardJoin().group(documents(spark, [])).count() == 0


def test_connected_components_on_long_chain_and_large_star_graphs(spark):
    chain_edges = spark.range(60).selectExpr("id AS left", "id + 1 AS right")
    with ScratchDirectory(spark) as scratch:
        edges = chain_edges.union(spark.range(100, 5000).selectExpr("id", "9999"))
        labels = dict(connected_components(edges, scratch).collect())
    assert len(labels) == 61 + 4901
    assert all(
        label == labels[0 if node <= 60 else 9999] for node, label in labels.items()
    )
    assert labels[0] != labels[9999]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_copy_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )
