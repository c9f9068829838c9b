"""Test chunk-based exact deduplication against grouping by full text."""

import hashlib
from collections import Counter

import pytest

from riskloom.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from riskloom.llm.plain_sql import EXACT_DUPLICATE_GROUPS_SQL
from riskloom.llm.queries import exact_copy_groups
from tests.llm.support import (
    ascii_lower,
    assert_matches_sql,
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

SENTENCES = [f"{generate_text(seed, 6)}." for seed in range(200)]
TEXTS = [
    "Abc",
    "aBC",
    "École",
    "école",
    "ÉCOLE",
    "a.b.",
    "b.a.",
    "a.b",
    "a..b",
    ".",
    "\n",
    "".join(SENTENCES),
]


@pytest.mark.parametrize("settings", [{}, {"sentences_per_chunk": 1, "hash_bits": 1}])
def test_groups_are_exact_despite_chunk_hash_collisions(spark, settings):
    rows = [
        *make_documents([*TEXTS, TEXTS[-1].upper(), "".join(reversed(SENTENCES))]),
        *make_edge_case_rows(),
    ]
    results = find_exact_duplicates(
        documents(spark, rows, clashing=True), **settings
    ).collect()

    def compute_expected(row):
        ids = [
            other["doc_id"]
            for other in rows
            if ascii_lower(other["text"]) == ascii_lower(row["text"])
        ]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        return (
            row["doc_id"],
            keep_id,
            len(ids),
            hashlib.sha256(ascii_lower(row["text"]).encode()).hexdigest(),
        )

    actual = Counter(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in results
    )
    assert actual == Counter(map(compute_expected, rows))
    assert sorted(row.text_sha256 for row in results if row.kept) == sorted(
        {row.text_sha256 for row in results}
    )
    assert all(row.doc_id == row.keep_id for row in results if row.kept)


def test_insertion_changes_only_the_containing_chunk(spark):
    rows = make_documents(["".join(SENTENCES), "A new beginning " + "".join(SENTENCES)])
    first, second = (
        row.recipe for row in find_exact_duplicates(documents(spark, rows)).collect()
    )
    assert len(first) > 5 and first[0] != second[0] and first[1:] == second[1:]


def test_deduplication_preserves_columns_and_breaks_ties(spark):
    rows = [
        *make_documents(["a", "A", "b"], source="y"),
        {"doc_id": 2, "text": "b", "source": "x"},
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text", "source").collect()) == [
        (1, "A", "y"),
        (2, "b", "x"),
    ]


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_copy_groups(spark, sample_dir), EXACT_DUPLICATE_GROUPS_SQL, sample_dir
    )
