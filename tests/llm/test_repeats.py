"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.queries import repeated_passages
from riskloom.llm.repeats import remove_duplicate_substrings
from riskloom.llm.suffixes import longest_previous_factors, sort_strings
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_repeat_removal(rows, window, keep_first):
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    seen = set()
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            substring = text[pos : pos + window]
            if counts[hash(substring)] > 1:
                if substring in seen or not keep_first:
                    removal_mask[pos : pos + window] = b"\1" * window
                seen.add(substring)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield {
            "doc_id": row["doc_id"],
            "removed_spans": spans,
            "kept_bytes": kept_bytes,
        }


def found(docs, **options):
    return collect_rows(
        remove_duplicate_substrings(docs, **options).select(
            "doc_id", "removed_spans", "kept_bytes"
        )
    )


def make_overlapping_texts(window):
    """Build texts with shared substrings just under and over the window size, periodic patterns and null bytes."""
    rng = random.Random(window)
    source = "".join(rng.choices("ab\0é", k=8 * window))
    texts = [
        "ab" * 3 * window,
        "c" * (window + 1),
        "d" * window,
        source[: window // 2],
        source[window // 2 : window],
    ]
    for _ in range(60):
        slices = [
            (rng.randrange(len(source)), rng.randint(window // 2, 2 * window))
            for _ in range(rng.randint(1, 4))
        ]
        texts.append(
            "".join(
                source[pos : pos + size]
                + generate_text(rng.random(), rng.randint(0, 9))
                for pos, size in slices
            )
        )
    return [*texts, texts[-1]]


@settings(deadline=None, database=None)
@given(st.text("a\0b", min_size=1, max_size=30))
def test_longest_previous_factors_match_brute_force(text):
    starts = np.arange(len(text))
    suffix_array, lcp = sort_strings(
        np.frombuffer(text.encode(), np.uint8), starts, len(text) - starts, 0 * starts
    )
    expected = [
        max(
            (
                n
                for n in range(1, len(text) - pos + 1)
                if text.find(text[pos : pos + n]) < pos
            ),
            default=0,
        )
        for pos in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize(
    ("window", "keep_first", "crowded_anchor"),
    [(200, True, 5000), (200, False, 2), (17, False, 5000), (50, True, 3)],
)
def test_overlapping_duplicates_match_reference(
    spark, window, keep_first, crowded_anchor
):
    rows = make_documents(make_overlapping_texts(window))
    actual = found(
        documents(spark, rows),
        min_bytes=window,
        keep_first=keep_first,
        crowded_anchor=crowded_anchor,
    )
    assert_same_rows(actual, list(reference_repeat_removal(rows, window, keep_first)))


def test_edge_case_rows_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        {"doc_id": 1, "text": generate_text("long", 30_000)[32_500:70_000]},
    ]
    actual = found(documents(spark, rows, clashing=True), keep_first=False)
    assert_same_rows(actual, list(reference_repeat_removal(rows, 200, False)))


def test_null_id_sorts_first_and_partial_utf8_character_is_replaced(spark):
    passage = generate_text(1, 10)
    rows = [
        {"doc_id": -5, "text": f"{passage}è!"},
        {"doc_id": None, "text": f"{passage}é"},
    ]
    deduplicated = (
        remove_duplicate_substrings(documents(spark, rows), min_bytes=20)
        .select("doc_id", "kept_text")
        .collect()
    )
    assert dict(deduplicated) == {None: f"{passage}é", -5: "�!"}


def test_empty_input(spark):
    assert found(documents(spark, [])) == []


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(sample_documents[row["doc_id"]]["text"].encode()),
            "n_removed": sum(
                span["end"] - span["start"] for span in row["removed_spans"]
            ),
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": hashlib.sha256(row["kept_bytes"]).hexdigest(),
        }
        for row in reference_repeat_removal(sample_documents.values(), 200, False)
    ]
    assert_same_rows(collect_rows(repeated_passages(spark, sample_dir)), expected)
