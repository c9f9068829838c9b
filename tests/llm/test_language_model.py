"""Test the Bloom filter language model against a reference model with exact n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.arrays import mix64
from riskloom.llm.bloom import build_filter, probe_filter
from riskloom.llm.language_model import Smoothing, fit_language_model
from riskloom.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows_by_key, collect_rows

END_TOKEN = " "
RESULT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def iter_ngrams(text, order):
    tokens = [END_TOKEN, *split_words(text), END_TOKEN]
    for end in range(2, len(tokens) + 1):
        yield [
            tuple(tokens[end - size : end]) for size in range(1, min(order, end) + 1)
        ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram
            for text in texts
            for ngrams in iter_ngrams(text, order)
            for ngram in ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.outcomes = sum(unigram_counts) + len(unigram_counts) + 1

    def quantised(self, ngram):
        lower_bound = 2 ** self.counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def base_score(self, text):
        return sum(
            math.log10((self.counts[unigram] + 1) / self.outcomes)
            for (unigram,) in iter_ngrams(text, 1)
        )

    def score(self, text):
        total, (weight, prior) = 0.0, Smoothing()
        for unigram, *higher_order_ngrams in iter_ngrams(text, self.order):
            probability = (self.quantised(unigram) + 1) / self.outcomes
            for ngram in higher_order_ngrams:
                context_count = self.quantised(ngram[:-1])
                probability += (
                    weight
                    * (self.quantised(ngram) - context_count * probability)
                    / (context_count + prior)
                )
            total += math.log10(probability)
        return total


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = mix64(np.arange(1, 100_001, dtype=np.uint64))
    counts = np.concatenate((50_000 // np.arange(1, 50_001), np.zeros(50_000, int)))
    bloom_filter = build_filter(keys[counts > 0], counts[counts > 0])
    levels = probe_filter(
        bloom_filter,
        np.zeros(len(keys), int),
        np.full(len(keys), len(bloom_filter)),
        keys,
    )
    errors = levels - np.array([int(count).bit_length() for count in counts])
    assert errors.min() == 0 and np.mean(errors > 0) < 0.02


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    train_rows = [
        *make_documents(generate_text(seed, 80, "ab") for seed in range(40)),
        *make_edge_case_rows(),
    ]
    model = fit_language_model(
        documents(spark, train_rows, clashing=True), order, shard_bytes=5000
    )
    rows = [*train_rows, {"doc_id": 77, "text": generate_text("unseen", 300, "abc")}]
    docs = documents(spark, rows, clashing=True)
    broadcast_df = model.score(docs)
    reference = ReferenceModel([row["text"] for row in train_rows], order)
    assert model.tokens == reference.tokens and broadcast_df.count() == len(rows)
    for row in broadcast_df.collect():
        in_vocabulary = [
            reference.counts[unigram] > 0 for (unigram,) in iter_ngrams(row.text, 1)
        ]
        assert (row.n_tokens, row.n_known) == (len(in_vocabulary), sum(in_vocabulary))
        assert row.base_score == pytest.approx(reference.base_score(row.text))
        assert row.score == pytest.approx(reference.score(row.text), rel=0.02, abs=0.4)
    shuffle_df = model.score(docs, broadcast_bytes=0)
    assert_same_rows(
        collect_rows(shuffle_df.select(*RESULT_COLUMNS)),
        collect_rows(broadcast_df.select(*RESULT_COLUMNS)),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_empty_training_set(spark, broadcast_bytes):
    model = fit_language_model(documents(spark, []))
    scored_df = model.score(
        documents(spark, make_documents(["a b"])), broadcast_bytes=broadcast_bytes
    )
    assert scored_df.select(*RESULT_COLUMNS).collect() == [(0, 3, 0, 0.0, 0.0)]
    assert (
        model.score(documents(spark, []), broadcast_bytes=broadcast_bytes).collect()
        == []
    )


def test_sample_corpus_matches_reference_and_beats_unigram_baseline(
    spark, sample_dir, sample_documents
):
    texts = {doc_id: row["text"] for doc_id, row in sample_documents.items()}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 7 != 2],
        1,
    )
    scores_by_id = collect_rows_by_key(
        language_model_scores(spark, sample_dir), "doc_id"
    )
    assert {row["train_tokens"] for row in scores_by_id.values()} == {reference.tokens}
    assert all(
        scores_by_id[doc_id]["base_score"] == pytest.approx(reference.base_score(text))
        for doc_id, text in texts.items()
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in scores_by_id.values()
            if row["held_out"]
        )
        > 0
    )
