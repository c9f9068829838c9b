"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All n-grams are counted without pruning, so the filter grows with the corpus. It is built in shards of bounded size and
broadcast to the executors if its measured size is within the broadcast threshold. Otherwise it stays distributed and
lookups are routed to its shards. Both strategies produce the same scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from riskloom.errors import SettingsError
from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    pack_binary,
    slices,
    small_batches,
    count_values,
    unpack_binary,
    hash_words,
)
from riskloom.llm.bloom import (
    build_filter,
    estimate_counts,
    probe_filter,
    assign_shards,
    compute_tags,
)
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    assign_random_groups,
    text_bytes,
    total_bytes,
    with_struct_fields,
)
from riskloom.llm.scratch import materialize

SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
LOOKUP_REQUEST_SCHEMA = "group bigint, shard bigint, words binary, tags binary"
LOOKUP_RESPONSE_SCHEMA = (
    "group bigint, shard bigint, word_levels binary, tag_levels binary, exact binary"
)
END_TOKEN = GOLDEN_GAMMA
# The lowest bit of a key distinguishes unigrams from higher-order n-grams.
WORD_BIT = np.uint64(1)
SCORING_BYTES = 2**20


class Smoothing(NamedTuple):
    """Interpolation parameters: a context seen ``c`` times gets weight ``trust * c / (c + prior)`` against the lower order."""

    trust: float = 0.6
    prior: float = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram model. Each row of ``shards`` holds a Bloom filter and exact word counts for the baseline."""

    shards: DataFrame
    n_shards: int
    shard_bytes: int
    size: int
    order: int
    tokens: int
    vocabulary: int

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        broadcast_bytes: int = 2**28,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the full text, interpolated down to add-one smoothed unigrams.

        Also adds ``n_tokens``, ``n_known`` and ``base_score``, which uses only exact unigram counts with add-one
        smoothing. Existing columns with these names are replaced. A null or blank text is scored as just the end token.
        Scores depend only on the text, regardless of ids or duplicate rows. Empty input returns an empty DataFrame.
        """
        scorer = _Scorer(self.order, self.tokens + self.vocabulary + 1, smoothing)
        if self.size <= broadcast_bytes:
            return self._score_by_broadcast(docs, scorer)
        return join_annotations(
            docs,
            materialize(
                self._score_by_routing(docs, scorer).dropDuplicates([DOCUMENT_KEY])
            ),
        )

    def _score_by_broadcast(self, docs: DataFrame, scorer: "_Scorer") -> DataFrame:
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(
            _concat_shards(self.shards.toLocalIterator(), self.n_shards)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            score_chunks = []
            for row_slice in slices(texts, SCORING_BYTES):
                ngrams, lengths = _hash_ngrams(texts[row_slice], scorer.order)
                keys, key_indices = np.unique(ngrams, return_inverse=True)
                score_chunks.append(
                    scorer.score(
                        key_indices,
                        lengths,
                        *_lookup_keys(broadcast_shards.value, keys)
                    ).to_struct_array()
                )
            return pa.concat_arrays(score_chunks)

        return with_struct_fields(
            docs, arrow_udf(score_texts, SCORE_SCHEMA)(text_bytes())
        )

    def _score_by_routing(self, docs: DataFrame, scorer: "_Scorer") -> DataFrame:
        """Score by routing lookups to shards, deduplicating keys per group of texts to avoid skew from frequent words.

        Higher-order n-grams are sent as tags. Only unigrams need the full key and receive an exact count.
        """
        n_shards = self.n_shards

        def build_requests(group: pa.Table) -> pa.Table:
            keys, _ = count_values(
                _hash_ngrams(group["bytes"].combine_chunks(), scorer.order)[0]
            )
            key_shards = assign_shards(keys, n_shards)
            is_word = keys & WORD_BIT > 0
            shard_ids, keys_per_shard = count_values(key_shards)
            word_offsets = counts_to_offsets(is_word)[counts_to_offsets(keys_per_shard)]
            return pa.table(
                {
                    "group": np.full(len(shard_ids), group["group"][0].as_py()),
                    "shard": shard_ids,
                    "words": pack_binary(keys[is_word], word_offsets),
                    "tags": pack_binary(
                        compute_tags(keys[~is_word]),
                        counts_to_offsets(keys_per_shard) - word_offsets,
                    ),
                }
            )

        def score_group(group: pa.Table, responses: pa.Table) -> pa.Table:
            ngrams, lengths = _hash_ngrams(
                group["bytes"].combine_chunks(), scorer.order
            )
            keys, key_indices = np.unique(ngrams, return_inverse=True)
            responses = responses.sort_by("shard")
            is_word = keys & WORD_BIT > 0
            levels = np.zeros(len(keys), np.uint8)
            exact_counts = np.zeros(len(keys), np.int64)
            levels[is_word] = unpack_binary(responses["word_levels"], np.uint8)
            levels[~is_word] = unpack_binary(responses["tag_levels"], np.uint8)
            exact_counts[is_word] = unpack_binary(responses["exact"], np.int64)
            return pa.table(
                scorer.score(key_indices, lengths, levels, exact_counts)
            ).append_column(DOCUMENT_KEY, group[DOCUMENT_KEY])

        docs_with_group = assign_random_groups(docs, self.shard_bytes // 2)
        groups = docs_with_group.groupBy("group")
        output_schema = StructType.fromDDL(SCORE_SCHEMA).add(
            docs_with_group.schema[DOCUMENT_KEY]
        )
        requests = groups.applyInArrow(build_requests, LOOKUP_REQUEST_SCHEMA)
        responses = (
            requests.groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
            .applyInArrow(_serve_lookup_requests, LOOKUP_RESPONSE_SCHEMA)
        )
        return groups.cogroup(responses.groupBy("group")).applyInArrow(
            score_group, output_schema
        )


def fit_language_model(
    docs: DataFrame, order: int = 2, shard_bytes: int = 2**23
) -> LanguageModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens, with one shard per ``shard_bytes`` of text.

    Texts are split on ASCII whitespace, ASCII-lowercased and hashed to 64-bit tokens, with one end token appended per
    text. Duplicate rows are counted each time. Empty input gives a model in which every token is unknown and has
    probability 1.
    """
    if order < 1:
        raise SettingsError("The order of a language model must be at least 1.")
    n_shards = max(1, math.ceil(total_bytes(docs) / shard_bytes))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, shard_bytes):
            texts = batch["bytes"]
            keys, counts = count_values(
                np.hstack(
                    [
                        _hash_ngrams(texts[row_slice], order)[0]
                        for row_slice in slices(texts)
                    ]
                )
            )
            shard_ids, keys_per_shard = count_values(assign_shards(keys, n_shards))
            offsets = counts_to_offsets(keys_per_shard)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "keys": pack_binary(keys, offsets),
                    "counts": pack_binary(counts.astype(np.uint32), offsets),
                }
            )

    partial_counts = docs.select(text_bytes().alias("bytes")).mapInArrow(
        count_partition, "shard bigint, keys binary, counts binary"
    )
    schema = "shard bigint, filter binary, words binary, counts binary, size bigint, tokens bigint, vocabulary bigint"
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(_build_shard, schema)
    )
    size_bytes, n_tokens, vocab_size = (
        total or 0
        for total in shards.groupBy().sum("size", "tokens", "vocabulary").first()
    )
    return LanguageModel(
        shards, n_shards, shard_bytes, size_bytes, order, n_tokens, vocab_size
    )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one row per order) and the token count of each text.

    The end token doubles as a start token, so the first word of each text has a context.
    """
    word_hashes, words_per_text = hash_words(texts)
    tokens = np.insert(word_hashes, np.cumsum(words_per_text), END_TOKEN) | WORD_BIT
    ngrams = [tokens]
    for _ in range(order - 1):
        context = np.roll(ngrams[-1], 1)
        context[counts_to_offsets(words_per_text + 1)[:-1]] = (
            END_TOKEN if len(ngrams) == 1 else len(ngrams)
        )
        ngrams.append(mix64(context * GOLDEN_GAMMA + (tokens >> 1)) & ~WORD_BIT)
    return np.stack(ngrams), words_per_text + 1


def _build_shard(parts: pa.Table) -> pa.Table:
    keys, key_indices = np.unique(
        unpack_binary(parts["keys"], np.uint64), return_inverse=True
    )
    counts = np.bincount(key_indices, unpack_binary(parts["counts"], np.uint32)).astype(
        np.int64
    )
    is_word = keys & WORD_BIT > 0
    arrays = {
        "filter": build_filter(keys, counts),
        "words": keys[is_word],
        "counts": counts[is_word],
    }
    size_bytes = sum(array.nbytes for array in arrays.values())
    row = {"shard": parts["shard"][0].as_py()} | {
        name: array.tobytes() for name, array in arrays.items()
    }
    return pa.Table.from_pylist(
        [
            row
            | {
                "size": size_bytes,
                "tokens": counts[is_word].sum(),
                "vocabulary": is_word.sum(),
            }
        ]
    )


def _concat_shards(shards: Iterable, n_shards: int) -> tuple:
    """Concatenate shards and return the filters, their (offset, length) extents, the sorted word keys and their counts.

    The first 8 bytes are an empty filter for shards without keys. The last word key is a sentinel for binary search.
    """
    filters = bytearray(8)
    extents = np.tile([0, 1], (n_shards, 1))
    words = [b""] * n_shards + [b"\xff" * 8]
    counts = [b""] * n_shards + [bytes(8)]
    for shard in shards:
        shard_id = shard["shard"]
        extents[shard_id] = len(filters) // 8, len(shard["filter"]) // 8
        filters += shard["filter"]
        words[shard_id], counts[shard_id] = shard["words"], shard["counts"]
    return filters, extents, b"".join(words), b"".join(counts)


def _lookup_keys(shard_data: tuple, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter level and, for unigrams, its exact count."""
    filters, extents, words, counts = shard_data
    words = np.frombuffer(words, np.uint64)
    counts = np.frombuffer(counts, np.int64)
    key_shards = assign_shards(keys, len(extents))
    levels = probe_filter(
        np.frombuffer(filters, np.uint64),
        extents[key_shards, 0],
        extents[key_shards, 1],
        keys,
    )
    word_indices = np.flatnonzero(keys & WORD_BIT)
    vocab_indices = np.searchsorted(words, keys[word_indices])
    exact_counts = np.zeros(len(keys), np.int64)
    exact_counts[word_indices] = np.where(
        words[vocab_indices] == keys[word_indices], counts[vocab_indices], 0
    )
    return levels, exact_counts


def _serve_lookup_requests(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up the requested keys in one shard and return one response row per requesting group."""
    shard_data = _concat_shards(({**row, "shard": 0} for row in shard.to_pylist()), 1)
    word_levels, exact_counts = _lookup_keys(
        shard_data, unpack_binary(questions["words"], np.uint64)
    )
    tag_levels, _ = _lookup_keys(
        shard_data, unpack_binary(questions["tags"], np.uint32).astype(np.uint64)
    )
    word_offsets = counts_to_offsets(
        pc.binary_length(questions["words"]).to_numpy() // 8
    )
    tag_offsets = counts_to_offsets(pc.binary_length(questions["tags"]).to_numpy() // 4)
    return pa.table(
        {
            "group": questions["group"],
            "shard": questions["shard"],
            "word_levels": pack_binary(word_levels, word_offsets),
            "tag_levels": pack_binary(tag_levels, tag_offsets),
            "exact": pack_binary(exact_counts, word_offsets),
        }
    )


class _Scorer(NamedTuple):
    """Computes scores from n-gram counts. ``outcomes`` is the denominator of the add-one unigram probabilities."""

    order: int
    outcomes: int
    smoothing: Smoothing

    def score(
        self,
        key_indices: np.ndarray,
        lengths: np.ndarray,
        levels: np.ndarray,
        exact_counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Score each text. ``key_indices`` maps each (order, token) to the lookup result for the n-gram ending there."""
        text_starts = counts_to_offsets(lengths)[:-1]
        ngram_counts = estimate_counts(levels[key_indices[0]])
        word_counts = exact_counts[key_indices[0]]
        probs = np.minimum((ngram_counts + 1) / self.outcomes, 1)
        for order in range(1, self.order):
            context_counts = np.roll(ngram_counts, 1)
            if order > 1:
                context_counts[text_starts] = 0
            # An n-gram cannot be more frequent than its prefix or suffix; this cap removes most Bloom filter false positives.
            ngram_counts = np.minimum(
                estimate_counts(levels[key_indices[order]]),
                np.minimum(context_counts, ngram_counts),
            )
            weight_per_count = self.smoothing.trust / (
                context_counts + self.smoothing.prior
            )
            probs = (
                weight_per_count * ngram_counts
                + (1 - weight_per_count * context_counts) * probs
            )
        token_metrics = {
            "n_known": (word_counts > 0).astype(np.int64),
            "base_score": np.log10((word_counts + 1) / self.outcomes),
            "score": np.log10(probs),
        }
        text_metrics = {
            name: np.add.reduceat(values, text_starts)
            for name, values in token_metrics.items()
        }
        return pa.record_batch({"n_tokens": lengths, **text_metrics})
