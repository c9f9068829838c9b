"""Toxic passage detection using maximal-scoring segments of word log-odds.

Words associated with toxic documents are scored by their log-odds under a Dirichlet prior; all other words share a
slightly negative background score. A single pass finds every maximal segment of a text (Ruzzo and Tompa, 1999). In
clean text, the top score follows an extreme value distribution that depends on text length (Karlin and Altschul,
1990). This null distribution is fitted on clean documents and determines which passages are significant, so a text
is not flagged merely for being long.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
)

from riskloom.llm.arrays import (
    counts_to_offsets,
    flatten_binary,
    pack_binary,
    hash_shingles,
    slices,
    small_batches,
    count_values,
    hash_words,
)
from riskloom.llm.corpus import temp_column_name, text_bytes, uniform
from riskloom.llm.scratch import ScratchDirectory

SEGMENTS_TYPE = "array<struct<start: bigint, end: bigint, score: double>>"
COUNTING_BYTES = 2**23
MIN_TOXIC_TEXTS = 3
# Approximate upper bound on the probability that any word enters the lexicon by chance (family-wise error rate).
FALSE_WORD_RISK = 0.1
SIGNIFICANCE_LEVEL = 0.01
PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of sorted word hashes and scores, with a null distribution for segments and a logistic calibration.

    On average, a clean text of ``n`` words has ``n * rate * exp(-decay * s)`` segments that score at least ``s``.
    """

    words: np.ndarray
    log_odds: np.ndarray
    background: float
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and its significant ``passages``.

        Each passage has a start, end (exclusive), score and p_value. Positions count words delimited by ASCII
        whitespace and punctuation. Existing columns with these two names are overwritten. Null or blank text scores
        the same as text with no lexicon words. Every row is scored on its text alone, regardless of its id or any
        duplicates. Empty input gives empty output.
        """
        temp_name = temp_column_name()
        scan_result = col(temp_name)
        probability = 1 / (
            1 + exp(-self.intercept - self.slope * self._evidence(scan_result))
        )
        passages = F.filter(
            self._tested(scan_result),
            lambda segment: segment.p_value <= SIGNIFICANCE_LEVEL,
        )
        scanned = docs.withColumn(temp_name, self._scan(docs, text_bytes()))
        return scanned.withColumns({"score": probability, "passages": passages}).drop(
            temp_name
        )

    def _scan(self, df: DataFrame, texts: Column) -> Column:
        """Return a struct column with each text's word count and maximal segments."""
        broadcast_lexicon = df.sparkSession.sparkContext.broadcast(
            (self.words, self.log_odds)
        )
        background = self.background

        def scan_batch(texts: pa.Array) -> pa.Array:
            results = [
                row
                for rows in slices(texts)
                for row in _scan_texts(
                    texts[rows], *broadcast_lexicon.value, background
                )
            ]
            segment_type = pa.struct(
                {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
            )
            return pa.array(
                results,
                pa.struct({"words": pa.int64(), "segments": pa.list_(segment_type)}),
            )

        return arrow_udf(scan_batch, f"words bigint, segments {SEGMENTS_TYPE}")(texts)

    def _log_expected(self, scan_result: Column, score: Column) -> Column:
        return log(scan_result.words * self.rate) - self.decay * score

    def _tested(self, scan_result: Column) -> Column:
        return transform(
            scan_result.segments,
            lambda segment: segment.withField(
                "p_value", -expm1(-exp(self._log_expected(scan_result, segment.score)))
            ),
        )

    def _evidence(self, scan_result: Column) -> Column:
        """Measure the total excess of a text's segment scores over what is expected by chance at its length.

        The squared logarithm keeps chance matches near zero and dampens long toxic passages.
        """
        excess = transform(
            scan_result.segments,
            lambda segment: greatest(
                -self._log_expected(scan_result, segment.score), lit(0.0)
            ),
        )
        return log1p(aggregate(excess, lit(0.0), lambda acc, x: acc + x)) ** 2


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 50_000,
    max_words: int = 100_000,
    prior: float = 0.5,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``rows_per_class`` ids per class are sampled by hash. The lexicon holds the ``max_words`` words most
    strongly associated with toxic texts, each with pseudo-count ``prior``. Null ids and other labels are ignored,
    and an id with both labels counts as toxic. Exact and near duplicates are deduplicated so that a widely copied
    page does not bias its words' scores. If either class is missing, the lexicon is empty and all texts get the same
    score, which is below 0.5 unless only toxic labels are present.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        sampled_labels = _sample_labels(labels, rows_per_class, scratch)
        labelled = docs.select("doc_id", text_bytes().alias("bytes")).join(
            broadcast(sampled_labels), "doc_id"
        )
        minhash = arrow_udf(_compute_minhash, "bigint")("bytes")
        duplicate_groups = labelled.withColumn("family", minhash).groupBy(
            "toxic", "weight", "family"
        )
        sample = scratch.store(duplicate_groups.agg(F.min("bytes").alias("bytes")))
        model = _fit_lexicon(
            scratch.store(_count_words_by_class(sample)), max_words, prior
        )

        scanned = scratch.store(
            sample.select(
                "toxic", "weight", model._scan(sample, col("bytes")).alias("found")
            )
        )
        model = _fit_null_distribution(model, scanned.where("toxic = 0"))
        evidence = F.round(model._evidence(col("found")), 1).alias("evidence")
        histogram = scanned.groupBy(evidence, "toxic").agg(F.sum("weight")).collect()
        intercept, slope = _fit_logistic(
            *np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        return replace(model, intercept=intercept, slope=slope)


def find_maximal_segments(
    positions: Iterable[int], scores: Iterable[float], background: float
) -> list[tuple[int, int, float]]:
    """Find all maximal segments (start, end, score), given positive ``scores`` and ``background`` everywhere else.

    Each segment on the stack links to the nearest earlier one that starts at a lower cumulative score, which keeps
    the scan linear.
    """
    stack, total, cursor = [], 0.0, 0
    for position, score in zip(positions, scores):
        start, start_total = position, total + (position - cursor) * background
        total, cursor = start_total + score, position + 1
        prev_idx = len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_total:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= total:
                break
            merge_idx = prev_idx
            start, _, start_total, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, cursor, start_total, total, prev_idx))
    return [
        (start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in stack
    ]


def _hash_words_without_punctuation(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``hash_words`` with ASCII punctuation as whitespace, so punctuation cannot prevent a lexicon match."""
    data, offsets = flatten_binary(texts)
    return hash_words(
        pack_binary(
            np.frombuffer(data.tobytes().translate(PUNCTUATION_AS_SPACE), np.uint8),
            offsets,
        )
    )


def _scan_texts(
    texts: pa.Array, lexicon: np.ndarray, log_odds: np.ndarray, background: float
) -> Iterator[tuple]:
    words, counts = _hash_words_without_punctuation(texts)
    lexicon_idx = np.searchsorted(lexicon, words)
    matches = np.flatnonzero(
        (np.append(lexicon, np.uint64(0))[lexicon_idx] == words)
        & (lexicon_idx < len(lexicon))
    )
    scores = log_odds[lexicon_idx[matches]]
    starts = counts_to_offsets(counts)
    match_offsets = np.searchsorted(matches, starts).tolist()
    for count, start, first, last in zip(
        counts.tolist(), starts, match_offsets, match_offsets[1:]
    ):
        yield count, find_maximal_segments(
            (matches[first:last] - start).tolist(),
            scores[first:last].tolist(),
            background,
        )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text. Two texts collide with probability equal to their Jaccard similarity."""
    minhashes = [
        hashes.min(initial=2**63 - 1)
        for rows in slices(texts)
        for hashes in hash_shingles(texts[rows], 5)
    ]
    return pa.array(np.array(minhashes, np.int64))


def _sample_labels(
    labels: DataFrame, rows_per_class: int, scratch: ScratchDirectory
) -> DataFrame:
    """Sample at most ``rows_per_class`` ids per class, each weighted by the number of labelled ids it represents."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    deduplicated = scratch.store(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    class_counts = dict(deduplicated.groupBy("toxic").count().collect())

    def sample_class(label: int) -> DataFrame:
        weight = max(1.0, class_counts.get(label, 0) / rows_per_class)
        candidates = deduplicated.where(
            (col("toxic") == label) & (uniform("doc_id") < 2 / weight)
        )
        return (
            candidates.orderBy(uniform("doc_id"))
            .limit(rows_per_class)
            .withColumn("weight", lit(weight))
        )

    return sample_class(0).union(sample_class(1))


def _count_words_by_class(sample: DataFrame) -> DataFrame:
    """Compute each word's term frequency and document frequency per class."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, COUNTING_BYTES):
            for label in (0, 1):
                words, counts = _hash_words_without_punctuation(
                    batch["bytes"].filter(batch["toxic"].to_numpy() == label)
                )
                distinct, term_freq = count_values(words)
                _, doc_freq = count_values(
                    np.concatenate(
                        [
                            count_values(doc_words)[0]
                            for doc_words in np.split(words, np.cumsum(counts))
                        ]
                    )
                )
                labels = np.full(len(distinct), label)
                yield pa.record_batch(
                    {
                        "word": distinct.view(np.int64),
                        "toxic": labels,
                        "uses": term_freq,
                        "texts": doc_freq,
                    }
                )

    partial_counts = sample.select("toxic", "bytes").mapInArrow(
        count_words, "word bigint, toxic bigint, uses bigint, texts bigint"
    )
    indicators = {"toxic": col("toxic"), "clean": 1 - col("toxic")}
    count_exprs = {
        f"{name}_{metric}": indicator * col(metric)
        for metric in ("uses", "texts")
        for name, indicator in indicators.items()
    }
    return partial_counts.groupBy("word").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )


def _fit_lexicon(counts: DataFrame, max_words: int, prior: float) -> ToxicityModel:
    """Select words by document frequency, which no single text can dominate, and score them by term frequency."""
    totals = (
        counts.groupBy()
        .sum("toxic_uses", "clean_uses", "toxic_texts", "clean_texts")
        .first()
    )
    if not all(totals):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    toxic_term_freq, clean_term_freq, toxic_doc_freq, clean_doc_freq = totals
    toxic_share = toxic_doc_freq / (toxic_doc_freq + clean_doc_freq)
    toxic = col("toxic_texts")
    clean = col("clean_texts")
    g_terms = [
        n * log(n / (toxic + clean) / expected_share)
        for n, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    ]
    g_statistic = 2 * (g_terms[0] + coalesce(g_terms[1], lit(0.0)))
    candidates = counts.where(toxic >= MIN_TOXIC_TEXTS)
    is_significant = g_statistic >= 2 * math.log(
        (candidates.count() + 1) / FALSE_WORD_RISK
    )
    toxic_words = candidates.where(
        (toxic > toxic_share * (toxic + clean)) & is_significant
    )
    lexicon = toxic_words.orderBy(g_statistic.desc(), "word").limit(max_words).toArrow()

    def compute_log_probs(column: str, total: int) -> np.ndarray:
        """Return the log posterior mean for each lexicon word, followed by one for all other words combined."""
        term_freq = lexicon[column].to_numpy()
        # Scale pseudo-counts by class size so that a word with no evidence has zero log-odds.
        smoothed = np.append(term_freq, total - term_freq.sum()) + 2 * prior * total / (
            toxic_term_freq + clean_term_freq
        )
        return np.log(smoothed / smoothed.sum())

    log_odds = compute_log_probs("toxic_uses", toxic_term_freq) - compute_log_probs(
        "clean_uses", clean_term_freq
    )
    words = lexicon["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    order = order[log_odds[order] > 0]
    return ToxicityModel(words[order], log_odds[order], min(float(log_odds[-1]), 0.0))


def _fit_null_distribution(
    model: ToxicityModel, clean_scans: DataFrame
) -> ToxicityModel:
    """Estimate the segment rate and score decay in clean text, smoothed with one pseudo-segment."""
    score_sum = aggregate(
        "found.segments.score", lit(0.0), lambda acc, score: acc + score
    )
    totals = clean_scans.agg(
        F.sum("found.words"), F.sum(size("found.segments")), F.sum(score_sum)
    ).first()
    n_words, n_segments, total_score = (1 + (value or 0) for value in totals)
    return replace(model, rate=n_segments / n_words, decay=n_segments / total_score)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit an intercept and slope to an evidence histogram. A weak prior keeps them finite for separable classes."""
    features = np.column_stack((np.ones_like(evidence), evidence))
    prior_mean, precision = np.array([-2.0, 1.0]), 0.1
    # Use an upper bound on the Hessian of the log loss, so every step improves the fit.
    inverse_bound = np.linalg.inv(
        features.T @ (features * weights[:, None]) / 4 + precision * np.eye(2)
    )
    coefs = prior_mean
    for _ in range(10_000):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        coefs = coefs - inverse_bound @ (
            features.T @ (weights * (probs - labels)) + precision * (coefs - prior_mean)
        )
    return float(coefs[0]), float(coefs[1])
