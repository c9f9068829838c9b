"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample with
follow-the-regularised-leader (FTRL; McMahan et al., 2013): in each epoch, every shard trains from the same state and
Spark averages the updates. Part of the sample is held out for temperature calibration.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, pmod

from riskloom.llm.arrays import counts_to_offsets, slices, small_batches, count_values
from riskloom.llm.corpus import (
    document_key,
    temp_column_name,
    text_bytes,
    uniform,
    text_or_empty,
    with_struct_fields,
)
from riskloom.llm.scratch import ScratchDirectory, limit_arrow_batch_size, materialize
from riskloom.runtime import collect_bounded

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
MAX_LANGUAGES = 256
SHARD_ROWS = 1000
CALIBRATION_SHARE = 0.15
TEMPERATURES = np.geomspace(1 / 64, 16, 81)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with per-coordinate learning rates ``alpha / (beta + sqrt(squared gradients))`` and elastic-net penalties."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted and squared gradient sums. Adjusted sums within ``l1`` give exactly zero."""
        adjusted_sums, squared_sums = state
        thresholded = np.maximum(np.abs(adjusted_sums) - self.l1, 0)
        return (
            -np.sign(adjusted_sums)
            * thresholded
            / ((self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        active_state = state[:, features]
        weights = self.weights(active_state)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        squared_sums = active_state[1] + gradient**2
        state[0, features] = (
            active_state[0]
            + gradient
            - (np.sqrt(squared_sums) - np.sqrt(active_state[1])) / self.alpha * weights
        )
        state[1, features] = squared_sums


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its size is bounded by ``NUM_FEATURES`` times ``MAX_LANGUAGES``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its probability ``score``, using the full text as the only input.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken by language name. Rows are classified independently. Empty input returns an empty DataFrame.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.weights / self.temperature)
        )
        class_names = pa.array([*self.languages, UNDETERMINED])

        def classify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            probs = np.zeros((len(texts), len(class_names)))
            if len(class_names) > 1:
                for row_slice in slices(texts):
                    probs[row_slice, :-1] = np.exp(
                        _log_softmax(
                            _compute_logits(texts[row_slice], *broadcast_model.value)
                        )
                    )
            predictions = np.where(
                has_letter, probs.argmax(axis=1), len(class_names) - 1
            )
            return pa.StructArray.from_arrays(
                [
                    class_names.take(predictions),
                    probs[np.arange(len(texts)), predictions],
                ],
                ["lang_pred", "score"],
            )

        classify_udf = arrow_udf(classify, "lang_pred string, score double")
        return with_struct_fields(
            docs, classify_udf(text_bytes(), text_or_empty().rlike(LETTER_PATTERN))
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows identified with at least ``min_score``, or rows containing a letter if the model has no languages."""
        if not self.languages:
            return docs.where(text_or_empty().rlike(LETTER_PATTERN))
        join_key = temp_column_name()
        is_identified = (col("score") > 0) & (col("score") >= min_score)
        with limit_arrow_batch_size(docs.sparkSession):
            rejected_keys = materialize(
                self.predict(docs)
                .where(~is_identified)
                .select(document_key().alias(join_key))
                .distinct()
            )
        return docs.join(rejected_keys, document_key() == col(join_key), "left_anti")


def fit_language_identifier(
    docs: DataFrame, sample_rows: int = 20_000, ftrl: FtrlOptimizer = FtrlOptimizer()
) -> LanguageIdentifier:
    """Fit a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    ``sample_rows`` bounds the expected number of distinct texts used to fit the weights and is split equally across
    languages. Texts are sampled by hash and deduplicated, so duplicates count once and reruns are deterministic.
    """
    labelled = docs.where(
        col("lang").isNotNull() & text_or_empty().rlike(LETTER_PATTERN)
    )
    labelled = labelled.select("lang", text_bytes().alias("bytes"))
    language_counts = sorted(
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages = [language for language, _ in language_counts]
    if not languages:
        return LanguageIdentifier(
            [], np.ones(NUM_FEATURES), np.zeros((NUM_FEATURES, 0))
        )
    idf = (
        np.log(
            (1 + sum(n_rows for _, n_rows in language_counts))
            / (1 + _count_document_frequencies(labelled))
        )
        + 1
    )

    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fraction = lit(
        [sample_rows / len(language_counts) / n_rows for _, n_rows in language_counts]
    )[label]
    sampled_texts = (
        labelled.where(uniform("bytes") < sample_fraction)
        .select(label.alias("label"), "bytes")
        .distinct()
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        sample = scratch.store(
            sampled_texts.withColumn("draw", uniform("label", "bytes"))
        )
        # Never hold out a language's highest draw, so even a language with a single text has training data.
        max_draws = [
            max_draw for _, max_draw in sample.groupBy("label").max("draw").collect()
        ]
        is_holdout = (col("draw") < CALIBRATION_SHARE) & ~col("draw").isin(max_draws)
        model = LanguageIdentifier(
            languages,
            idf,
            _fit_weights(sample.where(~is_holdout), idf, len(languages), ftrl),
        )
        return replace(
            model, temperature=_calibrate_temperature(sample.where(is_holdout), model)
        )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed character n-grams per text and return feature indices, counts and row offsets (CSR format)."""
    padded = [
        f" {text.decode(errors='replace').lower()}{' ' * MAX_NGRAM_LENGTH}"
        for text in texts.to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.where(
        (code_points < 128) & (code_points - np.uint32(97) > 25),
        np.uint32(32),
        code_points,
    )
    is_valid_start = np.ones(len(code_points), bool)
    is_valid_start[
        (
            counts_to_offsets(lengths)[1:, None] - np.arange(1, MAX_NGRAM_LENGTH + 1)
        ).ravel()
    ] = False
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    prefix_per_char = np.repeat(row_prefixes[:-1], lengths)

    ngram_hashes = np.zeros_like(code_points)
    packed_keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (
            (ngram_hashes ^ (ngram_hashes >> 15)) + np.roll(code_points, -shift)
        ) * np.uint32(0x9E3779B1)
        packed_keys.append(
            (prefix_per_char | (ngram_hashes >> (32 - FEATURE_BITS)))[is_valid_start]
        )
    unique_keys, counts = count_values(np.concatenate(packed_keys))
    return (
        (unique_keys % NUM_FEATURES).astype(np.intp),
        counts,
        np.searchsorted(unique_keys, row_prefixes),
    )


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised, sublinear TF-IDF vectors as feature indices, values and row offsets (CSR format)."""
    features, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return (
        features,
        values
        / np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
        ),
        offsets,
    )


def _compute_logits(
    texts: pa.Array, idf: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    features, values, offsets = _compute_tf_idf(texts, idf)
    return np.array(
        [
            values[start:end] @ weights.take(features[start:end], axis=0)
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _sum_to_dense_array(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the sparse (cell, amount) rows of ``parts`` into a dense array of length ``size``."""
    with limit_arrow_batch_size(parts.sparkSession):
        totals = parts.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["amount"].to_numpy(), size)


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch({"cell": indices, "amount": values.ravel()[indices]})


def _count_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(NUM_FEATURES)
        for batch in small_batches(batches):
            frequencies += np.bincount(
                _count_ngrams(batch["bytes"])[0], minlength=NUM_FEATURES
            )
        yield _to_sparse_batch(frequencies)

    return _sum_to_dense_array(
        labelled.select("bytes").mapInArrow(
            count_partition, "cell bigint, amount double"
        ),
        NUM_FEATURES,
    )


def _fit_weights(
    sample: DataFrame, idf: np.ndarray, n_languages: int, ftrl: FtrlOptimizer
) -> np.ndarray:
    n_shards = max(1, math.ceil(sample.count() / SHARD_ROWS))
    sharded = sample.withColumn(
        "shard", pmod(F.hash("draw"), lit(n_shards))
    ).repartitionById(n_shards, "shard")

    def run_epoch(state: np.ndarray) -> np.ndarray:
        broadcast_state = sample.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = broadcast_state.value.copy()
            for batch in small_batches(shard.sort_by("draw").to_batches()):
                features, values, offsets = _compute_tf_idf(batch["bytes"], idf)
                for start, end, label in zip(
                    offsets, offsets[1:], batch["label"].to_pylist()
                ):
                    ftrl.learn(
                        local_state, features[start:end], values[start:end], label
                    )
            return pa.table(_to_sparse_batch(local_state - broadcast_state.value))

        deltas = _sum_to_dense_array(
            sharded.groupBy("shard").applyInArrow(
                train_shard, "cell bigint, amount double"
            ),
            state.size,
        )
        broadcast_state.destroy()
        return state + deltas.reshape(state.shape) / n_shards

    state = np.zeros((2, NUM_FEATURES, n_languages))
    for _ in range(ftrl.epochs):
        state = run_epoch(state)
    return ftrl.weights(state)


def _calibrate_temperature(holdout: DataFrame, model: LanguageIdentifier) -> float:
    """Return the temperature that minimises log loss on the holdout set, or 1 if the set is empty.

    Labels are smoothed with one pseudo-observation; otherwise an error-free holdout would push probabilities to 1.
    """
    n_rows = holdout.count()
    if n_rows == 0:
        return 1.0
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            logits, label_indices = _compute_logits(
                batch["bytes"], *broadcast_model.value
            ), (np.arange(len(batch)), batch["label"].to_numpy())
            scaled_log_probs = (
                _log_softmax(logits / temperature) for temperature in TEMPERATURES
            )
            yield _to_sparse_batch(
                np.array(
                    [
                        -n_rows * log_probs[label_indices].sum()
                        - log_probs.mean(axis=1).sum()
                        for log_probs in scaled_log_probs
                    ]
                )
            )

    total_losses = _sum_to_dense_array(
        holdout.mapInArrow(compute_losses, "cell bigint, amount double"),
        len(TEMPERATURES),
    )
    return float(TEMPERATURES[total_losses.argmin()])
