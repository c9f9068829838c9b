"""Logistic regression: fit a single model or a hyperparameter grid, and score with a native column expression."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from riskloom.errors import SettingsError, UnusableDataError
from riskloom.functions.diagnosis import sigmoid
from riskloom.functions.templates import literal, sum_expressions
from riskloom.models.newton import (
    MAX_STEPS,
    FitState,
    compute_loss_terms,
    sum_loss_terms,
)
from riskloom.models.preprocessing import Term
from riskloom.models.training_set import TrainingSet, to_input_matrix
from riskloom.runtime import collect_bounded, create_local_dataframe
from riskloom.sources import files

ELASTIC_NET_MIX = {"l1": 1.0, "l2": 0.0}
TOLERANCE = 1e-7
MAX_ITERATIONS = 500
MAX_STORED_TERMS = 100_000
_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with one weight per term."""

    terms: Sequence[Term]
    weights: Sequence[float]
    intercept: float

    def probability(self) -> Column:
        """Return the probability of class 1 as an expression over the feature columns."""
        products = (
            f"{term.sql} * {literal(weight)}"
            for term, weight in zip(self.terms, self.weights, strict=True)
        )
        return sigmoid(sum_expressions([literal(self.intercept), *products]))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column to ``df``."""
        return df.withColumn("probability", self.probability())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights into a package folder."""
        content = {"intercept": self.intercept, "weights": list(self.weights)}
        files.write_text(spark, f"{folder}/{_WEIGHTS_FILE}", json.dumps(content))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, terms: Sequence[Term]) -> Self:
        """Load a model written by ``save``."""
        return cls(
            terms, **json.loads(files.read_text(spark, f"{folder}/{_WEIGHTS_FILE}"))
        )


def load_models_from_terms(model_terms: DataFrame) -> dict[str, LogisticModel]:
    """Load the models in a ``model_terms`` table, keyed by version."""
    rows_by_version = {}
    for row in sorted(
        collect_bounded(model_terms, MAX_STORED_TERMS, "model terms"),
        key=lambda row: row.term_id,
    ):
        rows_by_version.setdefault(row.model_version, []).append(row)
    models = {}
    for version, rows in rows_by_version.items():
        feature_rows = [row for row in rows if row.term_kind != "intercept"]
        models[version] = LogisticModel(
            [
                Term(row.term_kind, row.feature, row.center, row.spread)
                for row in feature_rows
            ],
            [row.weight for row in feature_rows],
            sum((row.weight for row in rows if row.term_kind == "intercept"), 0.0),
        )
    return models


@dataclass(frozen=True, order=True)
class LogisticRegression:
    """Minimize ``c`` times the summed log loss plus the ``penalty`` on the weights; the intercept is not penalized."""

    name: ClassVar[str] = "logistic_regression"
    model_type: ClassVar[type] = LogisticModel

    c: float = 1.0
    penalty: str = "l2"

    def __post_init__(self):
        if self.c <= 0 or self.penalty not in ELASTIC_NET_MIX:
            raise SettingsError(f"{self} needs a positive c and the penalty l1 or l2.")

    @property
    def params(self) -> dict:
        """The hyperparameters as shown in reports and run logs."""
        return asdict(self)

    @staticmethod
    def fitted_rows(
        training: TrainingSet, grid: Sequence["LogisticRegression"]
    ) -> TrainingSet:
        """Return the rows used to fit and evaluate ``grid``, which is always the full training set."""
        return training

    def fit(self, training: TrainingSet) -> LogisticModel:
        """Fit on all training rows with Spark ML."""
        # Spark ML minimizes the mean loss, so divide the regularization strength by the row count.
        estimator = classification.LogisticRegression(
            labelCol="actual",
            regParam=1 / (self.c * training.size),
            elasticNetParam=ELASTIC_NET_MIX[self.penalty],
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(
            training.rows.select("actual", array_to_vector("inputs").alias("features"))
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise UnusableDataError(
                f"{self} did not converge in {MAX_ITERATIONS} iterations."
            )
        return LogisticModel(
            training.terms, model.coefficients.toArray().tolist(), model.intercept
        )

    @staticmethod
    def cross_predict(
        training: TrainingSet, grid: Sequence["LogisticRegression"]
    ) -> DataFrame:
        """Return the out-of-fold ``probability`` for each row and grid ``point``."""
        point_folds = [
            (point, fold)
            for point in range(len(grid))
            for fold in range(len(training.fold_rows))
        ]
        fits = fit_models_jointly(
            training, [(grid[point], fold) for point, fold in point_folds]
        )
        weights_df = create_local_dataframe(
            training.rows.sparkSession,
            [
                {"point": point, "fold": fold, "weights": fit.weights}
                for (point, fold), fit in zip(point_folds, fits)
            ],
            "point int, fold int, weights array<double>",
        )
        products = (
            f"weights[{index + 1}] * inputs[{index}]"
            for index in range(len(training.terms))
        )
        probability = sigmoid(sum_expressions(["weights[0]", *products])).alias(
            "probability"
        )
        return training.rows.join(broadcast(weights_df), "fold").select(
            "point", "fold", "actual", probability
        )


def fit_models_jointly(
    training: TrainingSet, model_specs: Sequence[tuple[LogisticRegression, int]]
) -> list[FitState]:
    """Fit one model per (estimator, held-out fold) pair in ``model_specs``. ``NO_FOLD`` fits on all rows.

    Spark ML makes about twenty passes over the rows per model. Here all models share about seven passes.
    """
    fits = [FitState.start(np.zeros(len(training.terms) + 1))] * len(model_specs)
    for _ in range(MAX_STEPS):
        trials = {
            index: (model_specs[index][1], fit.trial)
            for index, fit in enumerate(fits)
            if fit.trial is not None
        }
        if not trials:
            return fits
        for index, terms in _evaluate_trials(training.rows, trials).collect():
            estimator, _ = model_specs[index]
            fits[index] = fits[index].advance(
                np.array(terms), estimator.c, estimator.penalty
            )
    raise UnusableDataError(
        f"Some logistic regressions did not converge in {MAX_STEPS} steps."
    )


def _evaluate_trials(
    df: DataFrame, trials: Mapping[int, tuple[int, np.ndarray]]
) -> DataFrame:
    """Sum each model's loss ``terms`` in one pass. ``trials`` maps model index to (held-out fold, trial weights)."""

    def evaluate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = np.insert(to_input_matrix(batch["inputs"]), 0, 1.0, axis=1)
            labels = batch["actual"].to_numpy().astype(float)
            folds = batch["fold"].to_numpy()
            for held_out in {fold for fold, _ in trials.values()}:
                block = (
                    np.asfortranarray(inputs[folds != held_out]),
                    labels[folds != held_out],
                )
                terms = {
                    index: compute_loss_terms(*block, weights)
                    for index, (fold, weights) in trials.items()
                    if fold == held_out
                }
                yield pa.record_batch(
                    {"number": list(terms), "terms": list(terms.values())}
                )

    batch_terms_df = df.mapInArrow(
        evaluate_partition, "number bigint, terms array<double>"
    )
    return batch_terms_df.groupBy("number").agg(sum_loss_terms(col("terms")))
