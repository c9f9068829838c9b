"""Column expressions that map severities to classes and probabilities to predictions and risk levels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, lit, when

# Scoring service thresholds and the disease prevalence range that counts as balanced.
DECISION_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7
BALANCED_PREVALENCE_RANGE = (0.4, 0.6)


def binary_class(severity: Column, *, if_missing: int | None = None) -> Column:
    """Binarize ``severity``: 1 if positive, ``if_missing`` if null, and 0 otherwise."""
    return coalesce((severity > 0).cast("int"), lit(if_missing))


def class_label(class_id: Column) -> Column:
    """Return the display name of class 0 or 1."""
    return when(class_id == 0, "No Disease").when(class_id == 1, "Disease")


def balance_status(prevalence: Column) -> Column:
    """Return the class balance status for ``prevalence``, or null if it is null."""
    is_balanced = prevalence.between(*BALANCED_PREVALENCE_RANGE)
    return when(is_balanced, "Well balanced").when(~is_balanced, "Imbalanced")


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def predicted_class(probability: Column) -> Column:
    """Return 1 if ``probability`` is above the decision threshold, or 0 if it is at or below it."""
    return (probability > DECISION_THRESHOLD).cast("int")


def risk_level(probability: Column) -> Column:
    """Bucket ``probability`` into Low, Medium or High. Lower bounds are inclusive, and null stays null."""
    return (
        when(probability < MEDIUM_RISK_THRESHOLD, "Low")
        .when(probability < HIGH_RISK_THRESHOLD, "Medium")
        .when(probability.isNotNull(), "High")
    )


def decision_columns() -> dict[str, Column]:
    """Return the ``prediction`` and ``risk_level`` expressions derived from the ``probability`` column."""
    probability = col("probability")
    return {
        "prediction": predicted_class(probability),
        "risk_level": risk_level(probability),
    }
