"""Binary classification metrics, computed for any number of groups at once.

``outcomes_df`` inputs have a 0/1 label column ``actual`` and the ``probability`` of class 1; see
``filter_valid_outcomes``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from riskloom.functions.diagnosis import class_label, predicted_class, risk_level
from riskloom.functions.numeric import ratio_or_zero, sum_if
from riskloom.operators.ordering import OrderedGroups

METRICS = ("accuracy", "precision_score", "recall", "f1", "roc_auc")
# Confusion matrix cell names, keyed by (actual, predicted).
CONFUSION_CELLS = {(1, 1): "tp", (0, 1): "fp", (1, 0): "fn", (0, 0): "tn"}


def filter_valid_outcomes(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a confirmed 0/1 diagnosis and a probability in [0, 1]."""
    return scored_df.where(
        col("actual").isin(0, 1) & col("probability").between(0.0, 1.0)
    )


def _with_class_indicators(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.withColumns({"ill": col("actual"), "healthy": 1 - col("actual")})


def _count_classes_by_score(weighted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group and distinct probability, collapsing tied scores into one row."""
    return weighted_df.groupBy(*keys, "probability").agg(
        F.sum("ill").alias("ill"), F.sum("healthy").alias("healthy")
    )


def _confusion_count_aggregates() -> list[Column]:
    prediction = predicted_class(col("probability"))
    return [
        sum_if(prediction == predicted, "ill" if actual else "healthy").alias(name)
        for (actual, predicted), name in CONFUSION_CELLS.items()
    ]


def _with_threshold_metrics(confusion_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_CELLS.values())
    record_count = tp + fp + fn + tn
    return confusion_df.withColumns(
        {
            "records": record_count,
            "positives": tp + fn,
            "correct": tp + tn,
            "accuracy": try_divide(tp + tn, record_count),
            **_class_metric_columns(tp, fp, fn),
        }
    )


def _class_metric_columns(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _roc_auc_aggregate() -> Column:
    """Build the ROC AUC aggregate from the Mann-Whitney U statistic, counting tied pairs as half."""
    u_statistic = F.sum(col("ill") * (col("healthy_running") - col("healthy") / 2))
    return try_divide(u_statistic, F.sum("ill").cast("double") * F.sum("healthy"))


def compute_threshold_metrics(outcomes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and their totals, accuracy, precision, recall and F1 per group."""
    return _with_threshold_metrics(
        _with_class_indicators(outcomes_df)
        .groupBy(*keys)
        .agg(*_confusion_count_aggregates())
    )


def compute_binary_metrics(outcomes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the threshold metrics plus the exact ``roc_auc``, which is null unless both classes are present."""
    class_counts_df = _count_classes_by_score(_with_class_indicators(outcomes_df), keys)
    ranked_df = OrderedGroups.of(class_counts_df, keys, ["probability"]).scan(
        sums=["healthy"]
    )
    return _with_threshold_metrics(
        ranked_df.groupBy(*keys).agg(
            *_confusion_count_aggregates(), _roc_auc_aggregate().alias("roc_auc")
        )
    )


def compute_approx_auc(
    outcomes_df: DataFrame, keys: Sequence[str], num_quantiles: int = 1_000
) -> DataFrame:
    """Compute exact class counts and ``roc_auc`` within ``2 / num_quantiles``, in one scan shuffling only sketches.

    Each class is approximated by ``num_quantiles`` evenly spaced quantiles of its scores. Quantiles adapt to the
    distribution, so the error bound also holds for tied or tightly clustered scores, where fixed bins fail.
    """
    quantile_levels = expr(
        "array("
        + ", ".join(
            f"{(index + 0.5) / num_quantiles!r}D" for index in range(num_quantiles)
        )
        + ")"
    )
    sketches_df = outcomes_df.groupBy(*keys, "actual").agg(
        count("*").alias("patients"),
        percentile_approx("probability", quantile_levels, 2 * num_quantiles).alias(
            "scores"
        ),
    )
    weighted_quantiles_df = sketches_df.select(
        *keys,
        explode("scores").alias("probability"),
        (col("patients") * col("actual")).alias("ill"),
        (col("patients") * (1 - col("actual"))).alias("healthy"),
    )
    cumulative_negatives = F.sum("healthy").over(
        Window.partitionBy(*keys).orderBy("probability")
    )
    return (
        _count_classes_by_score(weighted_quantiles_df.repartition(*keys), keys)
        .withColumn("healthy_running", cumulative_negatives)
        .groupBy(*keys)
        .agg(
            expr(f"sum(ill) div {num_quantiles}").alias("positives"),
            expr(f"sum(healthy) div {num_quantiles}").alias("negatives"),
            _roc_auc_aggregate().alias("roc_auc"),
        )
    )


def unpivot_confusion_matrix(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each ``compute_threshold_metrics`` row into four labelled cells, including those with zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            class_label(lit(actual)).alias("actual_label"),
            class_label(lit(predicted)).alias("predicted_label"),
            col(name).alias("records"),
        )
        for (actual, predicted), name in sorted(CONFUSION_CELLS.items())
    ]
    return metrics_df.select(*keys, inline(array(*cells)))


def build_classification_report(
    metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Report metrics per observed class, plus macro and weighted averages, from ``compute_threshold_metrics`` output."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS.values())
    class_metrics = [
        _class_metric_columns(tn, fn, fp),
        _class_metric_columns(tp, fp, fn),
    ]
    support = [tn + fp, tp + fn]
    is_observed = [tn + fp + fn > 0, tp + fp + fn > 0]

    def build_row(
        label: str, row_support: Column, metrics: dict[str, Column], include: Column
    ) -> Column:
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return struct(
            lit(label).alias("label"),
            row_support.alias("support"),
            *metric_cols,
            include.alias("shown"),
        )

    def build_average_row(label: str, weights: list[Column]) -> Column:
        averages = {
            name: ratio_or_zero(
                class_metrics[0][name] * weights[0]
                + class_metrics[1][name] * weights[1],
                weights[0] + weights[1],
            )
            for name in class_metrics[0]
        }
        return build_row(label, col("records"), averages, lit(True))

    report_rows = [
        build_row(str(label), support[label], class_metrics[label], is_observed[label])
        for label in (0, 1)
    ]
    report_rows += [
        build_average_row("macro avg", [flag.cast("int") for flag in is_observed]),
        build_average_row("weighted avg", support),
    ]
    return (
        metrics_df.select(*keys, inline(array(*report_rows)))
        .where("shown")
        .drop("shown")
    )


def compute_roc_points(outcomes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ROC curve from the origin, dropping intermediate points between identical steps."""
    steps_df = _count_classes_by_score(
        _with_class_indicators(outcomes_df), keys
    ).withColumns({"descending": -col("probability"), "step": struct("ill", "healthy")})
    ordered_groups = OrderedGroups.of(steps_df, keys, ["descending"])
    is_retained = col("probability_previous").isNull() | ~col("step").eqNullSafe(
        col("step_following")
    )
    flagged_df = ordered_groups.scan(
        previous=["probability"], following=["step"]
    ).withColumn("kept", is_retained.cast("int"))
    thresholds_df = (
        ordered_groups.with_rows(flagged_df)
        .scan(sums=["ill", "healthy", "kept"])
        .where(col("kept") == 1)
    )

    point_type = "struct<point_no bigint, threshold double, tp bigint, fp bigint>"
    point = struct(
        "kept_running", "probability", "ill_running", "healthy_running"
    ).cast(point_type)
    origin = struct(lit(0), lit(None), lit(0), lit(0)).cast(point_type)
    points = when(col("kept_running") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return (
        thresholds_df.select(*keys, inline(points), "ill_total", "healthy_total")
        .withColumns(
            {
                "tpr": try_divide("tp", "ill_total"),
                "fpr": try_divide("fp", "healthy_total"),
            }
        )
        .drop("ill_total", "healthy_total")
    )


def summarize_outcomes_by_risk_level(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count all scored patients per group and risk level, with the positive rate among confirmed diagnoses."""
    probability = col("probability")
    risk_levels_df = (
        scored_df.where(probability.between(0.0, 1.0))
        .groupBy(*keys, risk_level(probability).alias("risk_level"))
        .agg(
            count("*").alias("records"),
            avg(probability).alias("mean_probability"),
            count_if(col("actual").isin(0, 1)).alias("confirmed"),
            count_if(col("actual") == 1).alias("positives"),
        )
    )
    return risk_levels_df.select(
        *keys,
        "risk_level",
        "records",
        (col("records") / F.sum("records").over(Window.partitionBy(*keys))).alias(
            "share"
        ),
        "mean_probability",
        "confirmed",
        "positives",
        try_divide("positives", "confirmed").alias("observed_rate"),
    )
