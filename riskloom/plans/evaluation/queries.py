"""Queries over ``scored_outcomes``. Rows without a confirmed diagnosis or a valid probability are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_date, when

from riskloom.functions.diagnosis import predicted_class
from riskloom.operators import evaluation
from riskloom.sources.tables import read_table

MODEL_AND_SPLIT = ("model_name", "data_split")


def _read_valid_outcomes(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    valid_df = evaluation.filter_valid_outcomes(
        read_table(spark, data_dir, "scored_outcomes")
    )
    return valid_df.where(col("data_split").isin(*splits)) if splits else valid_df


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class.

    All four cells are returned for every model and data split, including those with a zero count.
    """
    metrics_df = evaluation.compute_threshold_metrics(
        _read_valid_outcomes(spark, data_dir), MODEL_AND_SPLIT
    )
    return evaluation.unpivot_confusion_matrix(metrics_df, MODEL_AND_SPLIT)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall, F1 and exact ROC-AUC.

    A rate with a zero denominator is 0. ROC-AUC gives ties half weight and is null unless both classes are present.
    """
    metrics_df = evaluation.compute_binary_metrics(
        _read_valid_outcomes(spark, data_dir), MODEL_AND_SPLIT
    )
    return metrics_df.select(
        *MODEL_AND_SPLIT, "records", "positives", *evaluation.METRICS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.002 without sorting the scores."""
    return evaluation.compute_approx_auc(
        _read_valid_outcomes(spark, data_dir), MODEL_AND_SPLIT
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corner points of each model's exact ROC curve, in descending threshold order.

    Point 0 is the origin. A threshold is dropped if the next lower one adds the same numbers of positives and negatives.
    """
    return evaluation.compute_roc_points(
        _read_valid_outcomes(spark, data_dir), MODEL_AND_SPLIT
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, and their macro and support-weighted averages."""
    metrics_df = evaluation.compute_threshold_metrics(
        _read_valid_outcomes(spark, data_dir), MODEL_AND_SPLIT
    )
    return evaluation.build_classification_report(metrics_df, MODEL_AND_SPLIT)


def train_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's training and test accuracy; a large gap indicates overfitting."""
    is_correct = predicted_class(col("probability")) == col("actual")
    correct_by_split = {
        split: when(col("data_split") == split, is_correct.cast("int"))
        for split in ("train", "test")
    }
    return (
        _read_valid_outcomes(spark, data_dir, *correct_by_split)
        .groupBy("model_name")
        .agg(
            *(
                count(correct).alias(f"{split}_rows")
                for split, correct in correct_by_split.items()
            ),
            *(
                avg(correct).alias(f"{split}_accuracy")
                for split, correct in correct_by_split.items()
            ),
        )
        .withColumn("gap", col("train_accuracy") - col("test_accuracy"))
    )


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk levels with observed outcomes: the patient count and confirmed positives for each level.

    Patients without a confirmed diagnosis are included in ``records`` and ``share``, but not in ``observed_rate``.
    """
    return evaluation.summarize_outcomes_by_risk_level(
        read_table(spark, data_dir, "scored_outcomes"), MODEL_AND_SPLIT
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by sex and by clinic to find subgroups where it underperforms.

    Only test rows are used, each once per ``dimension``. An unknown sex or clinic forms its own subgroup.
    """
    keys = ["model_name", "dimension", "subgroup"]
    subgroups_df = (
        _read_valid_outcomes(spark, data_dir, "test")
        .withColumn("sex", col("sex").cast("string"))
        .unpivot(
            ["model_name", "actual", "probability"],
            ["sex", "source"],
            "dimension",
            "subgroup",
        )
    )
    metrics_df = evaluation.compute_binary_metrics(subgroups_df, keys)
    return metrics_df.select(
        *keys, "records", "positives", "accuracy", "recall", "roc_auc"
    )


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily test accuracy and ROC-AUC, and its rolling seven-day accuracy."""

    def rolling_7d_sum(column: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy("model_name")
            .orderBy(unix_date("day"))
            .rangeBetween(-6, 0)
        )

    outcomes_df = _read_valid_outcomes(spark, data_dir, "test").withColumn(
        "day", col("scored_at").cast("date")
    )
    week_accuracy = (rolling_7d_sum("correct") / rolling_7d_sum("records")).alias(
        "week_accuracy"
    )
    daily_metrics_df = evaluation.compute_binary_metrics(
        outcomes_df, ["model_name", "day"]
    )
    return daily_metrics_df.select(
        "model_name", "day", "records", "accuracy", "roc_auc", week_accuracy
    )
