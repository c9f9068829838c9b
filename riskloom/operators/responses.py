"""Build responses to scoring requests from validated and scored patient rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    sort_array,
    struct,
    when,
)

from riskloom.operators.requests import is_accepted
from riskloom.schema import FEATURES

PREDICTION_COLUMNS = ("probability", "prediction", "risk_level")
BATCH_TOTAL_COLUMNS = ("total_patients", "positive_cases", "negative_cases")


def mask_rejected_predictions(scored_df: DataFrame) -> DataFrame:
    """Set the prediction columns to null for rejected requests, even for patients that are individually valid."""
    return scored_df.withColumns(
        {name: when(is_accepted(), col(name)) for name in PREDICTION_COLUMNS}
    )


def with_batch_totals(predictions_df: DataFrame) -> DataFrame:
    """Add each accepted request's patient count and positive and negative prediction counts to its rows."""
    patient_count = when(is_accepted(), col("batch_size"))
    positive_count = (
        F.sum("prediction").over(Window.partitionBy("request_id")).cast("int")
    )
    return predictions_df.withColumns(
        {"total_patients": patient_count, "positive_cases": positive_count}
    ).withColumn("negative_cases", col("total_patients") - col("positive_cases"))


def _features_struct() -> Column:
    return struct(*FEATURES).alias("features")


def build_single_responses(predictions_df: DataFrame) -> DataFrame:
    """Build one response per accepted single request, including its input features and a response timestamp."""
    return predictions_df.where(is_accepted()).select(
        "request_id",
        *PREDICTION_COLUMNS,
        _features_struct(),
        current_timestamp().alias("timestamp"),
        "model_version"
    )


def build_batch_responses(predictions_df: DataFrame) -> DataFrame:
    """Build one response per accepted batch, with predictions in request order. Apply ``with_batch_totals`` first."""
    predictions = sort_array(
        collect_list(struct("patient_id", *PREDICTION_COLUMNS, _features_struct()))
    )
    return (
        predictions_df.where(is_accepted())
        .groupBy("request_id", *BATCH_TOTAL_COLUMNS, "model_version")
        .agg(predictions.alias("predictions"))
        .withColumn("timestamp", current_timestamp())
    )


def count_predictions(predictions_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the served ``predictions`` by ``keys`` and predicted class."""
    return (
        predictions_df.where(is_accepted())
        .groupBy(*keys, "prediction")
        .agg(count("*").alias("predictions"))
    )
