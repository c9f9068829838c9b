"""Queries that prepare model inputs and split the cohort into training and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.diagnosis import binary_class
from riskloom.functions.templates import matching_column_names
from riskloom.models.preprocessing import Preprocessor, append_indicators
from riskloom.operators.cleaning import fit_fill_values
from riskloom.operators.readings import coerce_to_numeric, existing_columns
from riskloom.runtime import resolve_output_dir
from riskloom.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    MODEL_CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    TARGET,
)
from riskloom.sources.formats import publish_parquet
from riskloom.sources.tables import read_present_columns, read_table


def preprocess_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] = NUMERIC_FEATURES,
    codes: Sequence[str] = MODEL_CATEGORICAL_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Impute missing values in raw exams, scale numeric features, encode categorical ones and binarize the target.

    The fitted state, which also lists the output names in order, is published as ``preprocessor``. If none of
    the listed features exists, all columns are passed through and only the default features are imputed.
    """
    exams_df = coerce_to_numeric(
        read_present_columns(spark, data_dir, "exams"),
        [*FEATURES, *measures, *codes, target],
    )
    impute_cols = (
        (measures, codes)
        if existing_columns(exams_df, [*measures, *codes])
        else (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    )
    preprocessor = Preprocessor.fit(
        exams_df, measures, codes, fit_fill_values(exams_df, *impute_cols)
    )
    preprocessor.save(spark, f"{resolve_output_dir(spark, output_dir)}/preprocessor")
    labeled_df = exams_df.withColumn(target, binary_class(col(target), if_missing=0))
    if not preprocessor.features:
        return preprocessor.prepare(labeled_df)
    return preprocessor.transform(labeled_df).select(
        "exam_id", *preprocessor.scales, "indicators", target
    )


def scale_measures(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Append a standardized copy of each numeric feature. Missing values are not imputed."""
    exams_df = read_present_columns(spark, data_dir, "exams")
    scaler = Preprocessor.fit(exams_df, measures)
    return scaler.scale(exams_df.select("exam_id", *scaler.features), suffix="_scaled")


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: Sequence[str] = MODEL_CATEGORICAL_FEATURES,
) -> DataFrame:
    """Publish the one-hot encoded exams as ``encoded`` and return the names of each exam's active indicator columns.

    Categorical values are truncated to integers, missing values form a final ``nan`` category, and each feature's
    first category is dropped.
    """
    encoded_df, indicator_cols = append_indicators(
        read_present_columns(spark, data_dir, "exams"), codes
    )
    published_df = publish_parquet(
        encoded_df, f"{resolve_output_dir(spark, output_dir)}/encoded"
    )
    active_indicators = matching_column_names("{x} = 1", indicator_cols)
    return published_df.select(
        "exam_id",
        active_indicators.alias("ones"),
        lit(len(indicator_cols)).alias("width"),
    )


def _publish_cohort_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    path = f"{resolve_output_dir(spark, output_dir)}/preprocessor"
    Preprocessor.fit(
        read_present_columns(spark, data_dir, "cohort"),
        NUMERIC_FEATURES,
        MODEL_CATEGORICAL_FEATURES,
    ).save(spark, path)
    return path


def fit_preprocessor_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit scaling and encoding on the cohort, publish the state as ``preprocessor`` and list the model inputs."""
    return Preprocessor.load(
        spark, _publish_cohort_preprocessor(spark, data_dir, output_dir)
    ).describe(spark)


def transform_new_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preprocessor_path: str | None = None,
) -> DataFrame:
    """Scale and encode exams with the preprocessor at ``preprocessor_path``, defaulting to one fitted on the cohort.

    Nothing is refitted on the exams or imputed. A missing or unseen category sets no indicator and is counted in
    ``unknown_codes``.
    """
    path = preprocessor_path or _publish_cohort_preprocessor(
        spark, data_dir, output_dir
    )
    preprocessor = Preprocessor.load(spark, path)
    transformed_df = preprocessor.transform(read_table(spark, data_dir, "exams"))
    return transformed_df.select(
        "exam_id", *preprocessor.scales, "indicators", "unknown_codes"
    )
