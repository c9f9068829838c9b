"""Queries that impute, validate and export exams. Nulls, non-finite values and non-numeric strings count as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, when
from pyspark.sql.types import StructField, StructType

from riskloom.functions.diagnosis import binary_class
from riskloom.functions.numeric import count_missing
from riskloom.functions.templates import matching_column_names
from riskloom.operators import cleaning, validation
from riskloom.operators.profiling import fingerprint
from riskloom.operators.readings import coerce_to_numeric, existing_columns
from riskloom.runtime import resolve_output_dir
from riskloom.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, TARGET
from riskloom.sources.formats import (
    read_csv_header,
    publish_bucketed,
    publish_csv,
    publish_partitions,
    read_csv,
)
from riskloom.sources.tables import (
    read_numeric_exams,
    read_present_columns,
    read_rules,
    read_table,
)


def clean_exams_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Clean each clinic's exams, imputing with that clinic's own medians and modes.

    The published ``processed`` table is bucketed by source into ``buckets`` directories, so
    ``read_bucketed_by_key`` can read a single source by scanning only its bucket.
    """
    processed_df = cleaning.clean(
        read_numeric_exams(spark, data_dir),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        TARGET,
        by=["source"],
    )
    return publish_bucketed(
        processed_df,
        f"{resolve_output_dir(spark, output_dir)}/processed",
        "source",
        buckets,
    )


def cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of cleaning the raw zone: cells imputed, rows dropped and remaining classes.

    ``missing_before`` covers all exams and the diagnosis; ``cells_filled`` covers only the features of retained exams.
    """
    return cleaning.summarize_cleaning(
        read_numeric_exams(spark, data_dir), FEATURES, TARGET
    )


def imputation_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median or mode used to impute each feature, for review and for reuse on new data.

    Ties for the mode resolve to the smallest value, which is not truncated to an integer.
    """
    return cleaning.compute_fill_values(
        read_numeric_exams(spark, data_dir), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def impute_exams(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = NUMERIC_FEATURES,
    codes: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Impute missing values without dropping any exam.

    A missing diagnosis is treated as healthy. ``filled`` is the number of imputed values in each row.
    """
    exams_df = coerce_to_numeric(
        read_present_columns(spark, data_dir, "exams"),
        [*FEATURES, *measures, *codes, TARGET],
    )
    fill_values = cleaning.fit_fill_values(exams_df, measures, codes)
    annotated_df = exams_df.withColumn("filled", count_missing(fill_values))
    target = binary_class(col(TARGET), if_missing=0).alias(TARGET)
    return cleaning.fill_missing(annotated_df, fill_values).select(
        "exam_id", *existing_columns(exams_df, FEATURES), target, "filled"
    )


def approx_median_imputation(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Impute numeric features with approximate medians, which avoids a sort. ``filled`` lists the imputed columns."""
    exams_df = coerce_to_numeric(
        read_present_columns(spark, data_dir, "exams"), measures
    )
    measures = existing_columns(exams_df, measures)
    annotated_df = exams_df.withColumn(
        "filled", matching_column_names("{x} IS NULL", measures)
    )
    return cleaning.fill_missing(
        annotated_df, cleaning.fit_approx_medians(exams_df, measures)
    ).select("exam_id", *measures, "filled")


def text_code_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number that each distinct string in ``ca`` and ``thal`` is coerced to, or that it becomes null."""
    audit_df = cleaning.audit_coercion(
        read_table(spark, data_dir, "exams"), ["ca", "thal"]
    )
    return audit_df.withColumnRenamed("records", "exams")


def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per feature how many raw zone values the scoring service would accept, and why it would reject the rest.

    Each value is counted once, in the first matching category: missing, fractional, below, above or conforming.
    """
    return validation.compute_conformance(
        read_table(spark, data_dir, "exams"), read_rules(spark, data_dir)
    )


def validate_exams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each exam against the input rules and publish it unchanged to the ``valid`` or ``quarantine`` partition.

    ``violations`` lists entries such as ``cp:range`` in catalog order. The diagnosis is not validated.
    """
    validated_df = validation.validate(
        read_table(spark, data_dir, "exams"), read_rules(spark, data_dir)
    )
    partition = when(col("is_valid"), "valid").otherwise("quarantine")
    published_df = publish_partitions(
        validated_df, f"{resolve_output_dir(spark, output_dir)}/exams", partition
    )
    return published_df.select("exam_id", "source", "is_valid", "violations")


def export_described_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cohort as CSV with descriptive headers, read it back and return control totals for reconciliation.

    The result has one row per column, and its totals match the cohort's if the round trip was lossless.
    """
    cohort_df = read_table(spark, data_dir, "cohort")
    descriptions = {
        rule.feature: rule.description for rule in read_rules(spark, data_dir)
    }
    renamed_df = cohort_df.toDF(
        *(descriptions.get(name, name) for name in cohort_df.columns)
    )
    csv_dir = publish_csv(
        renamed_df, f"{resolve_output_dir(spark, output_dir)}/described"
    )

    headers = read_csv_header(spark, csv_dir)
    schema = StructType(
        [
            StructField(header, field.dataType)
            for header, field in zip(headers, cohort_df.schema)
        ]
    )
    control_totals_df = fingerprint(
        read_csv(spark, csv_dir, schema).toDF(*cohort_df.columns)
    )
    header = element_at(lit(headers), col("ordinal")).alias("header")
    return control_totals_df.select(
        "ordinal",
        "column_name",
        header,
        "data_kind",
        "present",
        "distinct_values",
        "total",
    )
