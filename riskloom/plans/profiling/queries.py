"""Profiling queries for the raw exams and the cohort. Raw exam statistics exclude missing values per column."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.diagnosis import binary_class
from riskloom.operators import profiling
from riskloom.operators.correlation import (
    correlations,
    lower_triangle_pairs,
    select_top_correlations,
)
from riskloom.operators.readings import (
    coerce_to_numeric,
    complete_value_counts,
    value_counts,
)
from riskloom.plans.profiling.findings import compute_key_findings
from riskloom.plans.profiling.job import run_csv_profile, run_profile
from riskloom.runtime import run_concurrently, resolve_output_dir
from riskloom.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FILE_COLUMNS,
    NUMERIC_FEATURES,
    TARGET,
)
from riskloom.sources.formats import publish_csv
from riskloom.sources.tables import (
    read_numeric_exams,
    read_rules,
    read_table,
    snapshot_cohort,
)


def _read_exams_with_binary_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_numeric_exams(spark, data_dir).withColumn(
        TARGET, binary_class(col(TARGET))
    )


def profile_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis of the cohort, publish its tables and return the summary.

    The summary has one row per finding: size, class balance, missing values, column types, age and high readings.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    descriptions = {
        rule.feature: rule.description for rule in read_rules(spark, data_dir)
    }
    return run_profile(
        spark, snapshot_cohort(spark, data_dir, output_dir), descriptions, output_dir
    )


def profile_any_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the exams and scored outcomes as CSV, and profile each using schema inference.

    A column is numeric only if all non-missing values are numbers. ``label_r`` is its correlation with the diagnosis.
    """
    base_dir = resolve_output_dir(spark, output_dir)

    def profile_table(table_name: str, label_col: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        coerced = coerce_to_numeric(
            df, [column for column, dtype in df.dtypes if dtype == "double"]
        )
        profile = run_csv_profile(
            spark,
            publish_csv(coerced, f"{base_dir}/{table_name}/export"),
            label_col,
            f"{base_dir}/{table_name}",
        )
        return profile.select(lit(table_name).alias("table_name"), "*")

    label_cols = {"exams": "target", "scored_outcomes": "actual"}
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(profile_table, *pair) for pair in label_cols.items()]
        ),
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values, ranked by descending missing count."""
    report = profiling.build_missing_value_report(
        read_numeric_exams(spark, data_dir), FILE_COLUMNS
    )
    return report.select(
        col("feature").alias("column_name"),
        "missing",
        "missing_pct",
        "place",
        "total_missing",
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, range and exact quartiles for each feature and the raw severity.

    Quartiles use linear interpolation. A column with no values is reported with ``n`` = 0.
    """
    counts = complete_value_counts(read_numeric_exams(spark, data_dir), FILE_COLUMNS)
    return profiling.describe(counts).withColumnRenamed("feature", "column_name")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of severity grades across the binary classes, and whether the classes are balanced.

    The result has one row per grade. Classes are balanced if 40 to 60 percent of the labeled exams are positive.
    """
    distribution = profiling.class_distribution(
        read_numeric_exams(spark, data_dir), TARGET
    )
    return distribution.withColumnsRenamed(
        {"records": "exams", "class_records": "class_exams"}
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each categorical feature, including values not in the catalog."""
    counts = value_counts(read_numeric_exams(spark, data_dir), CATEGORICAL_FEATURES)
    return profiling.frequencies(counts).withColumnRenamed("records", "exams")


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram and the mean for each numeric feature.

    The last bin includes the maximum. A constant feature has a single bin, and a feature with no values has none.
    """
    return profiling.histograms(
        read_numeric_exams(spark, data_dir), NUMERIC_FEATURES, bins
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the features and the binary target, using pairwise-complete observations."""
    return correlations(
        _read_exams_with_binary_target(spark, data_dir),
        lower_triangle_pairs(FILE_COLUMNS),
    )


def top_target_correlations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the features with the highest absolute correlation with the diagnosis."""
    target_correlations = correlations(
        _read_exams_with_binary_target(spark, data_dir),
        [(TARGET, name) for name in FEATURES],
    )
    return select_top_correlations(target_correlations, TARGET, count)


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) per numeric feature and binary class.

    Whiskers are the most extreme values within 1.5 * IQR of each class's quartiles.
    """
    return profiling.box_statistics(
        value_counts(
            _read_exams_with_binary_target(spark, data_dir), NUMERIC_FEATURES, [TARGET]
        ),
        TARGET,
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values more than 1.5 * IQR below Q1 or above Q3 for each numeric feature.

    Values equal to a bound are not outliers. The percentage is over all exams, including those missing the feature.
    """
    return profiling.outlier_counts(
        complete_value_counts(read_numeric_exams(spark, data_dir), NUMERIC_FEATURES)
    )


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each outlier with its exam and clinic, for review."""
    outliers = profiling.find_outliers(
        read_numeric_exams(spark, data_dir), NUMERIC_FEATURES, ["exam_id", "source"]
    )
    return outliers.select(
        "exam_id", "feature", "source", "reading", "side", "crossed_bound"
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's quartiles with a quantile sketch and use them to count outliers."""
    return profiling.compute_approx_profile(
        read_numeric_exams(spark, data_dir), NUMERIC_FEATURES
    )


def source_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize class balance, missing values, age and rates of high cholesterol and blood pressure per clinic.

    Prevalence is computed over labeled exams. The other rates are over all exams; missing values never count as high.
    """
    return compute_key_findings(
        read_numeric_exams(spark, data_dir), FILE_COLUMNS, by=["source"]
    )
