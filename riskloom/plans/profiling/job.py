"""Profiling jobs for the processed table and for arbitrary CSV files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.errors import SettingsError
from riskloom.functions.diagnosis import binary_class
from riskloom.operators import profiling
from riskloom.operators.cells import INFERRED_TYPES_SCHEMA, infer_column_types
from riskloom.operators.correlation import (
    correlations,
    lower_triangle_pairs,
    select_top_correlations,
)
from riskloom.operators.readings import (
    coerce_to_numeric,
    complete_value_counts,
    existing_columns,
    numeric_columns,
    value_counts,
)
from riskloom.plans.profiling.findings import summary_report
from riskloom.plans.reporting import markdown_report
from riskloom.runtime import (
    cached,
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from riskloom.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FILE_COLUMNS,
    NUMERIC_FEATURES,
    TARGET,
)
from riskloom.sources.formats import (
    read_csv_header,
    publish_documents,
    publish_parquet,
    read_csv,
)
from riskloom.sources.tables import RECORD_KEYS, read_processed

_DESCRIPTION_COLUMNS = {
    "feature": "description",
    "column_a": "description_a",
    "column_b": "description_b",
}


def run_profile(
    spark: SparkSession,
    processed_path: str,
    descriptions: Mapping[str, str],
    output_dir: str,
) -> DataFrame:
    """Publish statistics tables and a report for a processed CSV to ``output_dir``; return the summary.

    The CSV is parsed once, and all frequencies, quartiles and outliers are derived from one table of value counts.
    An unrecognized column is profiled as a numeric feature if all its values are numeric or missing.
    """

    def publish(name: str, df: DataFrame) -> DataFrame:
        return publish_parquet(
            _with_descriptions(df, descriptions), f"{output_dir}/{name}"
        )

    def publish_correlations() -> DataFrame:
        corr_matrix = publish(
            "correlations", correlations(patients, lower_triangle_pairs(columns))
        )
        return publish("top_correlations", select_top_correlations(corr_matrix, TARGET))

    with cached(
        coerce_to_numeric(
            read_processed(spark, processed_path).drop(*RECORD_KEYS), FILE_COLUMNS
        )
    ) as parsed:
        patients, _ = infer_column_types(
            parsed, parsed.drop(*FILE_COLUMNS, "source").columns
        )
        extra_features = [
            name for name in numeric_columns(patients) if name not in FILE_COLUMNS
        ]
        columns = existing_columns(patients, [*FEATURES, *extra_features, TARGET])
        numeric_features = existing_columns(
            patients, [*NUMERIC_FEATURES, *extra_features]
        )
        labeled = patients.withColumn("class", binary_class(col(TARGET)))
        counts_by_class = materialize(value_counts(labeled, columns, ["class"]))
        counts = counts_by_class.groupBy("feature", "value").agg(
            F.sum("records").alias("records")
        )
        is_numeric_feature = col("feature").isin(numeric_features)
        table_builders = {
            "summary": partial(summary_report, patients),
            "statistics": partial(profiling.describe, counts),
            "missing_values": partial(
                profiling.missing_counts, patients, patients.columns
            ),
            "class_distribution": partial(
                profiling.class_distribution, patients, TARGET
            ),
            "code_frequencies": partial(
                profiling.frequencies,
                counts.where(col("feature").isin(*CATEGORICAL_FEATURES)),
            ),
            "histograms": partial(profiling.histograms, patients, numeric_features),
            "box_statistics": partial(
                profiling.box_statistics,
                counts_by_class.where(is_numeric_feature),
                "class",
            ),
            "outliers": partial(
                profiling.outlier_counts, counts.where(is_numeric_feature)
            ),
        }
        top_correlations, summary, *_ = run_concurrently(
            spark,
            [
                publish_correlations,
                *(
                    lambda name=name: publish(name, table_builders[name]())
                    for name in table_builders
                ),
            ],
        )

    sections = {
        "Findings": summary.collect(),
        "Strongest correlations with the diagnosis": top_correlations.collect(),
    }
    publish_documents(
        spark,
        {"profile.md": markdown_report("Dataset profile", sections)},
        f"{output_dir}/report",
    )
    return summary


def run_csv_profile(
    spark: SparkSession, path: str, label_col: str, output_dir: str
) -> DataFrame:
    """Profile a CSV with a header using inferred types. Publish ``columns`` and ``correlations``; return ``columns``.

    Numeric columns get exact statistics and ``label_r``, their correlation with ``label_col``.
    """
    column_names = read_csv_header(spark, path)
    if label_col not in column_names:
        raise SettingsError(f"The table has no column {label_col}.")
    raw = read_csv(
        spark,
        path,
        StructType([StructField(name, StringType()) for name in column_names]),
    )
    with cached(raw):
        typed, inferred_types = infer_column_types(raw, column_names)
        numeric_cols = numeric_columns(typed)
        pairs = [
            *lower_triangle_pairs(
                sorted(numeric_cols, key=lambda name: name == label_col)
            ),
            *zip(numeric_cols, numeric_cols),
        ]
        statistics, corr_matrix = run_concurrently(
            spark,
            [
                lambda: profiling.describe(
                    complete_value_counts(typed, numeric_cols)
                ).drop("n"),
                lambda: publish_parquet(
                    correlations(typed, pairs), f"{output_dir}/correlations"
                ),
            ],
        )
    label_correlations = corr_matrix.where(col("column_a") == label_col).selectExpr(
        "column_b AS feature", "r AS label_r"
    )
    column_types = create_local_dataframe(
        spark, [row.asDict() for row in inferred_types], INFERRED_TYPES_SCHEMA
    )
    profile = column_types.join(statistics, "feature", "left").join(
        label_correlations, "feature", "left"
    )
    return publish_parquet(
        profile.withColumnRenamed("feature", "column_name"), f"{output_dir}/columns"
    )


def _with_descriptions(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Add a description column for each column of feature names, falling back to the feature name."""
    description_cols = {
        description_col: col(name)
        for name, description_col in _DESCRIPTION_COLUMNS.items()
        if name in df.columns
    }
    return (
        df.withColumns(description_cols).replace(
            dict(descriptions), subset=list(description_cols)
        )
        if description_cols
        else df
    )
