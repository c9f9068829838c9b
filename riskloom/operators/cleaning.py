"""Missing value imputation and cleaning of raw exam records. Inputs must have passed through ``coerce_to_numeric``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    min_by,
    struct,
    try_divide,
    when,
)

from riskloom.functions.diagnosis import binary_class
from riskloom.functions.numeric import (
    TRUNCATE_TO_BIGINT,
    WITHIN_BIGINT,
    count_missing,
    total,
    sum_if,
)
from riskloom.functions.templates import apply_template, render
from riskloom.operators.joins import LookupTable
from riskloom.operators.quantiles import (
    APPROX_QUARTILES_TEMPLATE,
    quantile,
    rank_values,
)
from riskloom.operators.readings import (
    coerce_to_numeric,
    complete_value_counts,
    existing_columns,
    value_counts,
)


def compute_fill_values(
    df: DataFrame,
    continuous_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each feature's fill value and its ``present`` and ``missing`` counts per ``by`` group.

    The ``strategy`` is the exact ``median`` for continuous features, the ``mode`` for categorical features (the
    smallest value on ties), and ``zero`` for all-null features.
    """
    keys = [*by, "feature"]
    features = [*continuous_cols, *categorical_cols]
    counts = (
        value_counts(df, features, by) if by else complete_value_counts(df, features)
    )
    non_null_count = F.sum("present")
    is_continuous = col("feature").isin(list(continuous_cols))
    mode = min_by("value", struct(-col("present"), "value"))
    return (
        rank_values(counts, keys)
        .groupBy(*keys)
        .agg(
            when(non_null_count == 0, "zero")
            .when(is_continuous, "median")
            .otherwise("mode")
            .alias("strategy"),
            when(non_null_count == 0, 0.0)
            .when(is_continuous, quantile(0.5))
            .otherwise(mode)
            .alias("fill_value"),
            non_null_count.alias("present"),
            (F.sum("records") - non_null_count).alias("missing"),
        )
    )


def fit_fill_values(
    df: DataFrame,
    continuous_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *,
    zero_empty_measures: bool = False,
) -> dict[str, float]:
    """Return the fill value for each column, computed over all rows. Columns not in ``df`` are skipped.

    An all-null continuous column has no median, so it is omitted and stays null unless ``zero_empty_measures`` is set.
    """
    continuous_cols, categorical_cols = existing_columns(
        df, continuous_cols
    ), existing_columns(df, categorical_cols)
    if not continuous_cols and not categorical_cols:
        return {}
    return {
        row.feature: row.fill_value
        for row in compute_fill_values(df, continuous_cols, categorical_cols).collect()
        if row.present or row.feature in categorical_cols or zero_empty_measures
    }


def fit_approx_medians(
    df: DataFrame, continuous_cols: Sequence[str]
) -> dict[str, float]:
    """Compute each column's approximate median in one scan without sorting. All-null columns get 0."""
    medians = apply_template(
        f"coalesce({APPROX_QUARTILES_TEMPLATE}[1], 0)", continuous_cols
    )
    return dict(zip(medians, df.agg(*medians.values()).first())) if medians else {}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace missing values with each column's fill value."""
    return df.fillna(dict(fill_values)) if fill_values else df


def fill_missing_by_group(
    df: DataFrame,
    continuous_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Impute missing values using fill values computed separately for each ``by`` group."""
    features = [*continuous_cols, *categorical_cols]
    field_exprs = (
        render("max(if(feature = {name}, fill_value, NULL)) AS {x}", name, name=name)
        for name in features
    )
    fill_values_df = (
        compute_fill_values(df, continuous_cols, categorical_cols, by)
        .groupBy(*by)
        .agg(expr(f"struct({', '.join(field_exprs)}) AS _fills"))
    )
    return (
        LookupTable(fill_values_df, by)
        .join(df)
        .withColumns(apply_template("coalesce({x}, _fills.{x})", features))
        .drop("_fills")
    )


def clean(
    df: DataFrame,
    continuous_cols: Sequence[str],
    categorical_cols: Sequence[str],
    target: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Impute missing values, cast categorical columns to integers, drop unlabelled rows and binarize the target.

    Fill values are computed over all rows of each ``by`` group, including the unlabelled ones. Feature columns
    not in ``df`` are skipped.
    """
    continuous_cols = existing_columns(df, continuous_cols)
    categorical_cols = existing_columns(df, categorical_cols)
    sanitized_df = df.withColumns(apply_template(WITHIN_BIGINT, categorical_cols))
    if by:
        imputed_df = fill_missing_by_group(
            sanitized_df, continuous_cols, categorical_cols, by
        )
    else:
        imputed_df = fill_missing(
            sanitized_df,
            fit_fill_values(
                sanitized_df,
                continuous_cols,
                categorical_cols,
                zero_empty_measures=True,
            ),
        )
    labelled_df = imputed_df.where(col(target).isNotNull())
    return labelled_df.withColumns(
        apply_template("bigint({x})", categorical_cols)
        | {target: binary_class(col(target))}
    )


def summarize_cleaning(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return a one-row summary of the effect of ``clean``: cells imputed, rows dropped and resulting class counts."""
    severity = col(target)
    dropped_count = count_if(severity.isNull())
    labelled_count = count(severity)
    positive_count = count_if(severity > 0)
    return df.withColumn("gaps", count_missing(features)).agg(
        count("*").alias("rows_in"),
        (total("gaps") + dropped_count).alias("missing_before"),
        dropped_count.alias("rows_dropped"),
        labelled_count.alias("rows_out"),
        sum_if(severity.isNotNull(), "gaps").alias("cells_filled"),
        positive_count.alias("positives"),
        (labelled_count - positive_count).alias("negatives"),
        try_divide(positive_count, labelled_count).alias("positive_share"),
    )


def audit_coercion(raw_df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Return each distinct string in ``string_cols`` with its record count and numeric value, parsing it only once."""
    distinct_values_df = value_counts(raw_df, string_cols).where(
        col("value").isNotNull()
    )
    parsed_df = coerce_to_numeric(
        distinct_values_df.selectExpr(
            "feature", "value AS raw_text", "records", "value AS parsed"
        ),
        ["parsed"],
    )
    return parsed_df.withColumn("whole", expr(render(TRUNCATE_TO_BIGINT, "parsed")))
