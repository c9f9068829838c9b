"""Univariate profiling: missing values, summary statistics, frequencies, histograms, box plots and outliers.

Wide tables must have passed through ``coerce_to_numeric``. Arguments named ``counts`` take the output of
``value_counts``, so several reports can share one scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    inline_outer,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from riskloom.functions.diagnosis import balance_status, binary_class, class_label
from riskloom.functions.numeric import (
    MEAN,
    POPULATION_STDDEV,
    SAMPLE_STDDEV,
    count_missing,
    total,
    sum_if,
)
from riskloom.functions.templates import array_of, render
from riskloom.operators.ordering import OrderedGroups, with_row_number
from riskloom.operators.quantiles import (
    QUARTILES,
    APPROX_QUARTILES_TEMPLATE,
    outlier_bound_columns,
    quartiles,
    rank_values,
)
from riskloom.operators.readings import (
    numeric_columns,
    aggregate_per_column,
    value_counts,
)
from riskloom.runtime import create_local_dataframe


def missing_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of missing values per column, and the total across all columns."""
    agg_templates = {
        "missing": "count(*) - count({x})",
        "missing_pct": "try_divide(100 * (count(*) - count({x})), count(*))",
        "total_missing": "coalesce(sum(_gaps), 0)",
    }
    return aggregate_per_column(
        table.withColumn("_gaps", count_missing(columns)), columns, agg_templates
    )


def build_missing_value_report(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``missing_counts`` for columns with missing values, ranked (``place``) by descending missing count."""
    return with_row_number(
        missing_counts(table, columns).where(col("missing") > 0),
        [-col("missing"), "feature"],
    )


def compute_summary_stats(
    table: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    sample: bool = True,
) -> DataFrame:
    """Compute count, null count, mean, standard deviation, min and max per column in one scan. Supports streaming."""
    agg_templates = {
        "n": "count({x})",
        "missing": "count(*) - count({x})",
        "mean": MEAN,
        "stddev": SAMPLE_STDDEV if sample else POPULATION_STDDEV,
        "min_value": "double(min({x}))",
        "max_value": "double(max({x}))",
    }
    return aggregate_per_column(table, columns, agg_templates, by=by)


def fingerprint(table: DataFrame) -> DataFrame:
    """Compute control totals per column: non-null count, distinct count and sum (total length for text)."""
    numeric_cols = numeric_columns(table)
    column_metadata, struct_exprs = [], []
    for ordinal, (name, data_type) in enumerate(table.dtypes, 1):
        # Casting a bigint to double can lose precision, so also keep the exact value for the distinct count.
        bigint_expr = "{x}" if data_type == "bigint" else "0"
        amount_expr, text_expr = (
            ("{x}", "''") if name in numeric_cols else ("length({x})", "{x}")
        )
        struct_template = f"struct({ordinal} AS ordinal, bigint({bigint_expr}) AS whole, double({amount_expr}) AS amount, {text_expr} AS text)"
        struct_exprs.append(render(struct_template, name))
        column_metadata.append(
            {
                "ordinal": ordinal,
                "column_name": name,
                "data_kind": "numeric" if name in numeric_cols else "text",
            }
        )
    stats_df = (
        table.select(inline_outer(array_of(struct_exprs)))
        .where(col("amount").isNotNull())
        .groupBy("ordinal", "whole", "amount", "text")
        .agg(count("*").alias("records"))
        .groupBy("ordinal")
        .agg(
            F.sum("records").alias("present"),
            count("*").alias("distinct_values"),
            F.sum(col("amount") * col("records")).alias("total"),
        )
    )
    metadata_df = create_local_dataframe(
        table.sparkSession,
        column_metadata,
        "ordinal int, column_name string, data_kind string",
    )
    return metadata_df.join(broadcast(stats_df), "ordinal", "left").fillna(
        {"present": 0, "distinct_values": 0}
    )


def describe(counts: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feature."""
    ranked_df = rank_values(counts, ["feature"])
    value, weight = col("value"), col("present")
    mean = when(
        F.min(value) < F.max(value), F.sum(value * weight) / F.sum(weight)
    ).otherwise(F.min(value))
    means_df = ranked_df.groupBy("feature").agg(mean.alias("mean"))
    sum_of_squares = F.sum(weight * F.pow(value - col("mean"), 2))
    return (
        ranked_df.join(broadcast(means_df), "feature")
        .groupBy("feature")
        .agg(
            F.sum(weight).alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("stddev"),
            F.min(value).alias("min_value"),
            *quartiles(),
            F.max(value).alias("max_value"),
        )
    )


def frequencies(counts: DataFrame) -> DataFrame:
    """Return each feature's categories with their count, share of non-null values and rank by ascending value."""
    categories_df = counts.where(col("value").isNotNull()).withColumn("one", lit(1))
    return (
        OrderedGroups.of(categories_df, ["feature"], ["value"])
        .scan(sums=["records", "one"])
        .select(
            "feature",
            col("value").alias("category"),
            "records",
            (col("records") / col("records_total")).alias("share"),
            col("one_running").cast("int").alias("place"),
        )
    )


def class_distribution(table: DataFrame, target: str) -> DataFrame:
    """Compute counts and percentages for each severity grade and its binary class, plus the class balance status."""
    severity_counts_df = (
        table.groupBy(col(target).alias("severity"))
        .agg(count("*").alias("records"))
        .where(col("severity").isNotNull())
        .withColumn("target", binary_class(col("severity")))
    )
    is_positive = col("target") == 1
    totals = severity_counts_df.agg(
        struct(
            total("records").alias("all"), sum_if(is_positive, "records").alias("ill")
        )
    ).scalar()
    total_count = col("sizes.all")
    positive_count = col("sizes.ill")
    class_count = when(is_positive, positive_count).otherwise(
        total_count - positive_count
    )
    return severity_counts_df.withColumn("sizes", totals).select(
        "severity",
        "target",
        class_label(col("target")).alias("label"),
        "records",
        (100.0 * col("records") / total_count).alias("pct"),
        class_count.alias("class_records"),
        (100.0 * class_count / total_count).alias("class_pct"),
        balance_status(positive_count / total_count).alias("balance"),
    )


def histograms(table: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute each column's mean and an equal-width histogram from its min to its max, including empty bins.

    The first scan finds the ranges and the second counts values, so only bin counts are shuffled.
    """
    bin_template = "int(if({x} = {high}, {last}, floor(try_divide({bins} * ({x} - {low}), {high} - {low}))))"
    ranges = aggregate_per_column(
        table, columns, {"low": "min({x})", "high": "max({x})", "mean": MEAN}
    ).collect()
    bin_exprs, bin_edges = {}, []
    for feature, low, high, mean in ranges:
        effective_bins = 0 if low is None else bins if low < high else 1
        bin_exprs[feature] = expr(
            render(
                bin_template,
                feature,
                low=low,
                high=high,
                bins=bins,
                last=effective_bins - 1,
            )
        )
        for bin_index in range(effective_bins):
            lower, upper = (
                low + edge * (high - low) / bins for edge in (bin_index, bin_index + 1)
            )
            bin_edges.append(
                {
                    "feature": feature,
                    "bin": bin_index,
                    "lower_edge": lower,
                    "upper_edge": upper,
                    "mean": mean,
                }
            )
    # Clamp the bin index: floating-point rounding can push a value just below the maximum past the last bin.
    bin_counts_df = (
        value_counts(table.withColumns(bin_exprs), columns)
        .where(col("value").isNotNull())
        .groupBy("feature", least("value", lit(bins - 1)).alias("bin"))
        .agg(F.sum("records").alias("n"))
    )
    schema = (
        "feature string, bin int, lower_edge double, upper_edge double, mean double"
    )
    return (
        create_local_dataframe(table.sparkSession, bin_edges, schema)
        .join(broadcast(bin_counts_df), ["feature", "bin"], "left")
        .selectExpr(
            "feature", "bin", "lower_edge", "upper_edge", "coalesce(n, 0) AS n", "mean"
        )
    )


def _compute_outlier_bounds(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles and IQR bounds. With one row per feature (or feature and class), they are safe to broadcast."""
    return broadcast(
        ranked_df.groupBy(*keys).agg(*quartiles()).withColumns(outlier_bound_columns())
    )


def _is_outlier() -> Column:
    return (col("value") < col("lower_bound")) | (col("value") > col("upper_bound"))


def box_statistics(counts: DataFrame, binary_column: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier count per feature and class, from counts grouped by ``binary_column``."""
    keys = ["feature", binary_column]
    ranked_df = rank_values(counts.dropna(subset=["value", binary_column]), keys)
    inlier_value = when(~_is_outlier(), col("value"))
    return (
        ranked_df.join(_compute_outlier_bounds(ranked_df, keys), keys)
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("n"),
            *(first(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            sum_if(_is_outlier(), "records").alias("outliers"),
        )
    )


def outlier_counts(counts: DataFrame) -> DataFrame:
    """Compute each feature's IQR bounds, outlier count and outliers as a percentage of all rows."""
    ranked_df = rank_values(counts, ["feature"])
    outlier_count = sum_if(_is_outlier(), "records")
    return (
        ranked_df.join(_compute_outlier_bounds(ranked_df, ["feature"]), "feature")
        .groupBy("feature")
        .agg(
            *(
                first(name).alias(name)
                for name in ("q1", "q3", "lower_bound", "upper_bound")
            ),
            outlier_count.alias("outliers"),
            try_divide(100.0 * outlier_count, F.sum("records")).alias("outlier_pct"),
        )
    )


def find_outliers(
    table: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return each value outside its column's IQR bounds, with its row's ``passthrough_cols`` and the bound crossed."""
    bounds_df = _compute_outlier_bounds(
        rank_values(value_counts(table, columns), ["feature"]), ["feature"]
    )
    is_low = col("value") < col("lower_bound")
    return (
        table.unpivot(list(passthrough_cols), list(columns), "feature", "value")
        .join(bounds_df, "feature")
        .where(_is_outlier())
        .select(
            *passthrough_cols,
            "feature",
            col("value").alias("reading"),
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, col("lower_bound"))
            .otherwise(col("upper_bound"))
            .alias("crossed_bound"),
        )
    )


def compute_approx_profile(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles per column and count exactly the values outside their IQR bounds, in two scans with no sort."""
    agg_templates = {
        "n": "count({x})",
        "min_value": "min({x})",
        "max_value": "max({x})",
    }
    agg_templates |= {
        name: f"{APPROX_QUARTILES_TEMPLATE}[{index}]"
        for index, name in enumerate(QUARTILES)
    }
    # Estimates depend on sketch merge order, so collect them as literals before counting outliers.
    estimates_df = aggregate_per_column(table, columns, agg_templates).withColumns(
        outlier_bound_columns()
    )
    literal_templates = {
        name: f"{data_type}({{{name}}})"
        for name, data_type in estimates_df.drop("feature").dtypes
    }
    outlier_templates = {
        "outliers": "count_if({x} < {lower_bound} OR {x} > {upper_bound})"
    }
    return aggregate_per_column(
        table,
        columns,
        literal_templates | outlier_templates,
        constants=_collect_stats_by_feature(estimates_df),
    )


def compute_drift(
    training_df: DataFrame, serving_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure drift between training and serving data for each column.

    Reports the count, mean and standard deviation of both datasets, the standardized mean shift, and the number of
    serving values outside the training range.
    """
    agg_templates = {
        "train_n": "bigint({n})",
        "train_mean": "{mean}",
        "train_std": "{stddev}",
        "served_n": "count({x})",
        "served_mean": MEAN,
        "served_std": POPULATION_STDDEV,
        "shift": "try_divide(avg({x}) - {mean}, {stddev})",
        "outside": "count_if({x} < {min_value} OR {x} > {max_value})",
    }
    return aggregate_per_column(
        serving_df,
        columns,
        agg_templates,
        constants=_collect_stats_by_feature(
            compute_summary_stats(training_df, columns, sample=False)
        ),
    )


def _collect_stats_by_feature(stats_df: DataFrame) -> dict[str, dict]:
    """Collect ``aggregate_per_column`` output into a dict keyed by feature, for use as ``constants`` in a later call."""
    return {row.feature: row.asDict() for row in stats_df.collect()}
