"""Standard scaling of continuous features and one-hot encoding of categorical ones, with persistable fitted state.

Spark ML's own stages differ in ways that change a model: its scaler divides by the sample standard deviation, its
indexer sorts numbers as strings, and its encoder drops the last category rather than the smallest.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, expr, struct

from riskloom.functions.numeric import MEAN, POPULATION_STDDEV, TRUNCATE_TO_BIGINT
from riskloom.functions.templates import apply_template, render, sum_expressions
from riskloom.operators.cleaning import fill_missing
from riskloom.operators.readings import (
    coerce_to_numeric,
    existing_columns,
    aggregate_per_column,
    value_counts,
)
from riskloom.runtime import run_concurrently, create_local_dataframe
from riskloom.sources.formats import publish_documents, read_document

SCALED = "scaled"
INDICATOR = "indicator"
MISSING_CATEGORY = "nan"
# A column's mean and population standard deviation; a constant column is divided by 1.
SCALING_STATS = {
    "center": MEAN,
    "spread": f"if({POPULATION_STDDEV} > 0, stddev_pop({{x}}), 1)",
}
# Pass a column's categories as JSON so they add one literal to the query plan, regardless of cardinality.
_ONE_HOT = "transform(from_json({categories}, 'array<double>'), _category -> int(_category <=> {x}))"
_IS_UNKNOWN = "if(array_contains(from_json({categories}, 'array<double>'), {x}), 0, 1)"
_STATE_FILE = "preprocessor.json"


@dataclass(frozen=True)
class Term:
    """One model input: either ``(feature - center) / spread`` or a 0/1 indicator for ``feature == center``."""

    term_kind: str
    feature: str
    center: float | None = 0.0
    spread: float = 1.0

    @property
    def name(self) -> str:
        """The feature name, suffixed with the category for an indicator, e.g. ``cp_2``."""
        if self.term_kind == SCALED:
            return self.feature
        return f"{self.feature}_{int(self.center) if self.center.is_integer() else self.center}"

    @property
    def sql(self) -> str:
        """The term as a SQL expression of type double. A null feature yields null if scaled and 0 for an indicator."""
        template = (
            "(({x} - {center}) / {spread})"
            if self.term_kind == SCALED
            else "double({x} <=> {center})"
        )
        return render(template, self.feature, center=self.center, spread=self.spread)


def fit_scales(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float]]:
    """Compute each column's ``SCALING_STATS`` in a single scan. The center is None if a column has no values."""
    if not columns:
        return {}
    return {
        row.feature: (row.center, row.spread)
        for row in aggregate_per_column(df, columns, SCALING_STATS).collect()
    }


def fit_categories(
    df: DataFrame, columns: Sequence[str], *, with_missing: bool = False
) -> dict[str, list]:
    """Collect each column's distinct values in ascending order, in a single scan.

    If ``with_missing`` is set, None comes last for columns that contain nulls. Every encoded row has one entry per
    category, so the data collected to the driver is only as large as one output row.
    """
    categories = {name: [] for name in columns}
    if columns:
        rows = value_counts(df, columns).collect()
        for row in sorted(rows, key=lambda row: (row.value is None, row.value or 0)):
            if with_missing or row.value is not None:
                categories[row.feature].append(row.value)
    return categories


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state: imputation values, scaling statistics and categories for one-hot encoding."""

    scales: Mapping[str, tuple[float | None, float]]
    categories: Mapping[str, Sequence[float]] = field(default_factory=dict)
    fills: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scale_cols: Sequence[str],
        encode_cols: Sequence[str] = (),
        fills: Mapping[str, float] | None = None,
    ) -> Self:
        """Fit on ``df`` after imputing missing values with ``fills``. Columns not in ``df`` are skipped."""
        scale_cols, encode_cols, fills = (
            existing_columns(df, scale_cols),
            existing_columns(df, encode_cols),
            dict(fills or {}),
        )
        imputed_df = fill_missing(
            coerce_to_numeric(df, [*scale_cols, *encode_cols]), fills
        )
        scales, categories = run_concurrently(
            df.sparkSession,
            [
                lambda: fit_scales(imputed_df, scale_cols),
                lambda: fit_categories(imputed_df, encode_cols),
            ],
        )
        return cls(scales, categories, fills)

    @classmethod
    def passthrough(cls, columns: Sequence[str]) -> Self:
        """Create a preprocessor that passes ``columns`` to the model unchanged."""
        return cls(dict.fromkeys(columns, (0.0, 1.0)))

    @property
    def features(self) -> list[str]:
        """The required input columns."""
        return [*self.scales, *self.categories]

    @property
    def terms(self) -> list[Term]:
        """The model inputs in order: scaled columns, then indicators, dropping each column's smallest category."""
        scaled = [Term(SCALED, name, *scale) for name, scale in self.scales.items()]
        return scaled + [
            Term(INDICATOR, name, value)
            for name, values in self.categories.items()
            for value in values[1:]
        ]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Cast the features to numeric and impute missing values so that the ``terms`` can be evaluated."""
        return fill_missing(coerce_to_numeric(df, self.features), self.fills)

    def scale(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Standardise the scaled columns in place, or into new columns if ``suffix`` is given."""
        scaled = {
            term.feature + suffix: expr(term.sql)
            for term in self.terms
            if term.term_kind == SCALED
        }
        return self.prepare(df).withColumns(scaled)

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale in place and add the one-hot array ``indicators`` and the ``unknown_codes`` count.

        A null or a category not seen during fitting counts as unknown and is encoded like the smallest category.
        """
        categories = self.categories.items()
        one_hots = (
            expr(render(_ONE_HOT, name, categories=json.dumps(values[1:])))
            for name, values in categories
        )
        indicators = concat(array().cast("array<int>"), *one_hots)
        unknown_count = sum_expressions(
            render(_IS_UNKNOWN, name, categories=json.dumps(values))
            for name, values in categories
        )
        return self.scale(df).withColumns(
            {"indicators": indicators, "unknown_codes": unknown_count}
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the successfully fitted terms as a DataFrame, numbered from 1."""
        fitted = [term for term in self.terms if term.center is not None]
        rows = [
            {"ordinal": ordinal, "output_name": term.name, **asdict(term)}
            for ordinal, term in enumerate(fitted, 1)
        ]
        schema = "ordinal int, output_name string, term_kind string, feature string, center double, spread double"
        return create_local_dataframe(spark, rows, schema)

    def to_dict(self) -> dict:
        """Return the state as a JSON-serialisable dict, including the ordered output names for readers of the file."""
        return asdict(self) | {"output_names": [term.name for term in self.terms]}

    @classmethod
    def from_dict(cls, state: Mapping) -> Self:
        """Restore a preprocessor from the output of ``to_dict``."""
        return cls(
            {name: tuple(scale) for name, scale in state["scales"].items()},
            state["categories"],
            state["fills"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to ``path``, replacing any existing state."""
        publish_documents(
            spark, {_STATE_FILE: json.dumps(self.to_dict(), indent=2)}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the fitted state from ``path``. Raises ``MissingOutputError`` if none was saved."""
        return cls.from_dict(
            json.loads(read_document(spark, path, _STATE_FILE, "fitted preprocessor"))
        )


def append_indicators(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Append one-hot indicators for ``columns`` and return the DataFrame and the new column names.

    Values are truncated to integers, each column's first category is dropped, and nulls form a final category.
    Columns not in ``df`` are skipped.
    """
    columns = existing_columns(df, columns)
    truncated_df = coerce_to_numeric(
        df.withColumn("_raw", struct("*")), columns
    ).withColumns(apply_template(TRUNCATE_TO_BIGINT, columns))
    indicators = {
        f"{name}_{MISSING_CATEGORY if value is None else value}": render(
            "int({x} <=> {value})", name, value=value
        )
        for name, values in fit_categories(
            truncated_df, columns, with_missing=True
        ).items()
        for value in values[1:]
    }
    return truncated_df.selectExpr("_raw.*", *indicators.values()).toDF(
        *df.columns, *indicators
    ), list(indicators)
