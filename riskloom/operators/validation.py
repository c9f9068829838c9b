"""Validate DataFrames against the scoring service's input rules."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    struct,
    try_divide,
    when,
)

from riskloom.functions.templates import array_of, render
from riskloom.operators.readings import coerce_to_numeric, aggregate_per_column
from riskloom.runtime import collect_bounded

MAX_RULES = 1_000

_IS_FRACTIONAL_TEMPLATE = "({feature_kind} = 'categorical' AND {x} != rint({x}))"
# A value conforms if it is unchanged by rounding (categorical features only) and clamping to the bounds.
# The expression is non-nullable, which keeps the generated code small.
_CONFORMS_TEMPLATE = "({x} <=> least(greatest(if({feature_kind} = 'categorical', rint({x}), {x}), {min_value}), {max_value}))"


@dataclass(frozen=True)
class Rule:
    """Validation rule for one feature. Bounds are inclusive, and categorical values must be integers."""

    feature: str
    feature_kind: str
    min_value: float
    max_value: float
    description: str


def collect_catalog_rules(catalog_df: DataFrame) -> list[Rule]:
    """Collect the rules from a feature catalog, sorted by ``ordinal``."""
    rows = sorted(
        collect_bounded(catalog_df, MAX_RULES, "features in the catalogue"),
        key=lambda row: row.ordinal,
    )
    return [
        Rule(
            row.feature, row.feature_kind, row.min_value, row.max_value, row.description
        )
        for row in rows
    ]


def _render_for_rules(template: str, rules: Sequence[Rule]) -> list[str]:
    return [render(template, rule.feature, **asdict(rule)) for rule in rules]


def satisfies_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row has every feature and satisfies all rules. Apply ``coerce_to_numeric`` first."""
    return expr(" AND ".join(["true", *_render_for_rules(_CONFORMS_TEMPLATE, rules)]))


def rule_violations(rules: Sequence[Rule], is_absent: str = "{x} IS NULL") -> Column:
    """Return each feature's first violation as ``feature:rule``. Apply ``coerce_to_numeric`` first.

    The ``is_absent`` template distinguishes a ``missing`` value from one provided with the wrong ``type``.
    """
    violation_template = (
        f"{{feature}} || CASE WHEN {is_absent} THEN ':missing' WHEN {{x}} IS NULL OR {_IS_FRACTIONAL_TEMPLATE} THEN ':type' "
        f"WHEN NOT {_CONFORMS_TEMPLATE} THEN ':range' END"
    )
    return array_compact(array_of(_render_for_rules(violation_template, rules)))


def validate(raw_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_valid`` and ``violations`` to ``raw_df``, leaving its original columns unchanged."""
    return (
        coerce_to_numeric(
            raw_df.withColumn("_raw", struct("*")), [rule.feature for rule in rules]
        )
        .withColumn("is_valid", satisfies_rules(rules))
        .withColumn(
            "violations",
            when(col("is_valid"), array()).otherwise(rule_violations(rules)),
        )
        .select("_raw.*", "is_valid", "violations")
    )


def compute_conformance(raw_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count each feature's missing, fractional, below-minimum, above-maximum and conforming values."""
    aggregates = {
        "feature_kind": "{feature_kind}",
        "description": "{description}",
        "missing": "count(*) - count({x})",
        "fractional": f"count_if({_IS_FRACTIONAL_TEMPLATE})",
        "below": f"count_if({{x}} < {{min_value}} AND NOT {_IS_FRACTIONAL_TEMPLATE})",
        "above": f"count_if({{x}} > {{max_value}} AND NOT {_IS_FRACTIONAL_TEMPLATE})",
        "rows": "count(*)",
    }
    constants = {rule.feature: asdict(rule) for rule in rules}
    return (
        aggregate_per_column(
            coerce_to_numeric(raw_df, list(constants)),
            list(constants),
            aggregates,
            constants=constants,
        )
        .withColumn("conforming", expr("rows - missing - fractional - below - above"))
        .withColumn("conforming_share", try_divide("conforming", "rows"))
        .drop("rows")
    )
