"""Model signatures (input and output schemas) and validation of DataFrames against them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from riskloom.errors import UnusableDataError
from riskloom.functions.templates import array_of, render
from riskloom.operators.readings import coerce_to_numeric, numeric_columns
from riskloom.schema import CATEGORICAL_FEATURES

OUTPUTS = {"probability": "double", "prediction": "int", "risk_level": "string"}
REJECTED_STATUSES = ("absent", "mistyped")


@dataclass(frozen=True)
class Signature:
    """Input and output column names with their SQL types. Validation ignores column order and extra columns."""

    inputs: Mapping[str, str]
    outputs: Mapping[str, str]

    @classmethod
    def of(cls, features: Sequence[str]) -> Self:
        """Build a classifier signature in which categorical features are ints and all others are doubles."""
        return cls(
            {
                name: "int" if name in CATEGORICAL_FEATURES else "double"
                for name in features
            },
            OUTPUTS,
        )

    def statuses(self, df: DataFrame) -> dict[str, str]:
        """Classify each input as ``ok``, ``convertible`` (another numeric type), ``mistyped`` or ``absent``."""
        dtypes = dict(df.dtypes)
        numeric_cols = numeric_columns(df)

        def get_status(name: str) -> str:
            if name in numeric_cols:
                return "ok" if dtypes[name] == self.inputs[name] else "convertible"
            return "mistyped" if name in dtypes else "absent"

        return {name: get_status(name) for name in self.inputs}

    def enforce(self, df: DataFrame) -> None:
        """Raise ``UnusableDataError`` listing all absent or mistyped inputs, if there are any."""
        if errors := [
            f"{name} is {status}"
            for name, status in self.statuses(df).items()
            if status in REJECTED_STATUSES
        ]:
            raise UnusableDataError(f"The table cannot be scored: {', '.join(errors)}.")


def check_signatures(df: DataFrame, signatures: Mapping[str, Signature]) -> DataFrame:
    """Report each model input's status and null count, and each model's scorable row count, in a single scan."""
    check_exprs = []
    for model_name, signature in signatures.items():
        statuses = signature.statuses(df)
        is_accepted = not set(statuses.values()) & set(REJECTED_STATUSES)
        scorable_sql = (
            " AND ".join(render("{x} IS NOT NULL", name) for name in statuses)
            if is_accepted
            else "false"
        )
        for name, status in statuses.items():
            null_count_sql = (
                "bigint(NULL)"
                if status in REJECTED_STATUSES
                else "count_if({x} IS NULL)"
            )
            literals = {
                "model_name": model_name,
                "feature": name,
                "expected_type": signature.inputs[name],
                "status": status,
            }
            fields = render(
                ", ".join(
                    [
                        *(f"{{{key}}} AS {key}" for key in literals),
                        f"{null_count_sql} AS gaps",
                    ]
                ),
                name,
                **literals,
            )
            check_exprs.append(
                f"struct({fields}, {is_accepted} AS accepted, count_if({scorable_sql}) AS scorable_rows)"
            )
    return (
        coerce_to_numeric(df, numeric_columns(df))
        .agg(array_of(check_exprs).alias("all"))
        .select(inline("all"))
    )
