"""Type inference (numeric or text) for columns that were read as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from riskloom.functions.numeric import PARSE_DECIMAL
from riskloom.operators.readings import coerce_to_numeric, aggregate_per_column

# A value is missing if it is null, blank or a common missing-value marker.
IS_MISSING = r"(coalesce({x}, '') RLIKE r'\A(?:[ \t\r\n]*+|NA|N/A|n/a|NaN|nan|NULL|null|None)\z')"
_IS_NUMBER = f"(abs({PARSE_DECIMAL}) < double('inf')) IS TRUE"
_COLUMN_STATS = {
    "data_kind": f"if(count_if(NOT ({_IS_NUMBER} OR {IS_MISSING})) = 0, 'numeric', 'text')",
    "gaps": f"count_if({IS_MISSING})",
    "n": f"count(*) - count_if({IS_MISSING})",
}
INFERRED_TYPES_SCHEMA = "feature string, data_kind string, gaps bigint, n bigint"


def infer_column_types(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Row]]:
    """Cast each of ``columns`` to numeric if all its values are numbers or missing. Scans all rows.

    Also returns each column's inferred type and its missing and non-missing counts, in ``INFERRED_TYPES_SCHEMA``.
    """
    inferred_types = (
        aggregate_per_column(df, columns, _COLUMN_STATS).collect() if columns else []
    )
    return (
        coerce_to_numeric(
            df, [row.feature for row in inferred_types if row.data_kind == "numeric"]
        ),
        inferred_types,
    )
