"""Parsing numeric strings and rendering SQL templates."""

import itertools
import math

from pyspark.sql.functions import lit

from riskloom.functions.templates import apply_template, literal
from riskloom.operators.correlation import correlations, select_top_correlations
from riskloom.operators.readings import coerce_to_numeric
from riskloom.runtime import create_local_dataframe
from tests.awkward_tables import INVALID_NUMERIC_STRINGS, NUMERIC_STRINGS
from tests.support import collect_rows_by_key, parse_decimal, collect_rows


def test_numeric_coercion_accepts_only_valid_decimal_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("1.e-+ d\x0b", repeat=length)
    ]
    texts += NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS + ["9" * 400, "0." + "3" * 400]
    df = create_local_dataframe(
        spark,
        [{"text": text, "number": text} for text in set(texts)],
        "text string, number string",
    )
    parsed = {
        text: row["number"]
        for text, row in collect_rows_by_key(
            coerce_to_numeric(df, ["number"]), "text"
        ).items()
    }
    assert parsed == {text: parse_decimal(text) for text in texts}


def test_literals_round_trip_through_sql(spark):
    values = [
        0.1,
        -1e-300,
        1 / 3,
        math.inf,
        -(2**63),
        2**63 - 1,
        True,
        None,
        "it's a \\ {brace} ${x}",
        "a\nb",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_templates_support_special_characters_in_column_names(spark):
    column_name = "odd `name`, {x}.y"
    df = spark.range(1).select(lit(2).alias(column_name))
    assert collect_rows(df.withColumns(apply_template("{x} + 1", [column_name]))) == [
        {column_name: 3}
    ]


def test_correlation_is_stable_under_large_offset_and_breaks_ties_by_name(spark):
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id % 2 AS y", "id % 10 AS b", "1e9 - id % 10 AS a", "0.1D AS flat"
    )
    correlations_df = correlations(df, [("y", "b"), ("y", "a"), ("y", "flat")])
    first, second = sorted(
        collect_rows(select_top_correlations(correlations_df, "y")),
        key=lambda row: row["place"],
    )
    assert (first["feature"], second["feature"]) == ("a", "b")
    assert math.isclose(-first["r"], math.sqrt(0.25 / 8.25), rel_tol=1e-12)
