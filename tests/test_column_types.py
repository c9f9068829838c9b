"""Tests for column type inference and for validating tables against a model signature."""

import numpy as np
import pytest

from riskloom.errors import UnusableDataError
from riskloom.models.package import ModelPackage
from riskloom.plans.profiling.job import run_csv_profile, run_profile
from riskloom.plans.profiling.queries import profile_any_csv
from riskloom.plans.scoring.queries import model_signature_check
from riskloom.sources.formats import publish_csv, read_parquet
from riskloom.sources.tables import read_table
from tests.support import is_finite, collect_rows_by_key


def test_non_numeric_value_makes_column_text_regardless_of_name(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        "age,y,b.m i,empty\n1,0, 1e1 ,\n2,1,NA,None\ninf,2,30.,\n4,3,+40, \n"
    )
    profile = collect_rows_by_key(
        run_csv_profile(spark, f"{tmp_path}/any.csv", "y", f"{tmp_path}/out"),
        "column_name",
    )
    actual = {
        name: (row["data_kind"], row["gaps"], row["median"], row["label_r"])
        for name, row in profile.items()
    }
    assert actual == {
        "age": ("text", 0, None, None),
        "y": ("numeric", 0, 1.5, pytest.approx(1)),
        "b.m i": ("numeric", 1, 30, pytest.approx(1)),
        "empty": ("numeric", 4, None, None),
    }


def test_profiles_csv_without_numeric_columns(spark, tmp_path):
    (tmp_path / "any.csv").write_text("name\nsomeone\n")
    (row,) = run_csv_profile(
        spark, f"{tmp_path}/any.csv", "name", f"{tmp_path}/out"
    ).collect()
    assert row == ("name", "text", 0, 1, *[None] * 8)


def test_profiles_exported_tables_from_their_values(spark, awkward_dir, awkward_rows):
    profile = collect_rows_by_key(
        profile_any_csv(spark, awkward_dir), "table_name", "column_name"
    )
    assert [
        profile["exams", "ca"]["data_kind"],
        profile["scored_outcomes", "scored_at"]["data_kind"],
    ] == ["text"] * 2
    exams = [row for row in awkward_rows["exams"] if is_finite(row.get("chol"))]
    chol_stats = profile["exams", "chol"]
    values = [row["chol"] for row in exams]
    pairs = [
        (row["chol"], row["target"]) for row in exams if is_finite(row.get("target"))
    ]
    expected = [
        len(values),
        np.std(values, ddof=1),
        np.quantile(values, 0.75),
        np.corrcoef(pairs, rowvar=False)[0, 1],
    ]
    assert [
        chol_stats[name] for name in ("n", "stddev", "q3", "label_r")
    ] == pytest.approx(expected)


def test_profile_includes_added_numeric_column(spark, awkward_dir, tmp_path):
    cohort = read_table(spark, awkward_dir, "cohort").selectExpr(
        "*", "20 + 9 * target AS bmi", "'x' AS note"
    )
    run_profile(spark, publish_csv(cohort, f"{tmp_path}/processed"), {}, str(tmp_path))
    for name in ("statistics", "histograms", "outliers", "top_correlations"):
        features = {
            row.feature for row in read_parquet(spark, f"{tmp_path}/{name}").collect()
        }
        assert "bmi" in features and "note" not in features


def test_validates_tables_against_saved_signatures(
    spark, awkward_dir, awkward_rows, tmp_path
):
    checks = collect_rows_by_key(
        model_signature_check(spark, awkward_dir, str(tmp_path)),
        "model_name",
        "table_name",
        "feature",
    )
    served_checks = {
        key[1:]: row for key, row in checks.items() if key[0] == "logistic:1.0.0"
    }
    exams = awkward_rows["exams"]
    inputs = {feature for _, feature in served_checks}
    assert [
        served_checks[table, "cp"]["status"]
        for table in ("cohort", "exams", "scored_outcomes")
    ] == [
        "ok",
        "convertible",
        "absent",
    ]
    assert served_checks["exams", "chol"]["gaps"] == sum(
        not is_finite(row.get("chol")) for row in exams
    )
    assert served_checks["exams", "cp"]["scorable_rows"] == sum(
        all(map(is_finite, map(row.get, inputs))) for row in exams
    )
    assert list(served_checks["scored_outcomes", "age"].values())[3:] == [
        "double",
        "absent",
        None,
        False,
        0,
    ]

    forest = ModelPackage.load(spark, f"{tmp_path}/models/forest")
    cohort = read_table(spark, awkward_dir, "cohort")
    assert forest.score(cohort).where("probability >= 0").count() == len(
        awkward_rows["cohort"]
    )
    missing_col, mistyped_col, *_ = forest.signature.inputs
    with pytest.raises(
        UnusableDataError, match=f"{missing_col} is absent, {mistyped_col} is mistyped"
    ):
        forest.score(
            cohort.withColumn(mistyped_col, cohort[mistyped_col].cast("string")).drop(
                missing_col
            )
        )
