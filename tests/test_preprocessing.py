"""Imputation, scaling and encoding on five synthetic patients, with results that can be verified by hand."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom.errors import MissingOutputError
from riskloom.functions.diagnosis import binary_class, decision_columns
from riskloom.models.preprocessing import Preprocessor, append_indicators
from riskloom.operators.cleaning import fit_fill_values
from riskloom.plans.cleaning.queries import impute_exams
from riskloom.plans.features import queries
from riskloom.runtime import create_local_dataframe
from riskloom.schema import FILE_COLUMNS
from riskloom.sources.formats import read_parquet
from tests.support import collect_rows_by_key, collect_rows, write_tables

COLUMNS = ("id", "age", "oldpeak", "chol", "cp", "fbs", "target")
SCHEMA = ", ".join(f"{name} double" for name in COLUMNS)
PATIENTS = [
    (0, 40, 0.1, None, 10, None, 2),
    (1, 50, 0.1, None, 2, None, 0),
    (2, None, 0.1, None, 2, None, None),
    (3, 60, 0.1, None, 10, None, 3),
    (4, 90, 0.1, None, 0, None, 1),
]


@pytest.fixture(scope="module")
def patients(spark):
    return create_local_dataframe(
        spark, [dict(zip(COLUMNS, row)) for row in PATIENTS], SCHEMA
    )


def test_fill_values_are_medians_and_smallest_modes(patients):
    numeric_cols = ["age", "chol", "absent"]
    categorical_cols = ["cp", "fbs", "also absent"]
    assert fit_fill_values(patients, numeric_cols, categorical_cols) == {
        "age": 55,
        "cp": 2,
        "fbs": 0,
    }
    assert fit_fill_values(patients, numeric_cols, [], zero_empty_measures=True) == {
        "age": 55,
        "chol": 0,
    }
    assert fit_fill_values(patients, ["absent"], []) == {}


def test_null_diagnosis_stays_null_unless_default_class_is_set(patients):
    classes_df = patients.orderBy("id").select(
        binary_class(col("target")), binary_class(col("target"), if_missing=0)
    )
    assert classes_df.collect() == [(1, 1), (0, 0), (None, 0), (1, 1), (1, 1)]


def test_decisions_at_threshold_boundaries(spark):
    df = create_local_dataframe(
        spark,
        [{"probability": p} for p in (0.29, 0.3, 0.5, 0.51, 0.7, None)],
        "probability double",
    )
    decisions = [row[1:] for row in df.withColumns(decision_columns()).collect()]
    assert decisions == [
        (0, "Low"),
        (0, "Medium"),
        (0, "Medium"),
        (1, "Medium"),
        (1, "High"),
        (None, None),
    ]


def test_scaling_uses_population_stddev_and_maps_constant_columns_to_zero(patients):
    scaler = Preprocessor.fit(patients, ["age", "oldpeak", "chol", "absent"])
    scaled = collect_rows_by_key(scaler.scale(patients, suffix="_scaled"), "id")
    assert (scaled[0]["age"], scaled[0]["age_scaled"]) == (
        40,
        pytest.approx(-20 / math.sqrt(350)),
    )
    assert scaled[2]["age_scaled"] is None
    assert {(row["oldpeak_scaled"], row["chol_scaled"]) for row in scaled.values()} == {
        (0, None)
    }


def test_encoding_sorts_categories_numerically_and_drops_first(patients):
    assert [
        term.name for term in Preprocessor.fit(patients, ["age"], ["cp", "fbs"]).terms
    ] == ["age", "cp_2", "cp_10"]
    encoded_df, indicator_cols = append_indicators(
        patients, ["cp", "fbs", "target", "absent"]
    )
    assert indicator_cols == [
        "cp_2",
        "cp_10",
        "target_1",
        "target_2",
        "target_3",
        "target_nan",
    ]
    assert encoded_df.columns == [*COLUMNS, *indicator_cols]


def test_preprocessor_round_trips_and_transforms_new_rows_without_refitting(
    spark, patients, tmp_path
):
    preprocessor = Preprocessor.fit(patients, ["age"], ["cp"], fills={"age": 60.0})
    preprocessor.save(spark, str(tmp_path))
    assert Preprocessor.load(spark, str(tmp_path)) == preprocessor
    new_df = create_local_dataframe(
        spark, [{"id": 0, "cp": 10}, {"id": 1, "age": 60, "cp": 7}], SCHEMA
    )
    transformed_df = preprocessor.transform(new_df).select(
        "age", "indicators", "unknown_codes"
    )
    assert transformed_df.collect() == [(0, [0, 1], 0), (0, [0, 0], 1)]


def test_transform_without_fitted_preprocessor_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingOutputError, match="No fitted preprocessor"):
        queries.transform_new_exams(spark, awkward_dir, preprocessor_path=str(tmp_path))


def test_feature_lists_are_configurable(spark, awkward_dir, tmp_path):
    subset_df = queries.preprocess_exams(
        spark, awkward_dir, str(tmp_path), measures=["age", "absent"], codes=[]
    )
    assert subset_df.columns == ["exam_id", "age", "indicators", "target"]
    assert {len(row["indicators"]) for row in collect_rows(subset_df)} == {0}
    assert Preprocessor.load(spark, f"{tmp_path}/preprocessor").to_dict()[
        "output_names"
    ] == ["age"]
    passthrough_df = queries.preprocess_exams(spark, awkward_dir, measures=[], codes=[])
    assert (
        set(passthrough_df.columns) > set(FILE_COLUMNS)
        and passthrough_df.where("chol IS NULL OR ca IS NULL").isEmpty()
    )
    assert (
        impute_exams(spark, awkward_dir, codes=["sex"]).dtypes
        == impute_exams(spark, awkward_dir).dtypes
    )


def test_columns_missing_from_input_are_not_added(spark, awkward_dir, tmp_path):
    exams = pq.read_table(f"{awkward_dir}/exams.parquet").drop_columns(
        ["slope", "chol"]
    )
    pq.write_table(exams, tmp_path / "exams.parquet")
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    queries.one_hot_encode(spark, data_dir, output_dir)
    output_cols = [
        *impute_exams(spark, data_dir).columns,
        *queries.scale_measures(spark, data_dir).columns,
        *queries.preprocess_exams(spark, data_dir, output_dir).columns,
        *Preprocessor.load(spark, f"{output_dir}/preprocessor").features,
        *read_parquet(spark, f"{output_dir}/encoded").columns,
    ]
    assert "age_scaled" in output_cols and not [
        name for name in output_cols if name.startswith(("slope", "chol"))
    ]


def test_encoding_supports_high_cardinality_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"exams": [{"exam_id": i, "cp": i / 7, "source": "a"} for i in range(11_000)]},
    )
    encoded_df = queries.preprocess_exams(spark, data_dir, measures=[], codes=["cp"])
    assert (
        encoded_df.where(
            "size(indicators) = 10999 AND array_position(indicators, 1) = exam_id"
        ).count()
        == 11_000
    )


def test_encoded_table_preserves_original_values(
    spark, awkward_dir, awkward_rows, tmp_path
):
    active_indicators = collect_rows_by_key(
        queries.one_hot_encode(spark, awkward_dir, str(tmp_path), codes=["cp"]),
        "exam_id",
    )
    stored = collect_rows_by_key(read_parquet(spark, f"{tmp_path}/encoded"), "exam_id")
    exam = next(row for row in awkward_rows["exams"] if row["cp"] == 2.5)
    assert active_indicators[exam["exam_id"]]["ones"] == ["cp_2"]
    assert [stored[exam["exam_id"]][name] for name in ("cp", "ca", "cp_2", "cp_3")] == [
        2.5,
        exam["ca"],
        1,
        0,
    ]
