"""Queries that train models on the cohort. Each raises an error unless both classes are present."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import RiskloomError
from riskloom.models.grouped_logistic import fit_per_group
from riskloom.models.logistic import LogisticRegression, fit_models_jointly
from riskloom.models.package import SERVED_VERSION, ModelPackage
from riskloom.models.training_set import NO_FOLD
from riskloom.operators.responses import PREDICTION_COLUMNS
from riskloom.plans.scoring.job import load_model
from riskloom.plans.training.retraining import run_retraining
from riskloom.runtime import create_local_dataframe, materialize, resolve_output_dir
from riskloom.schema import MODEL_FEATURES, TARGET
from riskloom.sources.tables import read_table, snapshot_cohort


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = SERVED_VERSION,
) -> DataFrame:
    """Train both estimators on the cleaned exams and promote one only if it outperforms the served model on the cohort.

    ``model`` is a version in ``model_terms`` or a model package path. ROC-AUC ties are broken in favour of the served
    model, then the logistic regression.
    """
    exams_df, cohort_df = (
        read_table(spark, data_dir, name) for name in ("exams", "cohort")
    )
    return run_retraining(
        exams_df,
        cohort_df,
        load_model(spark, data_dir, model),
        resolve_output_dir(spark, output_dir),
    )


def logistic_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default logistic regression separately for every clinic that has both classes.

    ``weights`` follow the order of ``MODEL_FEATURES``. Features are standardised within each clinic.
    """
    return fit_per_group(
        read_table(spark, data_dir, "cohort"),
        "source",
        "record_id",
        TARGET,
        MODEL_FEATURES,
    )
