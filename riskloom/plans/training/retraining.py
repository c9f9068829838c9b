"""Champion/challenger retraining on new exams. The served model is replaced only if a new model outperforms it."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.errors import UnusableDataError
from riskloom.functions.clock import utc_now
from riskloom.models.logistic import LogisticRegression
from riskloom.models.package import ModelPackage
from riskloom.operators.cleaning import clean
from riskloom.operators.evaluation import METRICS, compute_binary_metrics
from riskloom.operators.readings import coerce_to_numeric
from riskloom.plans.training.jobs import QUICK_FOREST, with_metrics
from riskloom.plans.training.run_log import log_comparison
from riskloom.plans.training.study import Inputs, open_study
from riskloom.runtime import run_concurrently, create_local_dataframe
from riskloom.schema import CATEGORICAL_FEATURES, FILE_COLUMNS, NUMERIC_FEATURES, TARGET
from riskloom.settings import ALL_ROWS
from riskloom.sources.formats import publish_parquet

SERVED_MODEL_NAME = "served"
_SCHEMA = (
    f"model_name string, train_size bigint, test_size bigint, {' double, '.join(METRICS)} double, best_model string, "
    "best_model_score double, promoted boolean"
)


def run_retraining(
    exams_df: DataFrame, test_df: DataFrame, served_model: ModelPackage, output_dir: str
) -> DataFrame:
    """Clean ``exams_df``, train both estimators and publish the best model by test ROC-AUC, including ``served_model``.

    ``test_df`` is never used for training. Writes ``processed``, a numbered version of each new model under ``models``
    and four runs to ``training_runs.parquet``. ``best_model`` is written last, so an interrupted run leaves it intact.
    """
    spark = exams_df.sparkSession
    started_at = utc_now()
    cleaned_df = clean(
        coerce_to_numeric(exams_df, FILE_COLUMNS),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        TARGET,
    )
    with open_study(
        publish_parquet(cleaned_df, f"{output_dir}/processed"), ALL_ROWS, Inputs.ENCODED
    ) as study:
        challengers = run_concurrently(
            spark,
            [
                partial(study.fit, estimator)
                for estimator in (LogisticRegression(), QUICK_FOREST)
            ],
        )
    candidates = [
        replace(
            served_model,
            name=SERVED_MODEL_NAME,
            details={"params": {"version": served_model.version}},
        ),
        *challengers,
    ]
    outcomes_df = study.outcomes(
        candidates, test_df.withColumn("data_split", lit("test"))
    ).dropna()
    test_metrics = {
        row.model_name: row.asDict()
        for row in compute_binary_metrics(outcomes_df, ["model_name"]).collect()
    }
    if any(
        test_metrics.get(model.name, {}).get("roc_auc") is None for model in candidates
    ):
        raise UnusableDataError("Testing needs rows of both classes.")

    candidates = [with_metrics(model, test_metrics[model.name]) for model in candidates]
    best_model = max(candidates, key=lambda model: test_metrics[model.name]["roc_auc"])
    run_concurrently(
        spark,
        [
            partial(model.save, spark, f"{output_dir}/models/{model.name}")
            for model in candidates[1:]
        ],
    )
    log_comparison(spark, output_dir, study, started_at, candidates, best_model)
    (served_model if best_model.name == SERVED_MODEL_NAME else best_model).save(
        spark, f"{output_dir}/best_model"
    )

    best_model_summary = {
        "best_model": best_model.name,
        "best_model_score": test_metrics[best_model.name]["roc_auc"],
    }
    rows = [
        test_metrics[model.name]
        | best_model_summary
        | {
            "train_size": model.details.get("train_size"),
            "test_size": test_metrics[model.name]["records"],
            "promoted": model is best_model and best_model.name != SERVED_MODEL_NAME,
        }
        for model in candidates
    ]
    return create_local_dataframe(spark, rows, _SCHEMA)
