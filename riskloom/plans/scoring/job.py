"""Scoring jobs for captured requests. Each body is parsed and scored once, and all outputs reuse the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.models.package import ModelPackage
from riskloom.operators import responses
from riskloom.operators.requests import (
    BATCH_ENDPOINT,
    SINGLE_ENDPOINT,
    validate_patients,
    validate_requests,
    is_accepted,
    get_rejected_requests,
    deduplicate_requests,
)
from riskloom.operators.validation import Rule
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.formats import publish_json, publish_parquet
from riskloom.sources.tables import read_table


def load_model(spark: SparkSession, data_dir: str, model: str) -> ModelPackage:
    """Load a model package. ``model`` is either a package path or a version in the ``model_terms`` table."""
    if "/" in model:
        return ModelPackage.load(spark, model)
    return ModelPackage.from_terms(read_table(spark, data_dir, "model_terms"), model)


def answer(validated: DataFrame, package: ModelPackage) -> DataFrame:
    """Add predictions and ``model_version`` to patients in accepted requests. Keep ``body`` only for rejected ones."""
    return responses.mask_rejected_predictions(package.score(validated)).withColumns(
        {
            "model_version": when(is_accepted(), package.version),
            "body": when(~is_accepted(), col("body")),
        }
    )


def run_single_scoring(
    requests: DataFrame, rules: Sequence[Rule], package: ModelPackage, output_dir: str
) -> DataFrame:
    """Score single-patient requests and publish ``responses``, ``quarantine`` and ``prediction_counts``."""
    scored = materialize(
        answer(
            validate_patients(deduplicate_requests(requests, SINGLE_ENDPOINT), rules),
            package,
        )
    )
    run_concurrently(
        requests.sparkSession,
        [
            lambda: publish_json(
                responses.build_single_responses(scored), f"{output_dir}/responses"
            ),
            lambda: publish_parquet(
                get_rejected_requests(scored), f"{output_dir}/quarantine"
            ),
            lambda: publish_parquet(
                responses.count_predictions(scored), f"{output_dir}/prediction_counts"
            ),
        ],
    )
    return scored.select(
        "request_id", "http_status", "model_version", *responses.PREDICTION_COLUMNS
    )


def run_batch_scoring(
    requests: DataFrame, rules: Sequence[Rule], package: ModelPackage, output_dir: str
) -> DataFrame:
    """Score batch requests and publish ``responses`` and ``quarantine``.

    The result has one row per patient in an accepted request, and one row with ``patient_id`` 0 per rejected request.
    """
    validated = validate_requests(deduplicate_requests(requests, BATCH_ENDPOINT), rules)
    scored = materialize(responses.with_batch_totals(answer(validated, package)))
    run_concurrently(
        requests.sparkSession,
        [
            lambda: publish_json(
                responses.build_batch_responses(scored), f"{output_dir}/responses"
            ),
            lambda: publish_parquet(
                get_rejected_requests(scored), f"{output_dir}/quarantine"
            ),
        ],
    )
    return scored.where(is_accepted() | (col("patient_id") <= 1)).select(
        "request_id",
        when(is_accepted(), col("patient_id")).otherwise(0).alias("patient_id"),
        "http_status",
        *responses.PREDICTION_COLUMNS,
        *responses.BATCH_TOTAL_COLUMNS,
    )
