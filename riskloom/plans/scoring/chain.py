"""End-to-end pipeline from landed files to served scores. Each stage reads the previous stage's persisted output."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.package import ModelPackage
from riskloom.operators.responses import PREDICTION_COLUMNS
from riskloom.operators.validation import Rule
from riskloom.plans.ingestion.job import run_ingestion
from riskloom.plans.scoring.job import run_single_scoring
from riskloom.plans.training.jobs import run_model_selection
from riskloom.settings import SMALL_GRIDS, TrainingSettings
from riskloom.sources import files, versions

logger = logging.getLogger(__name__)

_RESPONSE_SCHEMA = (
    "request_id bigint, probability double, prediction int, risk_level string"
)


def _fingerprint_input(df: DataFrame) -> list:
    """Return the row count and a checksum of file paths, sizes and modification times, falling back to row contents."""
    try:
        file_metadata = df.metadataColumn("_metadata")
        hash_input = df.select(
            file_metadata["file_path"],
            file_metadata["file_size"],
            file_metadata["file_modification_time"],
        )
    except AnalysisException:
        hash_input = df
    return hash_input.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(38, 0)))"
    ).collect()


def _resolve_run_dir(
    spark: SparkSession, output_dir: str, identity: str, resume: bool
) -> str:
    """Return the last run's directory if resuming an unfinished run with the same ``identity``, else create one."""
    run_marker = f"_RUN_{hashlib.sha256(identity.encode()).hexdigest()}"
    last_run_dir = next(reversed(versions.list_versions(spark, output_dir)), None)
    if (
        resume
        and last_run_dir
        and not versions.is_published(spark, last_run_dir)
        and files.exists(spark, f"{last_run_dir}/{run_marker}")
    ):
        return last_run_dir
    run_dir = versions.next_version_dir(spark, output_dir)
    files.write_text(spark, f"{run_dir}/{run_marker}", "")
    return run_dir


def run_pipeline(
    lines: DataFrame,
    requests: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    settings: TrainingSettings = SMALL_GRIDS,
    *,
    resume: bool = True,
) -> DataFrame:
    """Clean ``lines``, train and select the best model, then reload it to score the single-patient ``requests``.

    Each run is a version of ``output_dir`` with one subdirectory per stage. If the last run was interrupted and had
    the same settings, rules and inputs, it resumes after its last completed stage.
    """
    spark = lines.sparkSession
    run_dir = _resolve_run_dir(
        spark,
        output_dir,
        repr(
            (settings, rules, _fingerprint_input(lines), _fingerprint_input(requests))
        ),
        resume,
    )

    def load_best_model() -> ModelPackage:
        return ModelPackage.load(spark, f"{run_dir}/training/best_model")

    stages = {
        "ingestion": lambda stage_dir: run_ingestion(lines, stage_dir),
        "training": lambda stage_dir: run_model_selection(
            spark, f"{run_dir}/ingestion/processed", stage_dir, settings
        ),
        "scoring": lambda stage_dir: run_single_scoring(
            requests, rules, load_best_model(), stage_dir
        ),
    }
    for name, run_stage in stages.items():
        if versions.is_published(spark, f"{run_dir}/{name}"):
            logger.info("Stage %s of %s is already finished.", name, run_dir)
        else:
            run_stage(f"{run_dir}/{name}")
            versions.mark_published(spark, f"{run_dir}/{name}")
    versions.mark_published(spark, run_dir)

    responses = spark.read.schema(_RESPONSE_SCHEMA).json(
        versions.resolve_read_path(spark, f"{run_dir}/scoring/responses")
    )
    return responses.select(
        "request_id",
        lit(load_best_model().name).alias("model_name"),
        *PREDICTION_COLUMNS,
    )
