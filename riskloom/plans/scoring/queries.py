"""Queries that validate and score requests and tables. Requests are deduplicated.

The ``model`` argument is a version in ``model_terms`` or the path to a package published by a training job.
"""

from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from riskloom.errors import MissingOutputError
from riskloom.functions.diagnosis import predicted_class, risk_level
from riskloom.models.forest import RandomForest
from riskloom.models.forest_model import ForestModel
from riskloom.models.logistic import (
    MAX_STORED_TERMS,
    LogisticRegression,
    load_models_from_terms,
)
from riskloom.models.package import SERVED_VERSION, ModelPackage, load_signature
from riskloom.models.preprocessing import Preprocessor
from riskloom.models.signature import check_signatures
from riskloom.operators.profiling import compute_drift
from riskloom.operators.requests import (
    BATCH_ENDPOINT,
    SINGLE_ENDPOINT,
    validate_patients,
    validate_requests,
    is_accepted,
    explode_violations,
    deduplicate_requests,
    explode_patients,
)
from riskloom.operators.responses import PREDICTION_COLUMNS, count_predictions
from riskloom.plans.scoring.chain import run_pipeline
from riskloom.plans.scoring.job import (
    answer,
    load_model,
    run_batch_scoring,
    run_single_scoring,
)
from riskloom.runtime import collect_bounded, run_concurrently, resolve_output_dir
from riskloom.schema import FEATURES, TARGET
from riskloom.sources.formats import publish_parquet
from riskloom.sources.tables import (
    read_numeric_exams,
    read_rules,
    read_table,
    table_path,
)


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(
        deduplicate_requests(read_table(spark, data_dir, "score_requests")),
        read_rules(spark, data_dir),
    )


def score_single_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = SERVED_VERSION,
) -> DataFrame:
    """Score each single-patient request and return its status, probability, prediction and risk level.

    The body must be a single strict JSON object with every feature given as a number, numeric string or boolean that
    satisfies the catalog's rules. Any other body gets status 422 and no prediction.
    """
    package = load_model(spark, data_dir, model)
    rules = read_rules(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    return run_single_scoring(
        requests, rules, package, resolve_output_dir(spark, output_dir)
    )


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = SERVED_VERSION,
) -> DataFrame:
    """Return per-patient predictions and class totals for each batch request, or reject the entire batch.

    A request with any invalid patient gets status 422, and one with an empty list gets 500. Both produce a single
    row with ``patient_id`` 0.
    """
    package = load_model(spark, data_dir, model)
    rules = read_rules(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    return run_batch_scoring(
        requests, rules, package, resolve_output_dir(spark, output_dir)
    )


def landed_files_to_served_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the landed lines, train and select a model, and use it to score the valid single-patient requests."""
    lines, requests = (
        read_table(spark, data_dir, name) for name in ("landed_lines", "score_requests")
    )
    return run_pipeline(
        lines,
        requests,
        read_rules(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation failures of each rejected request by patient, field and rule.

    Field-level rules are ``missing``, ``type`` and ``range``. The ``record`` rule flags a list element that is not an
    object, and ``body`` flags an unparseable body, reported with ``patient_id`` 0.
    """
    requests = deduplicate_requests(
        read_table(spark, data_dir, "score_requests"), SINGLE_ENDPOINT, BATCH_ENDPOINT
    )
    violations = explode_violations(
        validate_patients(requests, read_rules(spark, data_dir))
    )
    return violations.select("request_id", "patient_id", "feature", "rule", "client_id")


def flatten_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batch request bodies into one typed row per patient, including invalid patients."""
    patients = explode_patients(
        deduplicate_requests(
            read_table(spark, data_dir, "score_requests"), BATCH_ENDPOINT
        )
    )
    return patients.where(col("patient_id") > 0).select(
        "request_id", "patient_id", "batch_size", *FEATURES
    )


def client_risk_mix(
    spark: SparkSession, data_dir: str, model: str = SERVED_VERSION
) -> DataFrame:
    """Summarize accepted requests and the distribution of patient risk levels per client.

    Anonymous requests are grouped under a null client ID.
    """
    is_first_in_request = col("patient_id") <= 1
    return (
        answer(
            _read_validated_requests(spark, data_dir),
            load_model(spark, data_dir, model),
        )
        .groupBy("client_id")
        .agg(
            count_if(is_first_in_request).alias("requests"),
            count_if(is_first_in_request & is_accepted()).alias("accepted"),
            count_if(is_accepted()).alias("patients"),
            count_if(col("risk_level") == "Low").alias("low_risk"),
            count_if(col("risk_level") == "Medium").alias("medium_risk"),
            count_if(col("risk_level") == "High").alias("high_risk"),
            count_if(col("prediction") == 1).alias("positives"),
            avg("probability").alias("mean_probability"),
        )
    )


def prediction_counts(
    spark: SparkSession, data_dir: str, model: str = SERVED_VERSION
) -> DataFrame:
    """Recompute the service's prediction counter from its requests, grouped by endpoint and class."""
    scored = answer(
        _read_validated_requests(spark, data_dir), load_model(spark, data_dir, model)
    )
    return count_predictions(scored, "endpoint")


def serving_vs_training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between patients in valid requests and the training cohort.

    ``shift`` is the difference in means, in units of the cohort's standard deviation. ``outside`` counts the served
    values outside the cohort's range.
    """
    served = _read_validated_requests(spark, data_dir).where(is_accepted())
    return compute_drift(read_table(spark, data_dir, "cohort"), served, FEATURES)


def score_exams_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = SERVED_VERSION,
) -> DataFrame:
    """Score raw exams with a stored logistic model and publish ``scores``. Exams with missing values get no score."""
    scored = load_model(spark, data_dir, model).score(
        read_numeric_exams(spark, data_dir)
    )
    return publish_parquet(
        scored.select("exam_id", "source", *PREDICTION_COLUMNS),
        f"{resolve_output_dir(spark, output_dir)}/scores",
    )


def score_cohort_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cohort record with the stored random forest.

    The probability is the mean of the trees' leaf probabilities, not a hard vote.
    """
    package = ModelPackage.from_nodes(read_table(spark, data_dir, "forest_nodes"))
    return package.score(read_table(spark, data_dir, "cohort")).select(
        "record_id", *PREDICTION_COLUMNS
    )


def model_version_agreement(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Compare the cohort's risk levels under the served model version and every other stored version.

    The result has one row per candidate version and pair of risk levels; ``flipped`` counts predicted class changes.
    """
    models = load_models_from_terms(read_table(spark, data_dir, "model_terms"))
    if version not in models:
        raise MissingOutputError(f"No model of version {version} is stored.")
    served_prob = col("served")
    candidate_prob = col("other")
    candidate_scores = array(
        *(
            struct(lit(name), model.probability())
            for name, model in models.items()
            if name != version
        )
    ).cast("array<struct<model_version string, other double>>")
    return (
        read_table(spark, data_dir, "cohort")
        .withColumn("served", models[version].probability())
        .select(TARGET, "served", inline(candidate_scores))
        .groupBy(
            "model_version",
            risk_level(served_prob).alias("served_risk"),
            risk_level(candidate_prob).alias("other_risk"),
        )
        .agg(
            count("*").alias("records"),
            count_if(col(TARGET) == 1).alias("positives"),
            count_if(
                predicted_class(served_prob) != predicted_class(candidate_prob)
            ).alias("flipped"),
            avg(F.abs(served_prob - candidate_prob)).alias("mean_abs_change"),
        )
    )


def model_signature_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each stored model with its typed signature under ``models`` and validate table schemas against it.

    The result has one row per model, table and input. A table is ``accepted`` if every input is present with a valid
    type, in which case ``scorable_rows`` counts the rows whose inputs are all finite.
    """
    packages = {}
    for version, model in load_models_from_terms(
        read_table(spark, data_dir, "model_terms")
    ).items():
        preprocessor = Preprocessor.passthrough([term.feature for term in model.terms])
        packages[f"logistic:{version}"] = ModelPackage(
            LogisticRegression.name, preprocessor, model
        )
    nodes = read_table(spark, data_dir, "forest_nodes")
    split_features = collect_bounded(
        nodes.select("feature").dropna().distinct(),
        MAX_STORED_TERMS,
        "features of the forest",
    )
    preprocessor = Preprocessor.passthrough(
        sorted(row.feature for row in split_features)
    )
    packages["forest"] = ModelPackage(
        RandomForest.name, preprocessor, ForestModel(preprocessor.terms, nodes)
    )

    models_dir = f"{resolve_output_dir(spark, output_dir)}/models"
    save_tasks = (
        partial(package.save, spark, f"{models_dir}/{quote(name, safe='')}")
        for name, package in packages.items()
    )
    signatures = {
        name: load_signature(spark, package_dir)
        for name, package_dir in zip(packages, run_concurrently(spark, save_tasks))
    }

    def validate_table(table_name: str) -> DataFrame:
        results = check_signatures(
            spark.read.parquet(table_path(data_dir, table_name)), signatures
        )
        return results.select(
            "model_name", lit(table_name).alias("table_name"), *results.columns[1:]
        )

    return reduce(
        DataFrame.union, map(validate_table, ("cohort", "exams", "scored_outcomes"))
    )
