"""Parse the JSON bodies of scoring requests into typed patient rows and validate each request.

Windows and aggregations in this module are keyed by request. A request is one input row, which bounds the size of
each group. After ``deduplicate_requests`` the data is already partitioned by request, so they add no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    explode_outer,
    expr,
    flatten,
    get,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from riskloom.functions.strict_json import parse_json_object, parse_json_array
from riskloom.operators.readings import coerce_to_numeric
from riskloom.operators.validation import Rule, rule_violations, satisfies_rules
from riskloom.schema import FEATURES

# The scoring service's endpoints and the HTTP status codes it returns.
SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
STATUS_ACCEPTED = 200
STATUS_INVALID = 422
STATUS_EMPTY_BATCH = 500
STATUS_UNKNOWN_ENDPOINT = 404


def deduplicate_requests(requests_df: DataFrame, *endpoints: str) -> DataFrame:
    """Deduplicate by ``request_id``, optionally filtering to ``endpoints``.

    Duplicates are also dropped map-side, before the shuffle.
    """
    if endpoints:
        requests_df = requests_df.where(col("endpoint").isin(*endpoints))
    return requests_df.dropDuplicates(["request_id"])


def explode_patients(requests_df: DataFrame) -> DataFrame:
    """Explode each request into one row per patient, with features coerced to numeric but not yet validated.

    ``patient_id`` is 1-based; a request without patients keeps one row with ``patient_id`` 0. ``batch_size``
    is null if the body has the wrong structure for its endpoint. ``sent`` holds the JSON fields as strings and is
    null for an array element that is not an object. Only a request's first row keeps the ``body``.
    """
    body = col("body")
    endpoint = col("endpoint")
    single = col("single")
    payload_cols = {
        "single": when(endpoint == SINGLE_ENDPOINT, parse_json_object(body, FEATURES)),
        "batch": when(
            endpoint == BATCH_ENDPOINT,
            parse_json_object(body, ["patients"])["patients"],
        ),
    }
    patients = when(single.isNotNull(), array(single)).otherwise(
        parse_json_array(col("batch"), FEATURES)
    )
    exploded_df = (
        requests_df.withColumns(payload_cols)
        .withColumn("patients", patients)
        .withColumn("batch_size", array_size("patients"))
        .select(
            *requests_df.columns,
            "batch_size",
            posexplode_outer("patients").alias("position", "sent")
        )
        .withColumn("body", expr("if(position > 0, NULL, body)"))
        .selectExpr(
            "* EXCEPT (position)", "coalesce(position + 1, 0) AS patient_id", "sent.*"
        )
    )
    return coerce_to_numeric(exploded_df, FEATURES)


def validate_patients(requests_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``explode_patients`` and add a row-level ``http_status`` and ``violations``.

    Violations are formatted as ``feature:rule``. The ``body`` and ``record`` rules are not tied to a feature.
    """
    batch_size = col("batch_size")
    is_valid = satisfies_rules(rules)
    status = (
        when(is_valid, STATUS_ACCEPTED)
        .when(
            ~col("endpoint").isin(SINGLE_ENDPOINT, BATCH_ENDPOINT),
            STATUS_UNKNOWN_ENDPOINT,
        )
        .when(batch_size == 0, STATUS_EMPTY_BATCH)
        .otherwise(STATUS_INVALID)
    )
    violations = (
        when(is_valid | (batch_size == 0), array())
        .when(batch_size.isNull(), lit([":body"]))
        .when(isnull("sent"), lit([":record"]))
        .otherwise(rule_violations(rules, is_absent="sent.{x} IS NULL"))
    )
    return (
        explode_patients(requests_df)
        .withColumns({"http_status": status, "violations": violations})
        .drop("sent")
    )


def validate_requests(requests_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``validate_patients`` with a request-level ``http_status``: one invalid patient fails the whole request."""
    request_status = F.max("http_status").over(Window.partitionBy("request_id"))
    return validate_patients(requests_df, rules).withColumn(
        "http_status", request_status
    )


def is_accepted() -> Column:
    """Return whether a validated row belongs to an accepted request."""
    return col("http_status") == STATUS_ACCEPTED


def explode_violations(validated_df: DataFrame) -> DataFrame:
    """Explode validated patients into one row per violation, with its ``feature`` and ``rule``."""
    # An inner explode would add a size filter that Spark pushes down, duplicating all the parsing.
    exploded_df = validated_df.withColumn(
        "violation", explode_outer("violations")
    ).where(col("violation").isNotNull())
    parts = split("violation", ":")
    return exploded_df.withColumns({"feature": parts[0], "rule": parts[1]}).drop(
        "violation"
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected request with its original fields, status and all rejection ``reasons``."""
    violations = (
        when(col("http_status") == STATUS_UNKNOWN_ENDPOINT, lit([":endpoint"]))
        .when(col("http_status") == STATUS_EMPTY_BATCH, lit([":empty"]))
        .otherwise(col("violations"))
    )
    reasons = transform(
        violations,
        lambda violation: struct(
            "patient_id",
            substring_index(violation, ":", 1).alias("feature"),
            substring_index(violation, ":", -1).alias("rule"),
        ),
    )
    # Only one row holds the body. An aggregate such as max would copy it again for each additional patient.
    body = get(collect_list("body"), 0)
    return (
        validated_df.where(~is_accepted())
        .groupBy("request_id", "client_id", "received_at", "endpoint", "http_status")
        .agg(
            body.alias("body"),
            sort_array(flatten(collect_list(reasons))).alias("reasons"),
        )
    )
