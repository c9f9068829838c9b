"""Parsing, validating and responding to scoring requests. All requests are synthetic."""

import json
import math
import random

import pytest

from riskloom.errors import MissingOutputError
from riskloom.plans.scoring import queries
from riskloom.schema import CATEGORICAL_FEATURES, FEATURES
from riskloom.sources.formats import read_parquet
from tests.awkward_tables import UPPER_BOUNDS, patient, generate_request_body
from tests.support import (
    collect_rows_by_key,
    parse_decimal,
    read_published_lines,
    write_tables,
)


def parse_strict_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def expected_violation(feature, value):
    if value is None:
        return "missing"
    number = parse_decimal(value) if isinstance(value, str) else value
    if (
        not isinstance(number, int | float)
        or not math.isfinite(number)
        or (feature in CATEGORICAL_FEATURES and number % 1)
    ):
        return "type"
    return None if 0 <= number <= UPPER_BOUNDS[feature] else "range"


def violations(request):
    payload = parse_strict_json(request["body"])
    if not isinstance(payload, dict):
        return [(0, "", "body")]
    patients = (
        [payload] if request["endpoint"] == "/predict" else payload.get("patients")
    )
    if not isinstance(patients, list):
        return [(0, "", "body")]
    errors = []
    for position, record in enumerate(patients, 1):
        if isinstance(record, dict):
            errors += [
                (position, name, rule)
                for name in FEATURES
                if (rule := expected_violation(name, record.get(name)))
            ]
        else:
            errors.append((position, "", "record"))
    return errors


def corrupt_body(rng, body):
    if not body or rng.random() < 0.6:
        return body
    offset = rng.randrange(len(body))
    return (
        body[:offset]
        + rng.choice(["", *'{}[]",:\\ .-e0\n\x00\u00e9'])
        + body[offset + rng.randrange(2) :]
    )


def test_violations_match_strict_parser_on_corrupted_bodies(
    spark, awkward_rows, tmp_path
):
    rng = random.Random(11)
    endpoints = ["/predict", "/predict/batch"]
    requests = [
        {
            "request_id": i,
            "endpoint": endpoints[i % 2],
            "body": corrupt_body(rng, generate_request_body(rng, batch=i % 2)),
        }
        for i in range(6_000)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "score_requests": requests,
            "feature_catalog": awkward_rows["feature_catalog"],
        },
    )
    actual = queries.request_violations(spark, data_dir).drop("client_id").collect()
    expected = [
        (request["request_id"], *violation)
        for request in requests
        for violation in violations(request)
    ]
    assert set(map(tuple, actual)) == set(expected) and len(actual) == len(expected)


@pytest.fixture
def patients():
    return [patient(random.Random(seed)) for seed in range(12)]


@pytest.fixture
def data_dir(tmp_path, awkward_rows, patients):
    invalid_patient = patients[0] | {"age": 120.5}
    bodies = [
        patients[0],
        invalid_patient,
        {"patients": patients},
        {"patients": [patients[1], invalid_patient]},
        {"patients": []},
    ]
    requests = [
        {
            "request_id": i,
            "endpoint": "/predict/batch" if "patients" in body else "/predict",
            "body": json.dumps(body),
        }
        for i, body in enumerate(bodies)
    ]
    reference_tables = {
        name: awkward_rows[name] for name in ("feature_catalog", "model_terms")
    }
    return write_tables(
        tmp_path / "data", {"score_requests": requests * 2, **reference_tables}
    )


def test_single_requests_are_scored_or_quarantined(spark, data_dir, patients, tmp_path):
    scores = collect_rows_by_key(
        queries.score_single_requests(spark, data_dir, str(tmp_path)), "request_id"
    )
    (response,) = map(json.loads, read_published_lines(spark, f"{tmp_path}/responses"))
    assert (response["features"], response["model_version"]) == (patients[0], "1.0.0")
    assert response["probability"] == scores[0]["probability"] and response["timestamp"]
    (rejected,) = read_parquet(spark, f"{tmp_path}/quarantine").collect()
    assert (rejected.reasons, json.loads(rejected.body)["age"]) == (
        [(1, "age", "range")],
        120.5,
    )
    assert read_parquet(spark, f"{tmp_path}/prediction_counts").collect() == [
        (scores[0]["prediction"], 1)
    ]


def test_batches_are_scored_in_order_or_fully_quarantined(
    spark, data_dir, patients, tmp_path
):
    queries.score_batch_requests(spark, data_dir, str(tmp_path))
    (response,) = map(json.loads, read_published_lines(spark, f"{tmp_path}/responses"))
    assert [entry["features"] for entry in response["predictions"]] == patients
    assert response["positive_cases"] == sum(
        entry["prediction"] for entry in response["predictions"]
    )
    assert (
        response["positive_cases"] + response["negative_cases"]
        == response["total_patients"]
        == 12
    )
    invalid_batch, empty_batch = (
        read_parquet(spark, f"{tmp_path}/quarantine").orderBy("request_id").collect()
    )
    assert (invalid_batch.http_status, invalid_batch.reasons) == (
        422,
        [(2, "age", "range")],
    )
    assert json.loads(invalid_batch.body)["patients"][0] == patients[1]
    assert (empty_batch.http_status, empty_batch.reasons) == (500, [(0, "", "empty")])


def test_large_batch_with_invalid_last_record_is_quarantined(
    spark, data_dir, patients, tmp_path
):
    body = json.dumps({"patients": patients * 4_000 + [None]})
    write_tables(
        data_dir,
        {
            "score_requests": [
                {"request_id": 9, "endpoint": "/predict/batch", "body": body}
            ]
        },
    )
    queries.score_batch_requests(spark, data_dir, str(tmp_path))
    rejected = (
        read_parquet(spark, f"{tmp_path}/quarantine").where("request_id = 9").first()
    )
    assert (rejected.reasons, rejected.body) == ([(48_001, "", "record")], body)


@pytest.mark.parametrize(
    "query", [queries.score_single_requests, queries.score_exams_logistic]
)
def test_unknown_model_version_raises(spark, awkward_dir, query):
    with pytest.raises(MissingOutputError, match="No model of version 7"):
        query(spark, awkward_dir, model="7")
