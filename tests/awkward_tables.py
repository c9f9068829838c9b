"""Small edge-case input tables with nulls, ties, duplicates, skewed keys and malformed text.

All patients, requests and log lines are synthetic, and the corruption is deliberate.
"""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import count

from riskloom.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    MODEL_CATEGORICAL_FEATURES,
)

# The service's inclusive upper bounds; every lower bound is 0.
UPPER_BOUNDS = dict(zip(FEATURES, (120, 1, 3, 300, 600, 1, 2, 250, 1, 10, 2, 3, 3)))
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
SOURCES = [
    "north",
    "North",
    " north ",
    'St. "Anne", east',
    "caf\u00e9",
    "cafe\u0301",
    "",
    "a\nb",
    "c\r\nd",
    "e\\",
]
NUMERIC_STRINGS = [
    "1",
    " 1.0",
    "+1",
    "2.",
    ".5",
    "2e0",
    "\t3\r\n",
    "-0",
    "-1.7",
    "1E+1",
    "007",
    "1e30",
]
INVALID_NUMERIC_STRINGS = [
    "?",
    "",
    " ",
    "NaN",
    "inf",
    "2d",
    "0x1p3",
    "1_0",
    "1 2",
    ".",
    "e1",
    "1e",
    "1e999",
    "\u0662",
    "\u00a01",
]
# Daylight saving time begins in New York during the night after this timestamp.
START_TIME = datetime(2024, 3, 9, 23, 50)


def _random_timestamp(rng, minutes):
    return START_TIME + timedelta(seconds=5 * rng.randrange(12 * minutes))


def _random_source(rng):
    return rng.choice(["hot", rng.choice(SOURCES)])


def _maybe_edge_case(rng, probability, edge_values, default):
    return rng.choice(edge_values) if rng.random() < probability else default


def _with_duplicates(rng, rows):
    """Add duplicates and shuffle, so that one row makes up about a third of the result and some others appear twice."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def patient(rng):
    """Generate a valid random value for every feature."""
    measurements = {
        "age": rng.randint(30, 80),
        "trestbps": rng.randint(100, 180),
        "chol": rng.randint(150, 350),
        "thalach": rng.randint(90, 200),
        "oldpeak": rng.randint(0, 40) / 10,
    }
    return {
        name: (
            measurements[name]
            if name in NUMERIC_FEATURES
            else rng.randint(0, UPPER_BOUNDS[name])
        )
        for name in FEATURES
    }


def generate_diagnosis(rng, features):
    """Sample a binary label from a logistic model of ST depression, maximum heart rate and chest pain type."""
    log_odds = (
        1.5 * (features["oldpeak"] - 2)
        - 0.05 * (features["thalach"] - 145)
        + (features["cp"] == 2)
    )
    return int(rng.random() < 1 / (1 + math.exp(-log_odds)))


def cohort(rng, size=403):
    """Generate labelled patients with a constant feature, a rare category, duplicates and a single-class source."""
    rows = []
    for i in range(size):
        features = patient(rng) | {"fbs": 0}
        features["cp"] = 10 if i % 100 == 7 else features["cp"]
        row = (
            rows[-1]
            if i % 20 == 19
            else features
            | {
                "target": generate_diagnosis(rng, features),
                "source": _random_source(rng),
            }
        )
        rows.append(row | {"record_id": 2**53 - i})
    return [
        row | {"source": "all ill"} if row["target"] and row["age"] > 77 else row
        for row in rows
    ]


def _generate_exams(rng):
    edge_values = [*NON_FINITE_VALUES, -0.0, -0.5, 2.5, 10, 999]
    severities = [*NON_FINITE_VALUES, -1, -0.0, 0, 0, 0.5, 1, 4]
    for i in range(500):
        row = {
            name: _maybe_edge_case(rng, 0.1, edge_values, value)
            for name, value in patient(rng).items()
        }
        row |= {
            name: rng.choice([None, *NUMERIC_STRINGS, *INVALID_NUMERIC_STRINGS])
            for name in ("ca", "thal")
        }
        row |= {
            "exam_id": i - 5,
            "target": rng.choice(severities),
            "source": _random_source(rng),
        }
        row["slope"] = _maybe_edge_case(rng, 0.02, [1e30], row["slope"])
        yield (
            row | {"chol": None, "ca": "?", "target": None}
            if row["source"] == "North"
            else row
        )
    yield {"exam_id": 1000, "source": "single", "target": 1}
    yield from (
        {"exam_id": 1001 + i, "source": "constant", "oldpeak": 0.1, "target": 0}
        for i in range(7)
    )


def _generate_landed_lines(rng):
    edge_lines = [
        None,
        "",
        " \t\r",
        ",",
        ",".join([*FEATURES, "target"]),
        "# note",
        "1;2;3",
        "," * 14,
    ]
    for line_id in range(600):
        features = patient(rng)
        fields = [
            *features.values(),
            generate_diagnosis(rng, features) * rng.randint(1, 4),
        ]
        edge_fields = [
            text for text in NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS if text != "1e30"
        ]
        fields = [
            _maybe_edge_case(rng, 0.02, edge_fields, str(field)) for field in fields
        ]
        fields[FEATURES.index("ca")] = rng.choice(["1e30", "1e30", "2.5", "1"])
        fields = _maybe_edge_case(
            rng, 0.1, [fields[:13], fields[:3], [*fields, ""], fields * 2], fields
        )
        yield {
            "line_id": line_id,
            "source": _random_source(rng),
            "file_name": rng.choice(["a.data", "A.data"]),
            "landed_at": START_TIME
            + timedelta(
                days=rng.choice([0, 0, 3, 9]), microseconds=rng.choice([0, 0, 1])
            ),
            "line_no": rng.randint(1, 50),
            "line_text": _maybe_edge_case(rng, 0.1, edge_lines, ",".join(fields)),
        }


def _generate_patient_json(rng, corruption_rate):
    edge_values = [
        "null",
        "true",
        "false",
        '"true"',
        '"1"',
        '" 1.0\\t"',
        '"\\u0031"',
        '"?"',
        '""',
        '"NaN"',
    ]
    edge_values += [
        "1.0",
        "0.5",
        "-1",
        "-0.0",
        "1e0",
        "1e999",
        "601",
        "9" * 30,
        "[1]",
        '{"age":1}',
        '"[1]"',
        '"1d"',
    ]
    extra_members = [
        '"Age":1',
        '"note":"a \\"b\\" :true, {c} [d"',
        '"more":{"age":"x","sex":[true]}',
        '"patients":7',
    ]
    members = [
        f'"{name}": {_maybe_edge_case(rng, corruption_rate, edge_values, value)}'
        for name, value in patient(rng).items()
    ]
    members += [member for member in extra_members if rng.random() < 0.1]
    members += [
        f'"{name}":{rng.choice(edge_values)}'
        for name in ("sex", "\\u0061ge")
        if rng.random() < 2 * corruption_rate
    ]
    rng.shuffle(members)
    return (
        "{"
        + rng.choice([",", " ,\n"]).join(members[rng.random() < corruption_rate :])
        + "}"
    )


def generate_request_body(rng, batch):
    """Generate a single or batch request body; about half fail validation."""
    body = _generate_patient_json(rng, 0.03)
    if batch:
        invalid_patients = [
            "null",
            "7",
            "true",
            "[]",
            "{}",
            f"[{body}]",
            json.dumps(body),
        ]
        size = rng.choice([0, 1, 2, 3, 12])
        patients = [
            _maybe_edge_case(
                rng, 0.04, invalid_patients, _generate_patient_json(rng, 0.005)
            )
            for _ in range(size)
        ]
        patients_json = "[" + ",".join(patients + patients[:1]) + "]"
        patients_json = _maybe_edge_case(
            rng,
            0.1,
            ["null", body, json.dumps(patients_json), f'[],"patients":{patients_json}'],
            patients_json,
        )
        body = f'{{"id": 1, "patients": {patients_json}}}'
    invalid_bodies = [None, "", "null", "7", "{}", f"[{body}]", body[:-1]]
    invalid_bodies += [body + " x", body + body, f"{body},{body}", body + "]"]
    invalid_bodies += [
        body.replace('"', "'"),
        body[:-1] + ",}",
        body[:-1] + ',"x":NaN}',
        body[:-1] + ',"x":01}',
        "/**/" + body,
    ]
    return _maybe_edge_case(
        rng, 0.2, [*invalid_bodies, json.dumps(body), f"\r\n {body}\t"], body
    )


def _generate_score_requests(rng):
    yield {
        "request_id": -1,
        "received_at": START_TIME,
        "endpoint": "/predict",
        "body": json.dumps(patient(rng)),
    }
    for request_id in range(500):
        batch = rng.random() < 0.4
        endpoint = "/predict/batch" if batch else "/predict"
        yield {
            "request_id": request_id,
            "client_id": rng.choice([None, 1, 1, rng.randrange(40)]),
            "received_at": _random_timestamp(rng, 5_000),
            "endpoint": _maybe_edge_case(
                rng, 0.06, ["/predict", "/predict/batch", "/Predict"], endpoint
            ),
            "body": generate_request_body(rng, batch),
        }


def _generate_access_log(rng):
    for entry_id in range(700):
        endpoint = rng.choice(
            ["/predict", "/predict", "/Predict", '/a"b\\c\n', "", "/untimed"]
        )
        latency = _maybe_edge_case(
            rng,
            0.3,
            [*NON_FINITE_VALUES, 0, -0.2, 0.005, 0.1, 10, 99],
            rng.random() / 9,
        )
        yield {
            "entry_id": entry_id,
            "client_id": rng.choice([None, 1, 1, rng.randrange(200)]),
            "instance_id": rng.randrange(3),
            "started_at": _random_timestamp(rng, rng.choice([2, 300, 3_000])),
            "logged_at": _random_timestamp(rng, 9_000),
            "http_method": rng.choice(["GET", "POST"]),
            "endpoint": endpoint,
            "http_status": rng.choice([None, 200, 200, 200, 422, 499, 500]),
            "latency_s": None if endpoint == "/untimed" else latency,
        }


def _generate_service_log(rng):
    messages = [
        "POST /predict - 200",
        "GET / - 007",
        "POST /predict - 200 ",
        "post /predict - 200",
        "GET /a b - 200",
    ]
    messages += ["GET /x - 200\n", "Batch prediction completed - Total: 9", "a - b - c"]
    messages += ["", ": x", "Cause : a: b", "x\ny"]
    messages += [
        f"Prediction made - Risk: {suffix}"
        for suffix in ("Low, Probability: 0.12", "low, Probability: 0.123")
    ]
    messages += [
        f"Batch prediction completed - Total: {size}, Positive: {size // 2}"
        for size in (0, 9, 10**20)
    ]
    invalid_timestamps = [
        "2023-02-29 10:00:00,000",
        "2024-03-10 24:00:00,000",
        "2024-03-10 23:59:60,000",
        "2024-03-10",
    ]
    for log_id in range(600):
        timestamp = f"{_random_timestamp(rng, rng.choice([300, 3_000])):%Y-%m-%d %H:%M:%S},{rng.randrange(1000):03d}"
        risk_message = f"Prediction made - Risk: {rng.choice(['Low', 'Medium', 'High'])}, Probability: {rng.random():.3f}"
        parts = [
            _maybe_edge_case(
                rng,
                0.05,
                [*invalid_timestamps, "0000-01-01 00:00:00,000", " " + timestamp],
                timestamp,
            ),
            _maybe_edge_case(rng, 0.05, ["two words", "-", ""], "service.api"),
            rng.choice(["INFO", "INFO", "ERROR", "CRITICAL", "ERRORS", "Error"]),
            rng.choice(
                [
                    risk_message,
                    rng.choice([risk_message + " ", "x - ERROR - y", *messages]),
                ]
            ),
        ]
        text = _maybe_edge_case(
            rng,
            0.05,
            [None, "", "  at line 3", " - ".join(parts[:3])],
            " - ".join(parts),
        )
        yield {"log_id": log_id, "instance_id": rng.randrange(4), "line_text": text}


def _generate_counter_samples(rng):
    buckets = {
        "/predict": (0.1, 0.5, math.inf, math.nan, None),
        None: (math.inf,),
        "/bounded": (0.1,),
    }
    series = [
        {"metric": "up"},
        {"metric": "up", "endpoint": "/x"},
        {"metric": "predictions_total", "prediction": 1},
    ]
    series += [
        {"metric": "api_requests_total", "http_method": "GET", "http_status": status}
        for status in (None, 200)
    ]
    series += [
        {
            "metric": "api_request_latency_seconds_bucket",
            "endpoint": endpoint,
            "le": bound,
        }
        for endpoint, bounds in buckets.items()
        for bound in bounds
    ]
    ids = count()
    for instance_id, num_scrapes in ((1, 60), (2, 15), (3, 1)):
        for labels in series:
            value, scraped_at = 0, START_TIME
            for _ in range(num_scrapes):
                if labels["metric"] == "up":
                    value = rng.randrange(2)
                else:
                    value = _maybe_edge_case(rng, 0.1, [0], value) + rng.randrange(9)
                scraped_at += timedelta(seconds=rng.choice([0, 10, 10, 400]))
                sample = {
                    "sample_id": next(ids),
                    "instance_id": instance_id,
                    "scraped_at": scraped_at,
                }
                yield labels | sample | {
                    "sample_value": _maybe_edge_case(
                        rng, 0.1, [*NON_FINITE_VALUES, 0.5], value
                    )
                }


def _generate_scored_outcomes(rng):
    for score_id in range(900):
        model = rng.choice(
            ["large", "large", "large", "Large", "constant", "one class", "crowded"]
        )
        probability = _maybe_edge_case(
            rng, 0.4, [*NON_FINITE_VALUES, -0.0, 0, 0.3, 0.5, 0.7, 1, 1.2], rng.random()
        )
        yield {
            "score_id": score_id,
            "model_name": model,
            "data_split": rng.choice(["test", "test", "train", "Test"]),
            "scored_at": START_TIME
            + timedelta(days=rng.choice([0, 1, 6, 7, 20]), hours=rng.randrange(4)),
            "source": rng.choice([None, "1", _random_source(rng)]),
            "sex": rng.choice([None, 0, 1]),
            "actual": 0 if model == "one class" else rng.choice([None, 2, 0, 0, 1, 1]),
            "probability": {"constant": 0.5, "crowded": 0.2 + rng.random() * 1e-12}.get(
                model, probability
            ),
        }
    single_row = {
        "score_id": -1,
        "model_name": "one row",
        "data_split": "train",
        "scored_at": START_TIME,
    }
    yield single_row | {"actual": 1, "probability": 1}


def _random_metric(rng):
    return _maybe_edge_case(rng, 0.2, NON_FINITE_VALUES, rng.randrange(5) / 4)


def _generate_training_runs(rng):
    metrics = ("accuracy", "precision_score", "recall", "f1", "roc_auc", "cv_score")
    names = [None, "train_size", "test_size", "n_features", "a", "a b", "B"]
    values = [None, "", "1", "10", 'say "x"']
    for run_id in range(300):
        params = [
            {"param_name": rng.choice(names), "param_value": rng.choice(values)}
            for _ in range(rng.randrange(7))
        ]
        yield {
            "run_id": run_id,
            "experiment_id": rng.choice([1, rng.randrange(8)]),
            "parent_run_id": (
                None
                if run_id < 40
                else rng.choice([3, rng.randrange(45), rng.randrange(-3, 40)])
            ),
            "run_name": rng.choice(
                ["random_forest", "logistic_regression", "Random_Forest", 'a|"b"']
            ),
            "run_status": (
                "FINISHED"
                if run_id == 3
                else _maybe_edge_case(rng, 0.2, ["FAILED", "finished"], "FINISHED")
            ),
            "started_at": START_TIME + timedelta(hours=rng.randrange(4)),
            "ended_at": _maybe_edge_case(
                rng, 0.2, [None], START_TIME + timedelta(hours=rng.randrange(9))
            ),
            "params": _maybe_edge_case(rng, 0.1, [None, [None]], params),
            "metrics": _maybe_edge_case(
                rng, 0.1, [None], {name: _random_metric(rng) for name in metrics}
            ),
        }


def _generate_feature_catalog():
    for ordinal, (name, bound) in enumerate(UPPER_BOUNDS.items(), 1):
        kind = "categorical" if name in CATEGORICAL_FEATURES else "numerical"
        rule = {
            "feature": name,
            "ordinal": ordinal,
            "feature_kind": kind,
            "min_value": 0,
            "max_value": bound,
        }
        yield rule | {"description": f'No. {ordinal}, "{name}"'}


def _generate_model_terms(rng):
    terms = [("intercept", "", 0, 1)]
    terms += [
        ("scaled", name, UPPER_BOUNDS[name] * 0.4, UPPER_BOUNDS[name] / 8)
        for name in NUMERIC_FEATURES
    ]
    terms += [
        ("indicator", name, value + 1, 1)
        for name in MODEL_CATEGORICAL_FEATURES
        for value in range(UPPER_BOUNDS[name])
    ]
    ids = count()
    for version, version_terms in {
        "1.0.0": terms,
        "0.9": terms[:4],
        "no intercept": terms[1:],
    }.items():
        for kind, feature, center, spread in version_terms:
            term = {
                "term_kind": kind,
                "feature": feature,
                "center": center,
                "spread": spread,
            }
            yield {
                "term_id": next(ids),
                "model_version": version,
                "weight": rng.uniform(-1, 1),
            } | term


def _generate_forest_nodes(rng):
    ids = count(-7, 3)

    def generate_subtree(tree_no, node_id, depth, is_root):
        node = {
            "node_id": node_id,
            "tree_no": tree_no,
            "is_root": is_root,
            "positive_share": rng.random(),
        }
        if depth:
            feature = rng.choice(FEATURES)
            left = next(ids)
            right = next(ids)
            node |= {
                "feature": feature,
                "threshold": patient(rng)[feature],
                "left_id": left,
                "right_id": right,
            }
            yield from generate_subtree(tree_no, left, depth - 1, False)
            yield from generate_subtree(tree_no, right, rng.randrange(depth), False)
        yield node

    for tree_no, depth in enumerate([0, 1, 4, 5]):
        yield from generate_subtree(tree_no, next(ids), depth, True)


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "landed_lines": list(_generate_landed_lines(rng)),
        "exams": list(_generate_exams(rng)),
        "cohort": cohort(rng),
        "score_requests": _with_duplicates(rng, list(_generate_score_requests(rng))),
        "access_log": _with_duplicates(rng, list(_generate_access_log(rng))),
        "service_log": _with_duplicates(rng, list(_generate_service_log(rng))),
        "counter_samples": _with_duplicates(rng, list(_generate_counter_samples(rng))),
        "scored_outcomes": list(_generate_scored_outcomes(rng)),
        "training_runs": list(_generate_training_runs(rng)),
        "feature_catalog": list(_generate_feature_catalog()),
        "model_terms": list(_generate_model_terms(rng)),
        "forest_nodes": list(_generate_forest_nodes(rng)),
    }
