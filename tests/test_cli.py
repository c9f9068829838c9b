"""End-to-end CLI tests, from ingesting headerless files to scoring requests."""

import json
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.cli import main
from riskloom.plans.scoring import chain, queries
from riskloom.sources.formats import read_parquet
from riskloom.sources.versions import list_versions, resolve_read_path
from tests.awkward_tables import generate_diagnosis, patient
from tests.support import collect_rows_by_key, read_published_lines, run_plain_sql

SMALL_SETTINGS = "folds = 2\n[logistic_grid]\nc = [1.0]\n[forest_grid]\ntrees = [5]\nmax_depth = [4]\n"


def run(*words, **options):
    return main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def landed(tmp_path):
    """Write one clinic's file of synthetic patients and return the landing directory."""
    rng = random.Random(4)
    clinic_dir = tmp_path / "landed" / "clinic"
    patients = [patient(rng) for _ in range(200)]
    clinic_dir.mkdir(parents=True)
    lines = [
        ",".join(map(str, [*features.values(), generate_diagnosis(rng, features)]))
        for features in patients
    ]
    (clinic_dir / "exams.data").write_text("\n".join(lines))
    return clinic_dir.parent


@pytest.fixture
def service(awkward_dir):
    return {
        "requests": f"{awkward_dir}/score_requests.parquet",
        "catalog": f"{awkward_dir}/feature_catalog.parquet",
    }


def valid_request_ids(data_dir, endpoint):
    scored = run_plain_sql("scored_patients", data_dir).to_pylist()
    return sorted({row["request_id"] for row in scored if row["endpoint"] == endpoint})


def read_response_request_ids(spark, path):
    return sorted(
        json.loads(line)["request_id"] for line in read_published_lines(spark, path)
    )


def test_jobs_consume_upstream_outputs(spark, landed, service, awkward_dir, tmp_path):
    processed_path = tmp_path / "ingested/processed"
    model_path = tmp_path / "trained/best_model"
    assert run("ingest", files=landed, output=tmp_path / "ingested") == 0
    assert (
        run(
            "profile",
            processed=processed_path,
            catalog=service["catalog"],
            output=tmp_path / "profile",
        )
        == 0
    )
    assert (
        run("train-quick", processed=processed_path, output=tmp_path / "trained") == 0
    )
    assert (
        run("score-batch", **service, model=model_path, output=tmp_path / "scored") == 0
    )
    assert read_response_request_ids(
        spark, f"{tmp_path}/scored/responses"
    ) == valid_request_ids(awkward_dir, "/predict/batch")
    assert (
        run(
            "query",
            "stream_score_requests",
            data=awkward_dir,
            set=f"model={model_path}",
            output=tmp_path,
        )
        == 0
    )
    assert read_parquet(spark, f"{tmp_path}/result").count() == len(
        run_plain_sql("scored_patients", awkward_dir)
    )


def test_chain_resumes_after_last_completed_stage(
    spark, landed, service, awkward_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    (tmp_path / "settings.toml").write_text(SMALL_SETTINGS)
    options = {
        "files": landed,
        **service,
        "settings": tmp_path / "settings.toml",
        "output": tmp_path / "chain",
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "run_single_scoring", interrupt)
        run("chain", **options)
    monkeypatch.setattr(chain, "run_ingestion", interrupt)
    monkeypatch.setattr(chain, "run_model_selection", interrupt)
    assert run("chain", **options) == 0
    (version_path,) = list_versions(spark, f"{tmp_path}/chain")
    assert resolve_read_path(spark, f"{tmp_path}/chain") == version_path
    assert read_response_request_ids(
        spark, f"{version_path}/scoring/responses"
    ) == valid_request_ids(awkward_dir, "/predict")
    with pytest.raises(InterruptedError):
        run("chain", **options)


def test_chain_restarts_when_input_file_is_overwritten(
    spark, service, awkward_rows, tmp_path, monkeypatch
):
    ingested_counts = []
    lines_path = tmp_path / "lines.parquet"
    monkeypatch.setattr(
        chain, "run_ingestion", lambda df, _: ingested_counts.append(df.count())
    )
    monkeypatch.setattr(
        chain, "run_model_selection", Mock(side_effect=InterruptedError)
    )
    for count in (10, 20):
        pq.write_table(
            pa.Table.from_pylist(awkward_rows["landed_lines"][:count]).select(
                ["line_text"]
            ),
            lines_path,
        )
        for _ in range(2):
            with pytest.raises(InterruptedError):
                run("chain", lines=lines_path, **service, output=tmp_path / "chain")
    assert ingested_counts == [10, 20]


def test_model_trained_on_landed_lines_correlates_with_served_model(spark, sample_dir):
    responses = collect_rows_by_key(
        queries.landed_files_to_served_scores(spark, sample_dir), "request_id"
    )
    served = run_plain_sql("score_single_requests", sample_dir).drop_null().to_pylist()
    assert (
        len(responses) == len(served)
        and len({row["model_name"] for row in responses.values()}) == 1
    )
    pairs = [
        (row["probability"], responses[row["request_id"]]["probability"])
        for row in served
    ]
    assert np.corrcoef(pairs, rowvar=False)[0, 1] > 0.75


def test_list_query_and_metrics_commands(spark, awkward_dir, tmp_path, capsys):
    assert (
        run("list") == 0
        and "cleaning_statistics: Say in one row" in capsys.readouterr().out
    )
    assert (
        run(
            "query",
            "measure_histograms",
            data=awkward_dir,
            set="bins=4",
            output=tmp_path,
        )
        == 0
    )
    assert read_parquet(spark, f"{tmp_path}/result").count() == 20
    assert (
        run(
            "query",
            "measure_histograms",
            data=awkward_dir,
            set="bins=few",
            output=tmp_path,
        )
        == 1
    )
    assert (
        run("metrics", access_log=f"{awkward_dir}/access_log.parquet", output=tmp_path)
        == 0
    )
    assert read_published_lines(spark, f"{tmp_path}/metrics")


@pytest.mark.usefixtures("spark")
def test_failures_print_error_and_return_nonzero_exit_code(service, tmp_path, capsys):
    (tmp_path / "one_class.csv").write_text("age,target\n50,1\n60,1\n")
    assert run("train", processed=tmp_path / "one_class.csv", output=tmp_path) == 1
    assert "both classes" in capsys.readouterr().err
    assert (
        run("score-single", **service, model=tmp_path / "nothing", output=tmp_path) == 1
    )
    assert "No model is stored" in capsys.readouterr().err
    assert run("ingest", files=tmp_path / "nowhere", output=tmp_path) == 1
    assert "nowhere" in capsys.readouterr().err
