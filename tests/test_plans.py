"""Properties of the physical plans and of the session that only matter on a cluster."""

import re

import pytest
from pyspark.sql.functions import udf

from riskloom.errors import SettingsError
from riskloom.plans.index import discover_queries
from riskloom.runtime import get_shared_dir
from riskloom.sources.tables import read_table


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        discover_queries()[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("impute_exams", 0),
        ("score_cohort_forest", 0),
        ("landed_file_audit", 1),
        ("model_version_agreement", 1),
        ("request_violations", 1),
        ("client_risk_mix", 2),
    ],
)
def test_no_unnecessary_shuffles(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("counter_increases", 3), ("latency_p95_from_buckets", 4), ("instance_uptime", 2)],
)
def test_counters_are_scanned_once(spark, sample_dir, capsys, name, shuffles):
    result_df = discover_queries()[name](spark, sample_dir)
    result_df.collect()
    result_df.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert (final_plan.count("FileScan"), final_plan.count("- Exchange ")) == (
        1,
        shuffles,
    )


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [("client_usage", "access_log", 1), ("refresh_raw_zone", "landed_lines", 2)],
)
def test_no_unnecessary_table_scans(
    spark, awkward_dir, awkward_rows, monkeypatch, name, table, scans
):
    query = discover_queries()[name]
    rows_read = spark.sparkContext.accumulator(0)
    df = read_table(spark, awkward_dir, table)
    instrumented_df = df.where(
        udf(lambda _: rows_read.add(1) or True, "boolean")(df.columns[0])
    )
    monkeypatch.setitem(query.__globals__, "read_table", lambda *_: instrumented_df)
    query(spark, awkward_dir).collect()
    assert rows_read.value == scans * len(awkward_rows[table])


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of("flatten_batch_requests")
    assert "EqualTo(endpoint,/predict/batch)" in plan
    assert "ReadSchema: struct<request_id:bigint,endpoint:string,body:string>" in plan
    assert set(re.findall(r"ReadSchema: (.*)", plan_of("class_distribution"))) == {
        "struct<target:double>"
    }


@pytest.mark.parametrize("name", ["request_violations", "serving_vs_training_profile"])
def test_request_bodies_are_parsed_in_jvm_and_not_reparsed_by_filters(plan_of, name):
    plan = plan_of(name)
    assert "Python" not in plan and not re.search(r"Condition : .*from_json", plan)


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
