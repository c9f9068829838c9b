"""Reading input files and publishing outputs atomically."""

import gzip
import math
import os
from datetime import datetime

import pytest

from riskloom.errors import MissingOutputError
from riskloom.plans.cleaning.queries import clean_exams_per_source, validate_exams
from riskloom.plans.ingestion.queries import ingest_and_clean
from riskloom.plans.monitoring.queries import (
    parse_service_log,
    request_metrics_snapshot,
)
from riskloom.plans.profiling.queries import profile_dataset
from riskloom.runtime import create_local_dataframe
from riskloom.schema import FILE_COLUMNS
from riskloom.sources import formats
from riskloom.sources.landing import read_landed_files
from riskloom.sources.tables import read_processed
from riskloom.sources.versions import publishing
from tests.awkward_tables import SOURCES, START_TIME
from tests.support import (
    assert_same_rows,
    collect_rows_by_key,
    read_published_lines,
    collect_rows,
    write_tables,
)


def test_readers_see_latest_committed_version(spark, tmp_path):
    def simulate_interrupted_publish():
        with pytest.raises(InterruptedError), publishing(
            spark, str(tmp_path)
        ) as version_dir:
            spark.range(9).write.parquet(version_dir)
            raise InterruptedError

    simulate_interrupted_publish()
    with pytest.raises(MissingOutputError):
        formats.read_parquet(spark, str(tmp_path))
    for row_count in (2, 3):
        formats.publish_parquet(spark.range(row_count), str(tmp_path))
    simulate_interrupted_publish()
    assert formats.read_parquet(spark, str(tmp_path)).count() == 3


def test_strings_and_numbers_round_trip_through_csv(spark, tmp_path):
    texts = [
        *SOURCES,
        None,
        '"',
        '""',
        '\\"',
        "#note",
        "null",
        "\r",
        "\t",
        "\ufeff",
        "\U0001f600",
        "x" * 50_000,
    ]
    texts += ["a\x00b", "\x85", "\u2028", '",', ',"', '\\"",\n']
    rows = [
        {"text": text, "number": 1 / (3 + i), "last": text}
        for i, text in enumerate(texts)
    ]
    df = create_local_dataframe(spark, rows, "text string, number double, last string")
    assert_same_rows(
        collect_rows(
            formats.read_csv(spark, formats.publish_csv(df, str(tmp_path)), df.schema)
        ),
        rows,
    )


def test_external_processed_file_schema_is_derived_from_header(spark, tmp_path):
    (tmp_path / "processed.csv").write_bytes(
        b"target,note,age\r\n1,a,63.0\r\n0,b,41\r\n"
    )
    assert read_processed(spark, f"{tmp_path}/processed.csv").collect() == [
        (1, "a", 63.0),
        (0, "b", 41.0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_landed_files_preserve_line_numbers_across_input_splits(spark, tmp_path):
    source_dir = tmp_path / "St. Anne + 5%"
    source_dir.mkdir()
    (source_dir / "a.data").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 1_001))
    )
    (source_dir / "b.data.gz").write_bytes(gzip.compress(b"1\r\n2"))
    os.utime(source_dir / "a.data", (86_400, 86_400))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        lines = collect_rows_by_key(
            read_landed_files(spark, str(tmp_path)), "line_id"
        ).values()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 1_002 and all(
        line["line_no"] == int(line["line_text"]) for line in lines
    )
    assert {line["source"] for line in lines} == {source_dir.name}
    assert {line["landed_at"] for line in lines if line["file_name"] == "a.data"} == {
        datetime(1970, 1, 2)
    }


def test_every_non_blank_line_is_ingested_or_quarantined(
    spark, awkward_dir, awkward_rows, tmp_path
):
    processed_df = ingest_and_clean(spark, awkward_dir, str(tmp_path))
    raw_df = formats.read_csv(
        spark,
        f"{tmp_path}/raw",
        ", ".join(f"{name} string" for name in processed_df.columns),
    )
    rejected = collect_rows_by_key(
        formats.read_parquet(spark, f"{tmp_path}/quarantine"), "line_id"
    )
    non_blank_lines = {
        line["line_id"]: line
        for line in awkward_rows["landed_lines"]
        if (line["line_text"] or "").strip()
    }
    assert sorted(
        [*rejected, *map(int, collect_rows_by_key(raw_df, "line_id"))]
    ) == sorted(non_blank_lines)
    assert rejected and all(
        line.items() >= non_blank_lines[line_id].items()
        for line_id, line in rejected.items()
    )
    assert f"| {processed_df.count()} |" in formats.read_document(
        spark, f"{tmp_path}/report", "ingestion.md"
    )


def test_empty_input_overwrites_processed_table_with_header_only(
    spark, awkward_dir, empty_dir, tmp_path
):
    for data_dir in (awkward_dir, empty_dir):
        ingest_and_clean(spark, data_dir, str(tmp_path))
    assert read_published_lines(spark, f"{tmp_path}/processed") == [
        ",".join(["line_id", *FILE_COLUMNS, "source"])
    ]


def test_bucketed_read_returns_only_requested_source(spark, awkward_dir, tmp_path):
    all_rows = collect_rows(clean_exams_per_source(spark, awkward_dir, str(tmp_path)))
    for source in (" north ", ""):
        source_rows = collect_rows(
            formats.read_bucketed_by_key(spark, f"{tmp_path}/processed", source)
        )
        assert_same_rows(
            source_rows, [row for row in all_rows if row["source"] == source]
        )


def test_each_exam_is_written_unchanged_to_valid_or_quarantine_partition(
    spark, awkward_dir, awkward_rows, tmp_path
):
    validate_exams(spark, awkward_dir, str(tmp_path))
    valid, invalid = (
        collect_rows(formats.read_partition(spark, f"{tmp_path}/exams", name))
        for name in ("valid", "quarantine")
    )
    assert (
        valid
        and not any(row["violations"] for row in valid)
        and all(row["violations"] for row in invalid)
    )
    assert len(valid + invalid) == len(awkward_rows["exams"])
    assert any(row["ca"] == "?" for row in invalid) and any(
        row["age"] == math.inf for row in invalid
    )


def test_empty_outputs_are_readable(spark, empty_dir, tmp_path):
    validate_exams(spark, empty_dir, str(tmp_path))
    clean_exams_per_source(spark, empty_dir, str(tmp_path))
    assert formats.read_partition(spark, f"{tmp_path}/exams", "quarantine").isEmpty()
    assert formats.read_bucketed_by_key(
        spark, f"{tmp_path}/processed", "north"
    ).isEmpty()


def test_unparsed_log_lines_are_quarantined_unchanged(
    spark, awkward_dir, awkward_rows, tmp_path
):
    parsed = collect_rows_by_key(
        parse_service_log(spark, awkward_dir, str(tmp_path)), "log_id"
    )
    quarantined = (
        formats.read_partition(spark, f"{tmp_path}/log", "quarantine")
        .select("log_id", "line_text")
        .collect()
    )
    lines = {line["log_id"]: line["line_text"] for line in awkward_rows["service_log"]}
    assert dict(quarantined) == {
        log_id: text
        for log_id, text in lines.items()
        if parsed[log_id]["kind"] == "unparsed"
    }


def test_metrics_output_has_one_escaped_line_per_sample(spark, tmp_path):
    log_entry = {
        "entry_id": 1,
        "started_at": START_TIME,
        "http_method": "GET",
        "endpoint": '/a"\\\n',
        "latency_s": 0.1,
    }
    snapshot_df = request_metrics_snapshot(
        spark, write_tables(tmp_path, {"access_log": [log_entry]}), str(tmp_path)
    )
    lines = read_published_lines(spark, f"{tmp_path}/metrics")
    assert len(lines) == snapshot_df.count() == 18
    assert (
        r'api_requests_total{method="GET",endpoint="/a\"\\\n",status="none"} 1.0'
        in lines
    )
    assert (
        r'api_request_latency_seconds_bucket{endpoint="/a\"\\\n",le="0.075"} 0.0'
        in lines
    )


def test_profile_publishes_tables_with_feature_descriptions(
    spark, awkward_dir, awkward_rows, tmp_path
):
    profile_dataset(spark, awkward_dir, str(tmp_path))
    expected_counts = {
        "statistics": 14,
        "missing_values": 15,
        "class_distribution": 2,
        "histograms": 150,
        "correlations": 91,
    }
    expected_counts |= {
        "code_frequencies": 24,
        "top_correlations": 5,
        "box_statistics": 10,
        "outliers": 5,
    }
    assert {
        name: formats.read_parquet(spark, f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts
    age_stats = collect_rows_by_key(
        formats.read_parquet(spark, f"{tmp_path}/statistics"), "feature"
    )["age"]
    ages = sorted(row["age"] for row in awkward_rows["cohort"])
    assert (age_stats["description"], age_stats["n"], age_stats["median"]) == (
        'No. 1, "age"',
        len(ages),
        ages[len(ages) // 2],
    )
    assert "oldpeak" in formats.read_document(spark, f"{tmp_path}/report", "profile.md")
