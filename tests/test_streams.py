"""Streaming queries match batch results regardless of micro-batch boundaries, and resume after an interruption."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from riskloom.sources import files
from riskloom.streaming import queries, stored_table
from riskloom.streaming.stored_table import ManifestTable
from tests.support import assert_matches_plain_sql, write_tables


def test_running_stream_processes_new_files_until_stopped(
    spark, awkward_rows, tmp_path
):
    data_dir = write_tables(tmp_path, {"exams": awkward_rows["exams"][::2]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.stream_running_profile, spark, data_dir, every="100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (stream,) = spark.streams.active
        stream.processAllAvailable()
        write_tables(data_dir, {"exams": awkward_rows["exams"][1::2]})
        while sum(progress.numInputRows for progress in stream.recentProgress) < len(
            awkward_rows["exams"]
        ):
            stream.processAllAvailable()
        stream.stop()
    assert_matches_plain_sql(future.result(), "stream_running_profile", data_dir)


def test_rejected_input_is_quarantined_once(spark, awkward_dir, awkward_rows, tmp_path):
    scored_ids = {
        row.request_id
        for row in queries.stream_score_requests(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    quarantine = ManifestTable(
        f"{tmp_path}/scored_requests/quarantine", queries.REJECTED_REQUESTS_SCHEMA
    )
    rejected = quarantine.read(spark).collect()
    all_request_ids = {
        request["request_id"] for request in awkward_rows["score_requests"]
    }
    assert sorted([*scored_ids, *(row.request_id for row in rejected)]) == sorted(
        all_request_ids
    )
    assert all(row.reasons for row in rejected)

    queries.stream_ingest_lines(spark, awkward_dir, str(tmp_path))
    lines_with_extra_fields = [
        line
        for line in awkward_rows["landed_lines"]
        if (line["line_text"] or "").count(",") > 13
    ]
    assert spark.read.parquet(f"{tmp_path}/ingested_lines/quarantine").count() == len(
        lines_with_extra_fields
    )


def test_compaction_replays_and_failed_commits_preserve_total(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "PIECES_PER_MERGE", 2)
    table = ManifestTable(
        str(tmp_path), "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.apply(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    with patch.object(files, "write_text", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        table.apply(spark.range(5, 6), 5)
    assert table.read(spark).collect() == [(11_111,)]


def test_compaction_rewrites_only_affected_date_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "PIECES_PER_MERGE", 2)
    table = ManifestTable(str(tmp_path), "id bigint, day date", dated_by="day")
    table.apply(
        spark.range(2).selectExpr("id", "if(id = 0, DATE '2030-01-01', NULL) AS day"), 0
    )
    initial_files = set(table.read(spark).inputFiles())
    for batch_id in range(2, 6):
        table.apply(
            spark.range(batch_id, batch_id + 1).selectExpr(
                "id", "DATE '2030-01-02' AS day"
            ),
            batch_id,
        )
    current_files = set(table.read(spark).inputFiles())
    assert (
        initial_files < current_files
        and len({os.path.dirname(path) for path in current_files}) == 3
    )
    assert sorted(row.id for row in table.read(spark).collect()) == list(range(6))
