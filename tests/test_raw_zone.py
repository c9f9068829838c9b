"""Merging file deliveries into the raw zone."""

from datetime import datetime

import pytest

from riskloom.plans.ingestion.raw_zone import RawZone
from riskloom.runtime import create_local_dataframe
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources import versions


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path))


def merge_lines(zone, *lines):
    rows = [
        {
            "line_id": line_id,
            "source": "clinic",
            "file_name": file_name,
            "landed_at": datetime(2024, 1, day),
        }
        for file_name, day, line_id in lines
    ]
    zone.merge(create_local_dataframe(zone.spark, rows, TABLE_SCHEMAS["landed_lines"]))


def read_stored_line_ids(zone):
    return sorted(row.line_id for row in zone.read().collect())


def test_merge_keeps_only_latest_delivery_per_file(zone):
    merge_lines(zone, ("a", 2, 1), ("a", 2, 2), ("b", 2, 3))
    merge_lines(zone, ("a", 3, 4), ("b", 1, 5))
    assert read_stored_line_ids(zone) == [3, 4]


def test_merge_is_idempotent_and_accepts_partial_deliveries(zone):
    for _ in range(2):
        merge_lines(zone, ("a", 1, 1))
    assert len(versions.list_versions(zone.spark, zone.path)) == 1
    merge_lines(zone, ("a", 1, 1), ("a", 1, 2))
    assert read_stored_line_ids(zone) == [1, 2]


def test_superseded_lines_are_not_read_after_compaction(zone):
    merge_lines(zone, ("a", 1, 1), ("b", 1, 2))
    merge_lines(zone, ("a", 2, 3))
    zone.compact()
    merge_lines(zone, ("a", 1, 1))
    assert read_stored_line_ids(zone) == [2, 3]
    assert all("/v000003/" in path for path in zone.read().inputFiles())


def test_merge_is_atomic_when_interrupted(zone, stop_before_publishing):
    merge_lines(zone, ("a", 1, 1))
    with stop_before_publishing():
        merge_lines(zone, ("a", 2, 2))
    assert read_stored_line_ids(zone) == [1]
    merge_lines(zone, ("a", 2, 2))
    assert read_stored_line_ids(zone) == [2]
