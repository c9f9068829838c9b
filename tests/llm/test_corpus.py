"""Test that heavily replicated rows stay intact and are distributed across tasks without skew."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from riskloom.llm import corpus
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    assign_random_groups,
    repeated,
    replicate_documents,
)
from riskloom.llm.exact_copies import find_exact_duplicates
from tests.llm.support import documents, make_documents


@pytest.fixture(autouse=True)
def small_fan_out(monkeypatch):
    monkeypatch.setattr(corpus, "FAN_OUT", 8)


def test_each_repeat_index_appears_once_across_block_boundaries(spark):
    df = spark.range(70).select(col("id").alias(DOCUMENT_KEY), col("id").alias("times"))
    actual = repeated(df, "times", 69).select("times", "repeat").collect()
    assert sorted(actual) == [
        (times, repeat) for times in range(70) for repeat in range(1, times + 1)
    ]


def test_replicas_are_distributed_across_partitions(spark):
    docs = documents(spark, make_documents(["again"]), clashing=True).withColumn(
        "repeat", lit("extra")
    )
    replicated_df = replicate_documents(
        docs, docs.select(document_key().alias(DOCUMENT_KEY), lit(500).alias("copies"))
    )
    rows = replicated_df.select(struct("*"), spark_partition_id()).collect()
    partition_ids = [partition_id for _, partition_id in rows]
    assert [row for row, _ in rows] == docs.collect() * 500
    assert max(map(partition_ids.count, set(partition_ids))) < 500 / 3


def test_heavily_duplicated_row_is_kept_once_and_distributed_across_groups(spark):
    docs = documents(spark, make_documents(["again"]) * 300)
    counts = find_exact_duplicates(docs).groupBy("kept", "group_size").count().collect()
    assert sorted(counts) == [(False, 300, 299), (True, 300, 1)]
    sizes = [
        size
        for _, size in assign_random_groups(docs, group_bytes=180)
        .groupBy("group")
        .count()
        .collect()
    ]
    assert sum(sizes) == 300 and max(sizes) < 60
