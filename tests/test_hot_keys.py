"""Operators that handle data skew by spreading hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.errors import SizeLimitError
from riskloom.operators.joins import LookupTable
from riskloom.operators.ordering import SLICE_COLUMN, OrderedGroups
from riskloom.operators.quantiles import quantile, rank_values
from riskloom.operators.readings import value_counts
from riskloom.runtime import collect_bounded, create_local_dataframe
from tests.support import collect_rows_by_key, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 2_400
        + [None] * 400
        + [f"small {rng.randrange(80)}" for _ in range(200)]
    )
    amounts = [None, *range(50)]
    return [
        {"id": i, "key": key, "weight": i % 7, "amount": rng.choice(amounts)}
        for i, key in enumerate(keys)
    ]


@pytest.fixture
def table(spark, rows):
    return create_local_dataframe(
        spark, rows, "id int, key string, weight int, amount double"
    )


def test_scan_across_slices_matches_sequential_scan_per_group(table, rows):
    scanned = collect_rows_by_key(
        OrderedGroups.of(table, ["key"], ["id"]).scan(
            ["weight"], ["amount"], ["amount"]
        ),
        "id",
    )
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: str(row["key"])), key=lambda row: row["key"]
    ):
        group_rows = list(group_rows)
        actual = [scanned[row["id"]] for row in group_rows]
        amounts = [row["amount"] for row in group_rows]
        running_totals = list(accumulate(row["weight"] for row in group_rows))
        assert [row["weight_running"] for row in actual] == running_totals
        assert {row["weight_total"] for row in actual} == {running_totals[-1]}
        assert [row["amount_previous"] for row in actual] == [None, *amounts[:-1]]
        assert [row["amount_following"] for row in actual] == [*amounts[1:], None]
    assert (
        max(Counter(row[SLICE_COLUMN] for row in scanned.values()).values())
        < len(rows) / 2
    )


@pytest.mark.parametrize("share", [0.0, 0.25, 0.95, 1.0])
def test_exact_quantiles(table, rows, share):
    ranked_df = rank_values(value_counts(table, ["amount"], ["key"]), ["key"])
    for key, actual in ranked_df.groupBy("key").agg(quantile(share)).collect():
        amounts = [
            row["amount"]
            for row in rows
            if row["key"] == key and row["amount"] is not None
        ]
        assert actual == (
            pytest.approx(np.quantile(amounts, share)) if amounts else None
        )


def test_large_lookup_join_spreads_hot_key_and_preserves_all_rows(spark, table, rows):
    labels = {"hot": 1, None: 2, "small 3": 3, "unused": 4}
    lookup_df = create_local_dataframe(
        spark,
        [{"key": key, "label": label} for key, label in labels.items()],
        "key string, label int",
    )
    joined = collect_rows(
        LookupTable(lookup_df, ["key"])
        .join(table, "left")
        .withColumn("task", spark_partition_id())
    )
    assert sorted((row["id"], row["label"]) for row in joined) == [
        (row["id"], labels.get(row["key"])) for row in rows
    ]
    assert max(Counter(row["task"] for row in joined).values()) < len(rows) / 2


def test_collect_bounded_raises_instead_of_truncating(table):
    with pytest.raises(SizeLimitError, match="at most 10 rules"):
        collect_bounded(table, 10, "rules")
