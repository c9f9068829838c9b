"""Connected components by iterative graph contraction, with each iteration materialized as a table."""

from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, struct, xxhash64

from riskloom.llm.scratch import ScratchDirectory


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return (node, label) for the nodes in ``edges`` (left, right). Each component is labelled with one of its nodes.

    Each iteration relabels a node with the node of highest log-degree among itself and its neighbours, then drops
    self-loops. Stars and cliques collapse at once. Ties are broken by hash, so a long chain takes O(log n) iterations.
    """
    mappings = []
    for iteration in count():
        edges = scratch.store(edges.where(col("left") != col("right")).distinct())
        if edges.isEmpty():
            labels = compose_labels(mappings or [edges.toDF("node", "label")])
            return scratch.store(labels) if len(mappings) > 1 else labels
        symmetric_edges = edges.union(edges.select("right", "left"))
        log_degree = floor(log2(F.count("*")))
        ranks = scratch.store(
            symmetric_edges.groupBy("right").agg(
                struct(log_degree, xxhash64("right", lit(iteration)), "right").alias(
                    "rank"
                )
            )
        )
        candidates = (
            symmetric_edges.join(ranks, "right").select("left", "rank").union(ranks)
        )
        mappings.append(
            scratch.store(
                candidates.groupBy("left")
                .agg(F.max("rank")["right"])
                .toDF("node", "label")
            )
        )
        edges = relabel(relabel(edges, "left", mappings[-1]), "right", mappings[-1])


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` using the ``labels`` mapping (node, label). Unmatched nodes are unchanged."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def compose_labels(mappings: Iterable[DataFrame]) -> DataFrame:
    """Compose label mappings in order, returning the final label of each node in the first mapping."""
    return reduce(lambda labels, mapping: relabel(labels, "label", mapping), mappings)
