"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes (the first few shingles of
each set). A pair is verified only if it passes this prefix filter under every ordering:

1. Identical texts are deduplicated into a single node.
2. A screening ordering ranks first the shingles found to be unique within a slice of the hash range. A node whose
   prefix contains only these cannot match. This prunes most of a corpus using a fraction of its shingles.
3. The remaining nodes get prefixes under further orderings: rare shingles first, ties broken by independent hashes.
4. Nodes are bucketed by the shingles in the first of these prefixes. A few pivots per bucket are compared with the
   members of other components and then removed from the bucket, until each bucket holds one component. A cluster of
   near-duplicates thus costs about one comparison per member, and no edge that would merge two components is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    arrays_overlap,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from riskloom.errors import SettingsError
from riskloom.llm.arrays import (
    counts_to_offsets,
    mix64,
    hash_shingles,
    small_batches,
    count_values,
)
from riskloom.llm.components import compose_labels, connected_components, relabel
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    document_key,
    replicate_documents,
    text_bytes,
)
from riskloom.llm.scratch import ScratchDirectory, limit_arrow_batch_size, materialize

PIVOT_GROWTH = 32


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A text with
    fewer than ``words`` words forms one shingle. A null or blank text has no shingles and matches nothing, not even
    other blank texts. ``orders``, the number of prefix orderings, affects performance but not the result.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "A join needs a word per shingle, an order, and a similarity of 1 to 100 percent."
            )

    def group(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` (the component's smallest id) and ``component_size`` (its row count).

        Existing columns with these names are replaced. Duplicate rows match like any identical texts; sharing an id
        is not a match. Null ids are ignored, so a component with only null ids has a null ``component_id``. Empty
        input returns an empty DataFrame.
        """
        grouped = join_annotations(
            docs, self._components(docs).drop("first_row"), _text_digest()
        )
        defaults = {
            "component_id": col("doc_id"),
            "component_size": lit(1),
            "n_shingles": lit(0),
        }
        is_blank = col("n_shingles").isNull()
        return grouped.withColumns(
            {
                name: when(is_blank, default).otherwise(col(name))
                for name, default in defaults.items()
            }
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the row with the smallest id per component. Each distinct blank-text row is kept once."""
        components = self._components(docs)
        rows = docs.select(
            _text_digest().alias(DOCUMENT_KEY), document_key().alias("row")
        ).join(components, DOCUMENT_KEY, "left")
        retained_keys = rows.where(coalesce("first_row", "row") == col("row")).select(
            col("row").alias(DOCUMENT_KEY)
        )
        return replicate_documents(
            docs, materialize(retained_keys.distinct().withColumn("copies", lit(1)))
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return each matching pair of distinct texts once, as (doc_id, other_id, similarity).

        Identical texts are represented by their smallest id. The number of pairs is quadratic in the size of a
        near-duplicate cluster, so prefer ``group`` unless the pairs themselves are needed.
        """
        with ScratchDirectory(docs.sparkSession) as scratch:
            nodes, shingle_sets, prefixes = self._index(docs, scratch)
            candidates = self._candidates(
                _assign_prefix_buckets(prefixes).withColumn("is_pivot", lit(True))
            )
            id_pairs = _join_pair_attributes(
                self._verified(candidates, prefixes, shingle_sets),
                nodes.select("node", "first.row.doc_id"),
            )
            ids = array_sort(F.array("of_a", "of_b"))
            return materialize(
                id_pairs.select(
                    ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
                )
            )

    def _index(
        self, docs: DataFrame, scratch: ScratchDirectory
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build a node per distinct non-blank text, plus shingle sets and prefixes for nodes that pass screening."""
        sort_key = struct(
            col("doc_id").isNull().alias("lacks_id"), document_key().alias("row")
        )
        texts = docs.select(
            _text_digest().alias(DOCUMENT_KEY),
            sort_key.alias("first"),
            text_bytes().alias("bytes"),
        )
        screening_share = min(1.0, 2 * (101 - self.percent) / 100)
        distinct_texts = (
            self._shingled(texts, screening_share)
            .where("size > 0")
            .groupBy(DOCUMENT_KEY, "size")
            .agg(
                F.min("first").alias("first"),
                F.count("*").alias("rows"),
                first("shingles").alias("shingles"),
            )
        )
        with limit_arrow_batch_size(docs.sparkSession):
            nodes = scratch.store(
                distinct_texts.withColumn("node", monotonically_increasing_id())
            )
            candidates = scratch.store(
                self._screen(nodes).select(DOCUMENT_KEY, "first", "node")
            )
            candidate_texts = (
                texts.join(candidates, [DOCUMENT_KEY, "first"])
                .select("node", "bytes")
                .dropDuplicates(["node"])
            )
            shingle_sets = scratch.store(self._shingled(candidate_texts, 1.0))
            return nodes, shingle_sets, self._prefixes(shingle_sets, scratch)

    def _components(self, docs: DataFrame) -> DataFrame:
        """Return the connected component of each distinct non-blank text, keyed by text digest."""
        with ScratchDirectory(docs.sparkSession) as scratch:
            nodes, shingle_sets, prefixes = self._index(docs, scratch)
            labelled = compose_labels(
                [
                    nodes.withColumnRenamed("node", "label"),
                    *self._merges(prefixes, shingle_sets, scratch),
                ]
            )
            totals = labelled.groupBy("label").agg(F.min("first")["row"], F.sum("rows"))
            return materialize(
                labelled.join(
                    scratch.store(totals.toDF("label", "first_row", "component_size")),
                    "label",
                ).select(
                    DOCUMENT_KEY,
                    col("size").alias("n_shingles"),
                    col("first_row.doc_id").alias("component_id"),
                    "component_size",
                    "first_row",
                )
            )

    def _shingled(self, texts: DataFrame, share: float) -> DataFrame:
        """Replace ``bytes`` with the full set ``size`` and the ``shingles`` in the hash range's lowest ``share``."""
        width = self.words
        max_hash = np.uint64(int(share * 2**64) - 1)

        def shingle_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                shingle_sets = [
                    count_values(hashes)[0]
                    for hashes in hash_shingles(batch["bytes"], width)
                ]
                with_size = batch.drop_columns("bytes").append_column(
                    "size", pa.array(map(len, shingle_sets), pa.int64())
                )
                yield with_size.append_column(
                    "shingles",
                    _to_list_array(
                        [shingles[shingles <= max_hash] for shingles in shingle_sets]
                    ),
                )

        return texts.mapInArrow(
            shingle_batches,
            f"{texts.drop('bytes').schema.toDDL()}, size bigint, shingles array<bigint>",
        )

    def _prefix_length(self) -> Column:
        return expr(f"size * {100 - self.percent} DIV 100 + 1")

    def _screen(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes with too few unique shingles in the screened hash range to fill a prefix."""
        postings = nodes.select("node", explode("shingles").alias("shingle"))
        # A shingle's postings have distinct node ids, so bit_or equals bit_and only if exactly one node contains it.
        node_bits = postings.groupBy("shingle").agg(
            bit_or("node").alias("node"), bit_and("node").alias("agreed")
        )
        unique_counts = (
            node_bits.where(col("node") == col("agreed")).groupBy("node").count()
        )
        return nodes.join(unique_counts, "node", "left").where(
            coalesce("count", lit(0)) < self._prefix_length()
        )

    def _prefixes(
        self, shingle_sets: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return each node's shared shingle count and its prefix per ordering, omitting the leading unique shingles."""
        orders = self.orders

        def compute_prefixes(
            shingles: pa.Array, log_freqs: pa.Array, lengths: pa.Array
        ) -> pa.Array:
            prefixes = []
            for hashes, log_freq, length in zip(
                shingles, log_freqs, lengths.to_pylist()
            ):
                hashes, log_freq = (
                    hashes.values.to_numpy().view(np.uint64),
                    log_freq.values.to_numpy(),
                )
                prefixes += [
                    hashes[np.lexsort((mix64(hashes + order), log_freq))[:length]]
                    for order in range(orders)
                ]
            return pa.ListArray.from_arrays(
                np.arange(len(lengths) + 1, dtype=np.int32) * orders,
                _to_list_array(prefixes),
            )

        postings = shingle_sets.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        counts = postings.groupBy("shingle").count().where("count > 1")
        log_freqs = scratch.store(
            counts.select(
                "shingle", floor(log2("count")).cast("tinyint").alias("rarity")
            )
        )
        shared_shingles = (
            postings.join(log_freqs, "shingle")
            .repartition("node")
            .groupBy("node", "size")
            .agg(
                F.count("*").alias("shared"),
                collect_list(struct("shingle", "rarity")).alias("all"),
            )
            .withColumn("length", self._prefix_length() - (col("size") - col("shared")))
        )
        prefixes = arrow_udf(compute_prefixes, "array<array<bigint>>")(
            "all.shingle", "all.rarity", "length"
        )
        return scratch.store(
            shared_shingles.where("length > 0").select(
                "node", "size", "shared", prefixes.alias("prefixes")
            )
        )

    def _merges(
        self, prefixes: DataFrame, shingle_sets: DataFrame, scratch: ScratchDirectory
    ) -> Iterator[DataFrame]:
        """Yield the new labels of the components merged in each iteration of pivot comparisons."""
        members = _assign_prefix_buckets(prefixes)
        for iteration in count():
            buckets = scratch.store(_find_multi_component_buckets(members))
            if buckets.isEmpty():
                return
            members = scratch.store(
                members.join(buckets, "shingle").select(
                    *members.columns, _is_pivot(iteration)
                )
            )
            edges = self._verified(self._candidates(members), prefixes, shingle_sets)
            labels = connected_components(edges.select("left", "right"), scratch)
            yield labels
            members = relabel(
                members.where(~col("is_pivot")).drop("is_pivot"), "label", labels
            )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Pair pivots with bucket members of other components, if enough shingles remain to reach the threshold."""
        pivots = members.where("is_pivot").alias("a")
        is_canonical = ~col("b.is_pivot") | (col("a.node") < col("b.node"))
        positional_filter = self._is_similar(
            least("a.rest", "b.rest"), col("a.size") + col("b.size")
        )
        joined = pivots.join(members.alias("b"), "shingle").where(
            (col("a.label") != col("b.label")) & is_canonical & positional_filter
        )
        endpoints = [struct(f"{side}.node", f"{side}.label") for side in "ab"]
        pairs = joined.select(
            least(*endpoints).alias("lower"), greatest(*endpoints).alias("higher")
        )
        return (
            pairs.select("lower.*", "higher.*")
            .toDF("a", "left", "b", "right")
            .distinct()
        )

    def _verified(
        self, pairs: DataFrame, prefixes: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return the pairs that pass every prefix filter and meet the Jaccard threshold, with their ``similarity``."""
        prefix_filter = forall(
            zip_with("of_a", "of_b", arrays_overlap), lambda overlaps: overlaps
        )
        filtered = (
            _join_pair_attributes(pairs, prefixes.select("node", "prefixes"))
            .where(prefix_filter)
            .select(*pairs.columns)
        )
        total_size = size("of_a").cast("bigint") + size("of_b")
        overlap = size(array_intersect("of_a", "of_b")).cast("bigint")
        similar = _join_pair_attributes(
            filtered, shingle_sets.select("node", "shingles")
        ).where(self._is_similar(overlap, total_size))
        return similar.select(
            *pairs.columns, (overlap / (total_size - overlap)).alias("similarity")
        )

    def _is_similar(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * total_size


def _text_digest() -> Column:
    return unhex(sha2(text_bytes(), 256))


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = counts_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _join_pair_attributes(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    return pairs.join(node_attributes.toDF("a", "of_a"), "a").join(
        node_attributes.toDF("b", "of_b"), "b"
    )


def _assign_prefix_buckets(prefixes: DataFrame) -> DataFrame:
    """Bucket each node by every shingle in its first prefix. ``rest`` counts its shingles from that position on."""
    return prefixes.select(
        "*", posexplode(col("prefixes")[0]).alias("place", "shingle")
    ).select(
        "shingle",
        "node",
        "size",
        (col("shared") - col("place")).alias("rest"),
        col("node").alias("label"),
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-component bucket with its largest component and its member with the fewest rare shingles."""
    centrality = struct(col("rest") / col("size"), "node")
    components = members.groupBy("shingle", "label").agg(
        F.count("*").alias("members"), F.max(centrality).alias("centre")
    )
    buckets = components.groupBy("shingle").agg(
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(struct("members", "label"))["label"].alias("largest"),
        F.max("centre")["node"].alias("centre"),
    )
    return buckets.where("outsiders > 0")


def _is_pivot(iteration: int) -> Column:
    """Flag pivots: first the bucket's most central node, then a growing sample from outside its largest component."""
    is_sampled = (
        pmod(xxhash64("node", lit(iteration)), col("outsiders"))
        < PIVOT_GROWTH**iteration
    )
    is_sampled_pivot = (col("label") != col("largest")) & is_sampled
    return (is_sampled_pivot if iteration else col("node") == col("centre")).alias(
        "is_pivot"
    )
