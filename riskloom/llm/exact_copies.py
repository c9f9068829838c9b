"""Exact deduplication using content-defined chunking, implemented entirely in Spark SQL.

Texts are split into chunks, and each distinct chunk is shuffled once to verify its id: a hash plus a variant number
that resolves hash collisions. A text's signature (the ``recipe`` column) is the ordered list of its chunk ids, and
later steps shuffle only signatures. Equal signatures guarantee equal texts.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    get,
    length,
    lit,
    lower,
    map_from_entries,
    nvl,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    bind,
    document_key,
    repeated,
    replicate_documents,
    text_or_empty,
)
from riskloom.llm.scratch import ScratchDirectory, materialize

# Match up to and including the next period or newline, or 1,024 characters if there is none.
SENTENCE_PATTERN = r"[^.\n]{1,1024}+[.\n]?|[.\n]"


def find_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing. The two tuning parameters do not affect the grouping.

    Returns one row per input row: doc_id, keep_id (the group's largest id), group_size, kept, text_sha256 (of the
    lowercased text), recipe and document_key. Exactly one row per group is kept, even with tied ids or duplicate rows.
    Null texts count as empty, null ids sort first, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        document_key().alias(DOCUMENT_KEY), _ascii_lower(text_or_empty()).alias("text")
    )
    chunked = texts.select(
        DOCUMENT_KEY,
        sha2("text", 256).alias("sha"),
        _split_into_chunks(col("text"), sentences_per_chunk).alias("all"),
    )
    chunks = chunked.select(
        DOCUMENT_KEY, "sha", posexplode_outer("all").alias("place", "chunk")
    )
    chunk_hash = shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits)
    with ScratchDirectory(docs.sparkSession) as scratch:
        collisions = scratch.store(
            _find_hash_collisions(
                chunks.select("chunk").distinct().withColumn("hash", chunk_hash)
            )
        )
        signatures = scratch.store(
            _build_chunk_signatures(chunks.withColumn("hash", chunk_hash), collisions)
        )
        groups = signatures.groupBy("recipe").agg(
            F.max(DOCUMENT_KEY).alias("keeper"), F.sum("rows").alias("group_size")
        )
        group_members = signatures.join(scratch.store(groups), "recipe")
        return materialize(
            repeated(
                group_members, "rows", signatures.agg(F.max("rows")).first()[0]
            ).select(
                col(DOCUMENT_KEY)["doc_id"].alias("doc_id"),
                col("keeper.doc_id").alias("keep_id"),
                "group_size",
                ((col(DOCUMENT_KEY) == col("keeper")) & (col("repeat") == 1)).alias(
                    "kept"
                ),
                "text_sha256",
                "recipe",
                DOCUMENT_KEY,
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    return replicate_documents(
        docs,
        find_exact_duplicates(docs)
        .where("kept")
        .select(DOCUMENT_KEY, lit(1).alias("copies")),
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _split_into_chunks(text: Column, sentences_per_chunk: int) -> Column:
    """Split text at boundaries chosen by sentence hash, so a passage is chunked the same way at any position."""

    def build_chunks(sentences: Column) -> Column:
        boundaries = transform(
            sentences,
            lambda sentence, i: when(
                xxhash64(sentence) % sentences_per_chunk == 0, i + 1
            ),
        )
        chunk_ends = array_union(array_compact(boundaries), array(size(sentences)))

        def concat_slice(start: Column, end: Column) -> Column:
            return array_join(F.slice(sentences, start + 1, end - start), "")

        return bind(
            chunk_ends,
            lambda ends: transform(
                ends, lambda end, i: concat_slice(nvl(get(ends, i - 1), lit(0)), end)
            ),
        )

    return bind(regexp_extract_all(text, lit(SENTENCE_PATTERN), 0), build_chunks)


def _find_hash_collisions(distinct_chunks: DataFrame) -> DataFrame:
    """For each colliding hash, map the SHA-256 of every chunk but the first to a variant number. Usually empty."""
    digests = distinct_chunks.select("hash", sha2("chunk", 256).alias("digest"))
    ranked = digests.withColumn(
        "variant", row_number().over(Window.partitionBy("hash").orderBy("digest")) - 1
    )
    entries = collect_list(struct("digest", "variant"))
    return (
        ranked.where("variant > 0")
        .groupBy("hash")
        .agg(map_from_entries(entries).alias("variants"))
    )


def _build_chunk_signatures(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the chunk signature, text digest and row count of each distinct document."""
    variant = coalesce(try_element_at("variants", sha2("chunk", 256)), lit(0))
    entries = sort_array(
        collect_set(
            struct("place", struct("hash", variant.alias("variant")).alias("id"))
        )
    )
    return (
        chunks.join(collisions, "hash", "left")
        .groupBy(DOCUMENT_KEY, col("sha").alias("text_sha256"))
        .agg(entries["id"].alias("recipe"), count_if(col("place") == 0).alias("rows"))
    )
