"""Exact substring deduplication using longest previous factor (LPF) arrays.

A global suffix array would be many times the size of the corpus. Instead, suffixes are sharded by anchor, which
identical windows share (see ``suffixes``), and most of the text is filtered out before sorting:

1. Shuffle the anchor hashes. A fragment with a unique anchor has no duplicates; the rest are candidates.
2. Deduplicate the candidates, keeping the first occurrence. Split any remaining skewed anchors using longer anchors.
3. Sort the suffixes in each shard and use its LPF array to find the windows to retain.
4. Remove the candidate windows that were not retained. Matches compare bytes, so hash collisions are harmless.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from riskloom.errors import SettingsError
from riskloom.llm.arrays import (
    counts_to_offsets,
    flatten_binary,
    pack_binary,
    concat_ranges,
    find_true_runs,
    small_batches,
)
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    join_annotations,
    document_key,
    text_bytes,
)
from riskloom.llm.scratch import ScratchDirectory, materialize
from riskloom.llm.suffixes import (
    anchor_length,
    compute_coverage,
    extract_fragments,
    find_unique_windows,
)

SHARD_BYTES = 2**22
SPLIT_FACTOR = 12
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    crowded_anchor: int = 5000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    If ``keep_first`` is false, the first occurrence is removed too. Matches never cross documents but may overlap
    within one. ``crowded_anchor`` caps the distinct fragments per anchor in a task; it does not affect the result.

    Adds or overwrites ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes`` and ``kept_text``, in
    which a partially removed character becomes U+FFFD. Null text is treated as empty, and empty input gives empty
    output. Documents are ordered by ``doc_id``, nulls first, with ties broken by text hash. Identical rows count as
    duplicates of each other, except that with ``keep_first`` they all count as the first occurrence.
    """
    if min_bytes < 16:
        raise SettingsError("Repeats must be at least 16 bytes long.")
    texts = docs.select(document_key().alias(DOCUMENT_KEY), text_bytes().alias("bytes"))
    with ScratchDirectory(docs.sparkSession) as scratch:
        candidates = scratch.store(_find_candidate_fragments(texts, min_bytes))
        fragments = _extract_fragment_bytes(
            texts.join(candidates, DOCUMENT_KEY), min_bytes
        )
        distinct = _split_skewed_anchors(fragments, min_bytes, crowded_anchor, scratch)
        doc_windows = candidates.join(
            _find_retained_windows(distinct, min_bytes, keep_first),
            DOCUMENT_KEY,
            "left",
        )
        spans = materialize(
            doc_windows.select(
                DOCUMENT_KEY, _compute_removal_spans(min_bytes).alias("removed_spans")
            )
        )
    return (
        join_annotations(docs, spans)
        .withColumn(
            "removed_spans", coalesce("removed_spans", array().cast(SPANS_TYPE))
        )
        .withColumn(
            "kept_bytes",
            arrow_udf(_remove_spans, "binary")(text_bytes(), "removed_spans"),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _find_candidate_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Collect each document's fragments whose anchor occurs more than once in the corpus."""

    def fragment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SHARD_BYTES):
            text_idx, start, windows, lead, anchor = extract_fragments(
                *flatten_binary(batch["bytes"]), window
            )
            _, first, inverse, counts = np.unique(
                anchor, return_index=True, return_inverse=True, return_counts=True
            )
            # Only an anchor's first occurrence in a batch keeps its key. Repeats are known candidates and are salted.
            shuffle_key = anchor + np.arange(len(anchor)) - first[inverse]
            columns = {
                "start": start,
                "windows": windows,
                "lead": lead,
                "route": shuffle_key,
                "again": counts[inverse] > 1,
            }
            yield pa.record_batch(
                {DOCUMENT_KEY: batch[DOCUMENT_KEY].take(text_idx), **columns}
            )

    schema = f"{DOCUMENT_KEY} {DOCUMENT_KEY_TYPE}, start bigint, windows bigint, lead bigint, route bigint, again boolean"
    is_shared = col("again") | (count("*").over(Window.partitionBy("route")) > 1)
    # Shuffle keys depend on row order, so sort to keep task retries deterministic.
    candidates = (
        texts.sortWithinPartitions(DOCUMENT_KEY)
        .mapInArrow(fragment_batches, schema)
        .withColumn("shared", is_shared)
        .where("shared")
    )
    return candidates.groupBy(DOCUMENT_KEY).agg(
        collect_set(struct("start", "windows", "lead")).alias("suspects")
    )


def _extract_fragment_bytes(candidate_texts: DataFrame, window: int) -> DataFrame:
    """Return one row per candidate fragment, including its bytes."""

    def extract_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, SHARD_BYTES // (8 * window))
        for batch in small_batches(batches, SHARD_BYTES):
            data, offsets = flatten_binary(batch["bytes"])
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["suspects"].value_lengths()
            )
            candidates = batch["suspects"].flatten()
            for begin in range(0, len(candidates), chunk_size):
                doc_idx = doc_indices[begin : begin + chunk_size]
                start, windows, lead = (
                    field.to_numpy()
                    for field in candidates[begin : begin + chunk_size].flatten()
                )
                lengths = windows + window - 1
                content = pack_binary(
                    data[concat_ranges(offsets[doc_idx] + start, lengths)],
                    counts_to_offsets(lengths),
                )
                yield pa.record_batch(
                    {
                        DOCUMENT_KEY: batch[DOCUMENT_KEY].take(doc_idx),
                        "start": start,
                        "lead": lead,
                        "bytes": content,
                    }
                )

    fragments = candidate_texts.mapInArrow(
        extract_bytes,
        f"{DOCUMENT_KEY} {DOCUMENT_KEY_TYPE}, start bigint, lead bigint, bytes binary",
    )
    return fragments.withColumn("copies", lit(1))


def _split_skewed_anchors(
    fragments: DataFrame, window: int, crowded_anchor: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the first occurrence of each distinct fragment, keyed by an anchor that few fragments share.

    Skewed anchors are replaced by longer ones. An anchor as long as the window has only one distinct fragment.
    """
    length, finalized = anchor_length(window), None
    while True:
        first = F.min(struct(DOCUMENT_KEY, "start")).alias("first")
        deduplicated = fragments.groupBy("bytes", "lead").agg(
            first, F.sum("copies").alias("copies")
        )
        anchor = xxhash64(substring("bytes", col("lead") + 1, length)).alias("anchor")
        distinct = scratch.store(
            deduplicated.select(anchor, "first.*", "lead", "bytes", "copies")
        )
        skewed = scratch.store(
            distinct.groupBy("anchor").count().where(col("count") > crowded_anchor)
        )
        if length == window or skewed.isEmpty():
            return distinct if finalized is None else finalized.union(distinct)
        non_skewed = distinct.join(skewed, "anchor", "left_anti")
        finalized = non_skewed if finalized is None else finalized.union(non_skewed)
        width = math.ceil((window - length + 1) / SPLIT_FACTOR)
        fragments = _split_fragments(
            distinct.join(skewed, "anchor", "left_semi"), window, width
        )
        length = window - width + 1


def _split_fragments(fragments: DataFrame, window: int, width: int) -> DataFrame:
    """Split fragments every ``width`` windows, counting back from the anchor. Their overlap is the new anchor."""
    lead = col("lead")
    last_window = F.length("bytes") - window
    steps = sequence(floor((lead - last_window) / width), floor(lead / width))
    new_anchor = lead - col("step") * width
    first = greatest(new_anchor - width + 1, lit(0))
    last = least(new_anchor, last_window)
    return fragments.withColumn("step", explode(steps)).select(
        DOCUMENT_KEY,
        (col("start") + first).alias("start"),
        (new_anchor - first).alias("lead"),
        substring("bytes", first + 1, last - first + window).alias("bytes"),
        "copies",
    )


def _find_retained_windows(
    fragments: DataFrame, window: int, keep_first: bool
) -> DataFrame:
    """Collect the runs of candidate windows to retain in each document."""

    def process_shard(shard: pa.Table) -> pa.Table:
        sort_keys = pa.table(
            [*shard[DOCUMENT_KEY].flatten(), shard["start"]],
            ["doc_id", "text_hash", "start"],
        )
        sort_keys = sort_keys.add_column(
            0, "has_id", sort_keys["doc_id"].is_valid()
        ).append_column("row", [range(len(shard))])
        shard = shard.take(
            sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
                "row"
            ]
        )
        data, offsets = flatten_binary(shard["bytes"].combine_chunks())
        leads, anchors, fragment_starts, copies = (
            shard[name].to_numpy() for name in ("lead", "anchor", "start", "copies")
        )
        starts, ends = find_unique_windows(
            data, offsets, leads, anchors, window, keep_first
        )
        row = np.searchsorted(offsets, starts, "right") - 1
        columns = {
            DOCUMENT_KEY: shard[DOCUMENT_KEY].take(row),
            "start": fragment_starts[row] + starts - offsets[row],
            "windows": ends - starts,
        }
        return pa.table(columns).filter(keep_first | (copies[row] == 1))

    n_shards = max(1, math.ceil(fragments.count() * 2 * window / SHARD_BYTES))
    by_shard = fragments.withColumn("shard", pmod("anchor", lit(n_shards))).groupBy(
        "shard"
    )
    retained = by_shard.applyInArrow(
        process_shard,
        f"{DOCUMENT_KEY} {DOCUMENT_KEY_TYPE}, start bigint, windows bigint",
    )
    return retained.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("start", "windows")).alias("cleared")
    )


def _compute_removal_spans(window: int) -> Column:
    """Return the byte spans covered by windows that are in a document's ``suspects`` but not in ``cleared``."""

    def to_ranges(runs: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        starts, windows = (
            runs.values.field(name).to_numpy() for name in ("start", "windows")
        )
        return starts, starts + windows

    def compute_doc_spans(
        candidates: pa.ListScalar, retained: pa.ListScalar
    ) -> list[tuple[int, int]]:
        starts, ends = to_ranges(candidates)
        size = int(ends.max()) + window
        is_duplicate = compute_coverage(starts, ends, size) > 0
        if retained.is_valid:
            is_duplicate &= compute_coverage(*to_ranges(retained), size) == 0
        starts, ends = find_true_runs(is_duplicate)
        return list(
            zip(*find_true_runs(compute_coverage(starts, ends + window - 1, size) > 0))
        )

    def compute_batch_spans(candidates: pa.Array, retained: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.array(list(map(compute_doc_spans, candidates, retained)), arrow_type)

    return arrow_udf(compute_batch_spans, SPANS_TYPE)("suspects", "cleared")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    return pa.array(
        map(remove_from_text, texts.to_pylist(), spans.to_pylist()), texts.type
    )
