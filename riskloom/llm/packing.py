"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into groups of bounded size, and each group is tokenised and packed independently.
A random group has the same length distribution as the corpus, so it packs about as efficiently as the full corpus.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.errors import SettingsError
from riskloom.llm.arrays import counts_to_offsets, pack_binary, concat_ranges
from riskloom.llm.corpus import DOCUMENT_KEY, assign_random_groups
from riskloom.llm.tokenizing import tokenize

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("Set TOKENIZER_DIR to the folder of the vocabulary files.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    group_bytes: int = 2**24,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and pack it into sequences of at most ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``. Returns one row per piece: doc_id, start (in the document),
    length, doc_tokens, sequence_id (unique, not consecutive), offset (in the sequence) and ids (little-endian
    uint32). A null text is treated as empty and produces only ``eos_id``. Every row is packed, including rows with
    null or duplicate ids; other columns are ignored. Empty input returns an empty DataFrame. The result does not
    depend on row order.
    """
    if capacity < 1:
        raise SettingsError("A sequence must hold at least one id.")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        ids, sizes = [], []
        for token_ids, counts in tokenize(vocabulary.value, group["bytes"].chunks):
            with_eos = np.insert(token_ids, np.cumsum(counts), eos_id).astype(
                "<u4", copy=False
            )
            ids.append(
                pack_binary(
                    with_eos,
                    counts_to_offsets(_split_into_pieces(counts + 1, capacity)[2]),
                )
            )
            sizes.append(counts + 1)
        sizes = np.concatenate(sizes)
        doc_indices, starts, lengths = _split_into_pieces(sizes, capacity)
        # Break ties between equal-length pieces deterministically, so placement does not depend on shuffle order.
        order = np.argsort(group["tie_break"].to_numpy()[doc_indices], kind="stable")
        sequences, offsets = (
            values[np.argsort(order)]
            for values in first_fit_decreasing(lengths[order], capacity)
        )
        return pa.table(
            {
                "doc_id": group["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
                "sequence_id": (group["group"][0].as_py() << 32) + sequences,
                "offset": offsets,
                "ids": pa.chunked_array(ids),
            }
        )

    tie_break = xxhash64(DOCUMENT_KEY).alias("tie_break")
    groups = assign_random_groups(docs, group_bytes, seed).select(
        "group", f"{DOCUMENT_KEY}.doc_id", tie_break, "bytes"
    )
    return groups.groupBy("group").applyInArrow(pack_group, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return sequence_id, n_tokens and ids per sequence, padded to ``capacity`` unless n_tokens is a power of two."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def _split_into_pieces(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents every ``capacity`` tokens and return each piece's document index, start and length."""
    n_pieces = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    return doc_indices, starts, np.minimum(sizes[doc_indices] - starts, capacity)


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the first bin they fit in, and return each item's bin and offset.

    A tournament tree tracks the maximum free space under each node, so each bin lookup takes logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
