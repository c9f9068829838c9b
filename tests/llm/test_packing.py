"""Tests for sequence packing, checking that the packed chunks reconstruct every document."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.corpus import assign_random_groups
from riskloom.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
    tokenizer_path,
)
from riskloom.llm.queries import packed_pieces
from riskloom.llm.tokenizing import tokenize
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for row in rows:
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for start in range(0, len(ids), capacity):
            yield row["doc_id"], start, len(ids), ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(chunks):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_usage, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            index for index, used in enumerate(bin_usage) if used + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_usage[bin_index]
        bin_usage[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizing_distinct_words_matches_reference_tokenizer(name):
    parts = [
        " ",
        "  ",
        "\n",
        "\xa0",
        "\x85",
        "\u2003",
        "\x1c",
        "'s",
        "'",
        "the",
        "é",
        "中",
        "😀",
        "12",
        "<|endoftext|>",
    ]
    parts += [",", ".", "!", "A", "×", "ж", "\u0301"]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for batch in (texts, [""], ["", ""]):
        actual = tokenize(
            Path(tokenizer_path(name)).read_text(encoding="utf-8"),
            [pa.array(batch, pa.binary())],
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            text_ids.tolist()
            for ids, counts in actual
            for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_packs_each_token_once_regardless_of_row_order(spark):
    rows = [
        *make_documents(generate_text(i, i) for i in range(80)),
        *make_edge_case_rows(),
        *make_documents([generate_text(0, 30)]) * 90,
    ]
    chunks, reversed_input_chunks = (
        collect_rows(
            pack_documents(
                documents(spark, input_rows, clashing=True),
                tokenizer_path(),
                64,
                group_bytes=60_000,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    actual = Counter(
        (chunk["doc_id"], chunk["start"], chunk["doc_tokens"], chunk["ids"])
        for chunk in chunks
    )
    assert actual == Counter(reference_chunks(rows, 64))
    assert max(sequence_lengths(chunks)) == 64
    assert_same_rows(reversed_input_chunks, chunks)


def test_duplicate_rows_are_distributed_across_all_groups(spark):
    groups_df = assign_random_groups(
        documents(spark, make_documents(["x" * 99]) * 1000), group_bytes=10_000
    )
    sizes = Counter(row.group for row in groups_df.collect())
    assert sizes.total() == 1000 and len(sizes) == 10 and max(sizes.values()) < 150


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def assemble_token_ids(text):
        chunks_df = pack_documents(
            documents(spark, make_documents([text])), tokenizer_path(), capacity=8
        )
        return np.frombuffer(
            assemble_sequences(chunks_df, capacity=8, pad_id=7).first().ids, "<u4"
        ).tolist()

    assert assemble_token_ids("a") == [64, 0]
    assert assemble_token_ids("a a") == [64, 257, 0, 7, 7, 7, 7, 7]


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), tokenizer_path()).count() == 0


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    chunks = collect_rows(packed_pieces(spark, sample_dir))
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(sample_documents.values(), 1024)
    ]
    assert sorted(
        (c["doc_id"], c["start"], c["doc_tokens"], c["ids_crc32"]) for c in chunks
    ) == sorted(expected)
    lengths = list(sequence_lengths(chunks))
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024
