"""Test that corpus operators use bounded memory outside the executor heap, regardless of texts per task."""

import subprocess
import sys
from pathlib import Path

import pytest

import riskloom
from riskloom.llm import arrays, language, near_copies
from riskloom.llm.language import fit_language_identifier
from riskloom.llm.near_copies import JaccardJoin
from riskloom.llm.packing import tokenizer_path
from tests.llm.support import documents, make_documents, generate_text

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Prints the process's peak RSS after tokenising each group of synthetic words.
TOKENIZE_GROUPS_SCRIPT = """
import itertools, pathlib, re, sys
import pyarrow as pa
from riskloom.llm.tokenizing import tokenize

vocabulary = pathlib.Path(sys.argv[1]).read_text(encoding="utf-8")
texts = pa.array([" ".join("".join(word) * 4 for word in itertools.product("abcdefghij", repeat=4)).encode()])
for _ in range(16):
    list(tokenize(vocabulary, [texts]))
    print(re.search(r"VmHWM:\\s+(\\d+)", pathlib.Path("/proc/self/status").read_text())[1])
"""


@pytest.fixture
def long_texts(spark, monkeypatch):
    """Yield forty 100 kB texts and a near-duplicate in one partition. Any task given a batch over 2 MB fails."""
    slices = arrays.slices
    small_batches = arrays.small_batches
    original_batch_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY)

    def check_batch_size(batch):
        if batch.nbytes > 2_000_000:
            raise MemoryError(f"A task holds a batch of {batch.nbytes} bytes.")
        return batch

    monkeypatch.setattr(
        language, "slices", lambda texts: slices(check_batch_size(texts))
    )
    for module in (language, near_copies):
        monkeypatch.setattr(
            module,
            "small_batches",
            lambda batches: small_batches(map(check_batch_size, batches)),
        )
    texts = [generate_text(seed, 100).ljust(100_000) for seed in range(40)]
    yield documents(
        spark, make_documents([*texts, f"{texts[0]} more"], lang="en")
    ).coalesce(1)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == original_batch_bytes


def test_long_texts_are_shingled_in_small_batches(long_texts):
    assert sorted(
        row.doc_id for row in JaccardJoin().drop_copies(long_texts).collect()
    ) == list(range(40))


def test_language_identifier_fits_and_predicts_in_small_batches(long_texts):
    identified_df = fit_language_identifier(long_texts, sample_rows=8).keep_identified(
        long_texts
    )
    assert sorted(row.doc_id for row in identified_df.collect()) == list(range(41))


def test_tokenizer_memory_stays_bounded_across_groups():
    command = [sys.executable, "-c", TOKENIZE_GROUPS_SCRIPT, tokenizer_path()]
    peak_rss_kb = list(
        map(
            int,
            subprocess.check_output(
                command, cwd=Path(riskloom.__file__).parents[1]
            ).split(),
        )
    )
    assert peak_rss_kb[-1] - peak_rss_kb[3] < 30_000
