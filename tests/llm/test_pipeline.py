"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from riskloom.llm.scratch import ScratchDirectory, materialize
from tests.llm.support import documents, make_edge_case_rows, generate_text, split_words


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        {
            "doc_id": i,
            "text": generate_text(i, 100),
            "lang": "en",
            "source": "abc"[i % 3],
        }
        for i in range(60)
    ]
    exact_duplicate = clean_rows[0] | {
        "doc_id": 60,
        "text": clean_rows[0]["text"].upper(),
    }
    near_duplicate = clean_rows[1] | {
        "doc_id": 61,
        "text": f"{clean_rows[1]['text']} and more",
    }
    docs = documents(
        spark,
        [*clean_rows, exact_duplicate, near_duplicate, *make_edge_case_rows()],
        clashing=True,
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert set(range(62)) <= set(ids["language_id"]) and not {
        1000,
        1001,
        1002,
        1005,
    } & set(ids["language_id"])
    assert ids["language_id"] - ids["exact_dedup"] == {0: 1, 1100: 1}
    assert ids["exact_dedup"] - ids["near_dedup"] == {61: 1}
    word_counts = Counter(
        row.source for row in stage_outputs["mixing"] for _ in split_words(row.text)
    )
    assert [word_counts[source] for source in "abc"] == [4000] * 3 and set(
        ids["mixing"]
    ) <= set(ids["near_dedup"])
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.start == 0)
        == ids["mixing"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in chunks_df.columns and chunks_df.count() == 0


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchDirectory(spark) as scratch:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in scratch.store(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
