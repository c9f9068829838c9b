"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. See each operator's docstring for its handling of nulls, blank texts, ties and duplicate
rows. Extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import read_documents
from riskloom.llm.exact_copies import drop_exact_duplicates
from riskloom.llm.language import fit_language_identifier
from riskloom.llm.mixing import apply_mix
from riskloom.llm.near_copies import JaccardJoin
from riskloom.llm.packing import pack_documents, tokenizer_path
from riskloom.llm.queries import plan_standard_mix
from riskloom.llm.scratch import ScratchDirectory, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts that clearly match none of those languages."""
    return fit_language_identifier(docs).keep_identified(docs)


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster."""
    return JaccardJoin(words=5, percent=80).drop_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Replicated documents keep their original id."""
    return apply_mix(docs, plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row and return the token ids as segments of packed 1,024-token sequences."""
    return pack_documents(docs, tokenizer_path(), capacity=1024)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchDirectory(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
