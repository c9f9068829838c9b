"""Queries that run each operator on a full documents table and summarise the result in a few columns per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from riskloom.llm.corpus import in_fold, read_documents, read_labels, text_bytes
from riskloom.llm.exact_copies import find_exact_duplicates
from riskloom.llm.language import fit_language_identifier
from riskloom.llm.language_model import fit_language_model
from riskloom.llm.mixing import cyclic_weights, plan_mix
from riskloom.llm.near_copies import JaccardJoin
from riskloom.llm.packing import pack_documents, tokenizer_path
from riskloom.llm.personal_data import detect_pii
from riskloom.llm.repeats import remove_duplicate_substrings
from riskloom.llm.toxicity import fit_toxicity_model


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of every duplicated 200-byte substring."""
    cleaned = remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=200, keep_first=False
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90 percent Jaccard threshold on three-word shingles."""
    grouped = JaccardJoin(words=3, percent=90).group(read_documents(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = fit_language_identifier(docs.where(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII spans, plus all spans including bootstrapped ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: ~span.discovered)
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_rule_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a bigram model, holding out a seventh of them from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    model = fit_language_model(docs.where(~col("held_out")), order=2)
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, with cyclic source weights 3, 1, 2 and at most two copies."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), share=1.5, max_copies=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    plan = plan_standard_mix(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_path(), capacity=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).where(~in_fold(0, 5)))
    return model.score(docs).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").cast("bigint").alias("n_passages"),
    )
