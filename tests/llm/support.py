"""Helpers for building and checking small document tables. All generated texts are synthetic."""

import random
import re
import string

import duckdb

from riskloom.runtime import create_local_dataframe
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "spans",
    "bytes",
    "row",
    "node",
    "copies",
    "document_key",
    "component_id",
    "fingerprint",
)
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, alphabet="abcdefghijklm"):
    """Generate random words from a seed. Different seeds are unlikely to share a passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents(texts, **extra_fields):
    return [
        {"doc_id": doc_id, "text": text, **extra_fields}
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows(first_id=1000):
    """Build rows covering nulls in every column, empty and very long texts, a duplicate ID and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n",
        "é",
        "ÉCOLE 😀 中文",
        "!!! 123",
        generate_text("long", 30_000),
        "x" * 5000,
        generate_text("tie", 60),
    ]
    rows = [{"doc_id": first_id + i, "text": text} for i, text in enumerate(texts)]
    duplicate_row = {
        "doc_id": first_id + 100,
        "text": generate_text("repeated", 60),
        "lang": "en",
        "source": "web",
    }
    same_id_row = rows[-1] | {"text": generate_text("same id", 60)}
    return [
        *rows,
        same_id_row,
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": generate_text("no id", 60)},
        dict.fromkeys(rows[0]),
    ]


def documents(spark, rows, clashing=False):
    """Create a three-partition DataFrame, adding columns with conflicting names if `clashing` is set."""
    df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return (
        df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def assert_matches_sql(df, query, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_same_rows(
            collect_rows(df), connection.sql(query).to_arrow_table().to_pylist()
        )
