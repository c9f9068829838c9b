"""Tests for PII detection against reference regular expressions. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from riskloom.llm.personal_data import detect_pii, redact_spans
from riskloom.llm.queries import personal_data_spans
from riskloom.runtime import create_local_dataframe
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows_by_key


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_values(pii_df):
    rows = pii_df.collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
        if span.discovered
    }


def test_rules_match_reference_on_random_long_and_edge_case_texts(spark):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "\n",
        "1",
        "256",
        "10.0.0.007",
        "4111 1111",
        "+49 30",
    ]
    parts += ["4111111111111111", "1234567"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "+1" + "-" * 9000,
    ]
    rows = [
        *make_documents(texts),
        *make_documents(texts[:20]),
        *make_edge_case_rows(),
        {"doc_id": None, "text": "x@y.z"},
    ]
    actual = detect_pii(documents(spark, rows, clashing=True)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            span[:3] for span in row.spans if not span.discovered
        ] == reference_spans(row.text)


@pytest.mark.parametrize("iterations", [1, 3])
def test_discovers_phone_numbers_iteratively_from_seed_contexts(spark, iterations):
    local_numbers = [f"030 76543{number:02}" for number in range(30)]
    texts = [
        f"{generate_text(number, 3)} Tel: +49 30 1234{number:03} {generate_text(-number, 3)}"
        for number in range(300)
    ]
    texts += [
        f"{generate_text(value, 2)} {context} {value}"
        for value in local_numbers
        for context in ("Tel:", "ring")
    ]
    texts += [
        "please ring 040 5550123",
        "order 98765432 shipped",
        "Tel: 4111111111111112",
    ]
    expected = {
        ("phone", value)
        for value in [*local_numbers, *["040 5550123"] * (iterations > 1)]
    }
    assert (
        collect_discovered_values(
            detect_pii(documents(spark, make_documents(texts)), iterations=iterations)
        )
        == expected
    )


def test_learns_new_pii_types_from_seeds_but_ignores_single_value_contexts(spark):
    texts = (
        [f"patient no. PX{number:05}" for number in range(21)]
        + ["call +1 555 0100 200"] * 50
        + ["call 20250101"]
    )
    seeds = [{"value": f"PX{number:05}", "kind": "patient"} for number in range(20)]
    seeds_df = create_local_dataframe(spark, seeds, "value string, kind string")
    pii_df = detect_pii(documents(spark, make_documents(texts)), seeds_df)
    assert collect_discovered_values(pii_df) == {
        ("patient", f"PX{number:05}") for number in range(21)
    }


def test_redaction_covers_overlapping_spans(spark):
    pii_df = detect_pii(
        documents(
            spark,
            make_documents(["é root@10.0.0.1 or +1 555 0100 200.", "nothing", None]),
        )
    )
    redacted = (
        pii_df.orderBy("doc_id")
        .select(redact_spans(col("text"), col("spans")))
        .collect()
    )
    assert redacted == [("é [email] or [phone].",), ("nothing",), (None,)]


def test_empty_input(spark):
    assert detect_pii(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    actual = collect_rows_by_key(personal_data_spans(spark, sample_dir), "doc_id")
    assert actual.keys() == sample_documents.keys()
    for doc_id, row in actual.items():
        text = sample_documents[doc_id]["text"]
        spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        )
        secrets = [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer('(?<=token = ")[0-9a-f]{40}', text)
        ]
        assert row["spans"] == ",".join(spans + secrets)
