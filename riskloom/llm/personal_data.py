"""PII detection using fixed rules and bootstrapped context patterns, implemented entirely in Spark SQL.

The rules match well-formed email and IP addresses, card numbers and phone numbers. These matches also seed a
bootstrap based on Snowball (Agichtein and Gravano, 2000): the words around each identifier-like token form context
patterns, and confidence propagates through the bipartite graph of patterns and tokens. For example, from
``Tel: +49 30 1234567`` in many documents, the bootstrap learns that ``Tel: 030 7654321`` is also a phone number,
and that number's other contexts may yield further patterns.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    exp,
    explode,
    forall,
    get,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    bind,
    document_key,
    text_or_empty,
)
from riskloom.llm.scratch import ScratchDirectory, materialize

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, confidence: double, discovered: boolean>>"
CANDIDATE = "candidate"
# A number of at least six digits with separators, or a token of at least six characters with a digit or an at sign.
CANDIDATE_PATTERN = (
    r"(?<![\w@%+-])(?<!\w\.)(?:\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+(?![\w@])"
    r"|(?=[A-Za-z_.%+-]{0,64}+[0-9@])\w[\w@.%+-]{4,}\w)"
)
# Keys and tokens resemble harmless checksums, so they seed the bootstrap but are reported only in a matching context.
SECRET_PATTERN = (
    r"^(?:(?=.*[a-f])[0-9a-f]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_\w{36,}|sk-[\w-]{20,})$"
)
CONTEXT_CHARS = 48
# Standard normal quantile for the lower confidence bound on a pattern's precision.
WILSON_Z_SCORE = 2.58


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        number = digit.cast("int")
        return (
            when(position % 2 == 0, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return (length(_extract_digits(value)) <= 19) & _passes_luhn(value)


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


class PiiRule(NamedTuple):
    """A detection rule for one kind of PII: a regex (``form``) and a validation check that matches must pass."""

    kind: str
    form: str
    check: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long character-class runs.
PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiRule("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card_number),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)


def detect_pii(
    docs: DataFrame,
    known_pii: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, exclusive), confidence, and whether the bootstrap discovered it.

    The rules take leftmost, non-overlapping matches per kind and drop those that fail validation; the bootstrap never
    restores them. ``known_pii`` (value, kind) adds seeds of any kind, such as patient numbers. Spans are sorted by
    kind (email, ip, card, phone, then others) and start, and replace any existing ``spans`` column. A null or empty
    text has no spans. Ids may be null; duplicate rows get the same spans, and each distinct value is counted once.
    Ties between kinds resolve to the name that sorts last. Empty input returns an empty DataFrame.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        matches = scratch.store(_extract_matches(docs))
        candidates = matches.where(col("finder") == CANDIDATE).withColumn(
            "seed_kind", _seed_kind(col("value"))
        )
        mentions = scratch.store(
            candidates.select(
                DOCUMENT_KEY,
                "start",
                "end",
                "value",
                "seed_kind",
                explode(_extract_context_patterns()).alias("pattern"),
            )
        )
        seeds = mentions.where(col("seed_kind") != "").select("value", "seed_kind")
        if known_pii is not None:
            seeds = seeds.union(known_pii.select("value", "kind").dropna())
        patterns = _bootstrap_patterns(
            mentions, seeds.toDF("value", "kind"), iterations, min_confidence, scratch
        )

        unresolved = mentions.where(
            col("seed_kind").isNull() | (col("seed_kind") == "secret")
        )
        discovered = _select_most_likely_kind(
            unresolved.join(patterns, "pattern"), DOCUMENT_KEY, "start", "end"
        )
        is_valid = coalesce(
            *(
                when(col("finder") == rule.kind, rule.check(col("value")))
                for rule in PII_RULES
            )
        )
        rule_spans = matches.where(is_valid).select(
            DOCUMENT_KEY, "start", "end", lit(1.0), "finder", lit(False)
        )
        spans = materialize(
            _collect_spans(
                discovered.withColumn("discovered", lit(True)).union(rule_spans)
            )
        )
    return join_annotations(docs, spans).withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged and take the first span's kind."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        extended_last = array(last.withField("end", greatest(last.end, span.end)))
        updated = concat(F.slice(merged, 1, size(merged) - 1), extended_last)
        return when(span.start < last.end, updated).otherwise(
            array_append(merged, span)
        )

    def replace_spans(merged: Column) -> Column:
        def get_prev_end(i: Column) -> Column:
            return coalesce(get(merged, i - 1).end, lit(0))

        def redact_segment(span: Column, i: Column) -> Column:
            return concat(
                substring(text, get_prev_end(i) + 1, span.start - get_prev_end(i)),
                lit("["),
                span.kind,
                lit("]"),
            )

        return concat(
            array_join(transform(merged, redact_segment), ""),
            substr(text, get_prev_end(size(merged)) + 1),
        )

    sorted_spans = sort_array(
        transform(spans, lambda span: struct(span.start, span.end, span.kind))
    )
    return bind(
        aggregate(sorted_spans, F.slice(sorted_spans, 1, 0), merge_span), replace_spans
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract every match of the rule and candidate regexes, with its position and surrounding context.

    Spark does not report match positions, so they are computed as a running sum of match and gap lengths.
    """

    def find_matches(finder: str, regex: str) -> Column:
        def build_match_structs(values: Column, gaps: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    lit(finder).alias("finder"),
                    i.alias("place"),
                    value.alias("value"),
                    length(gaps[i]).alias("gap"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        def add_context(values: Column) -> Column:
            return bind(
                when(size(values) > 0, split("text", regex)),
                lambda gaps: build_match_structs(values, gaps),
            )

        return bind(regexp_extract_all("text", lit(regex), 0), add_context)

    match_arrays = [
        *(find_matches(rule.kind, rule.form) for rule in PII_RULES),
        find_matches(CANDIDATE, CANDIDATE_PATTERN),
    ]
    texts = docs.select(
        document_key().alias(DOCUMENT_KEY), text_or_empty().alias("text")
    ).where(col("text").rlike("[0-9@]"))
    matches = texts.select(DOCUMENT_KEY, concat(*match_arrays).alias("all")).select(
        DOCUMENT_KEY, inline_outer("all")
    )
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy(DOCUMENT_KEY, "finder").orderBy("place")
    )
    with_end = (
        matches.where(col("finder").isNotNull()).distinct().withColumn("end", end)
    )
    return with_end.withColumn("start", col("end") - length("value"))


def _seed_kind(value: Column) -> Column:
    """Return a candidate's rule-based kind: empty if it matches a rule but fails validation, null if none matches."""
    matches_by_rule = {
        rule: regexp_extract_all(value, lit(rule.form), 0) for rule in PII_RULES
    }
    return coalesce(
        *(
            when(exists(matches, rule.check), rule.kind)
            for rule, matches in matches_by_rule.items()
        ),
        when(value.rlike(SECRET_PATTERN), "secret"),
        *(when(size(matches) > 0, "") for matches in matches_by_rule.values()),
    )


def _extract_context_patterns() -> Column:
    """Build a candidate's patterns: a number or token placeholder with up to three words before or two after."""
    before, after = (
        trim(regexp_replace(lower(side), r"\s+", " ")) for side in ("before", "after")
    )
    slot = when(col("value").rlike("[A-Za-z]"), "<token>").otherwise("<number>")
    leading = [
        when(before != "", concat_ws(" ", substring_index(before, " ", -n), slot))
        for n in (1, 2, 3)
    ]
    trailing = [
        when(after != "", concat_ws(" ", slot, substring_index(after, " ", n)))
        for n in (1, 2)
    ]
    return array_distinct(array_compact(array(*leading, *trailing)))


def _bootstrap_patterns(
    mentions: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_confidence: float,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Alternately score patterns from values and values from patterns, returning (pattern, confidence, kind).

    A pattern's confidence is the Wilson lower bound on the fraction of its distinct values that are of one kind, so a
    few chance co-occurrences are not enough. A value's vote for a pattern uses only evidence from its other patterns,
    so a pattern cannot reinforce itself.
    """
    edges = scratch.store(
        mentions.select(
            "pattern", "value", col("seed_kind").isNull().alias("open")
        ).distinct()
    )
    degrees = scratch.store(edges.groupBy("pattern").agg(count("*").alias("values")))
    seeds = scratch.store(seeds.groupBy("value").agg(F.max("kind").alias("kind")))
    seed_votes = edges.join(seeds, "value").select(
        "pattern", "kind", lit(1.0).alias("vote")
    )
    unlabelled_edges = edges.where("open").join(seeds, "value", "left_anti")

    def score_patterns(votes: DataFrame) -> DataFrame:
        hits, n_values = col("hits"), col("values")
        margin = WILSON_Z_SCORE * sqrt(
            hits * (n_values - hits) / n_values + WILSON_Z_SCORE**2 / 4
        )
        lower_bound = (hits + WILSON_Z_SCORE**2 / 2 - margin) / (
            n_values + WILSON_Z_SCORE**2
        )
        vote_totals = (
            votes.groupBy("pattern", "kind")
            .agg(F.sum("vote").alias("hits"))
            .join(degrees, "pattern")
        )
        confident = vote_totals.withColumn("confidence", lower_bound).where(
            col("confidence") >= min_confidence
        )
        return scratch.store(_select_most_likely_kind(confident, "pattern"))

    patterns = score_patterns(seed_votes)
    for _ in range(iterations - 1):
        log_error_prob = log1p(-col("confidence")).alias("own")
        messages = scratch.store(
            unlabelled_edges.join(patterns, "pattern").select(
                "pattern", "value", "kind", log_error_prob
            )
        )
        if messages.isEmpty():
            break
        beliefs = scratch.store(
            messages.groupBy("value", "kind").agg(F.sum("own").alias("doubt"))
        )
        edge_beliefs = unlabelled_edges.join(beliefs, "value").join(
            messages, ["pattern", "value", "kind"], "left"
        )
        vote = 1 - exp(col("doubt") - coalesce("own", lit(0.0)))
        patterns = score_patterns(
            seed_votes.union(edge_beliefs.select("pattern", "kind", vote))
        )
    return patterns


def _select_most_likely_kind(scored: DataFrame, *keys: str) -> DataFrame:
    return (
        scored.groupBy(*keys)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(*keys, "best.*")
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect spans into one sorted array per document."""
    rank = array_position(lit([rule.kind for rule in PII_RULES]), col("kind"))
    span = struct("kind", "start", "end", "confidence", "discovered")
    entries = sort_array(collect_list(struct(rank == 0, rank, span.alias("span"))))
    return spans.groupBy(DOCUMENT_KEY).agg(entries["span"].alias("spans"))
