"""Document fingerprints using consistent weighted sampling (Ioffe, 2010), implemented in pure Spark SQL.

Each text is treated as a set of lowercased words weighted by ``1 + log(count)``. For every sample, two gamma variates
and one uniform variate are derived from each word's hash, and the word with the minimum arrival time is selected. The
probability that two texts match on a sample equals their generalised Jaccard similarity: the sum of the per-word
minimum weights divided by the sum of the per-word maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline_outer,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from riskloom.errors import SettingsError
from riskloom.functions.templates import array_of
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_annotations,
    bind,
    document_key,
    text_or_empty,
)
from riskloom.llm.scratch import materialize

BAND_SIZE = 16
SAMPLE_DIGITS = 4
SAMPLE_VALUES = 16**SAMPLE_DIGITS
# The minimum arrival time is exponential (rate = text weight) and exceeds HORIZON times its mean with probability ~1e-9.
HORIZON = 21.0
TIME_STEPS = 2**14


def with_fingerprints(docs: DataFrame, samples: int = 64) -> DataFrame:
    """Add or replace the ``fingerprint`` column, which holds four hex digits per sample.

    The fingerprint depends only on the text, so null ids and duplicate rows do not affect it. Null, empty and blank
    texts share one fingerprint. Empty input returns an empty DataFrame.
    """
    texts = docs.select(document_key().alias(DOCUMENT_KEY), "text")
    return join_annotations(
        docs, materialize(fingerprint_texts(texts, [DOCUMENT_KEY], samples))
    )


def fingerprint_texts(
    texts: DataFrame, keys: Sequence[str], samples: int = 64
) -> DataFrame:
    """Return one ``fingerprint`` row per distinct value of ``keys``, which must uniquely determine ``text``."""
    if samples < 1 or samples % BAND_SIZE:
        raise SettingsError(
            f"The samples of a fingerprint must be a positive multiple of {BAND_SIZE}."
        )
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    term_counts = texts.select(*keys, _count_word_hashes()).toDF(*key_aliases, "terms")
    # Every term has weight >= 1, so the number of terms is a lower bound on the arrival rate.
    terms = term_counts.select(
        *key_aliases, size("terms").alias("rate"), inline_outer("terms")
    )
    weighted = terms.withColumn(
        "weight", when(col("count") > 1, 1 + log("count")).otherwise(1.0)
    )
    banded = weighted.withColumn(
        "band", explode(sequence(lit(0), lit(samples - 1), lit(BAND_SIZE)))
    )
    hashes = array_of(f"xxhash64(term ^ (band + {slot}))" for slot in range(BAND_SIZE))
    draws = banded.select("*", posexplode(hashes).alias("slot", "bits"))

    # Aggregate by band: a column per sample makes each draw update every column, and a row per sample inflates the shuffle.
    min_arrivals = array_of(
        f"min(arrival) FILTER (WHERE slot = {slot})" for slot in range(BAND_SIZE)
    )
    hex_samples = transform(
        min_arrivals,
        lambda arrival: F.right(F.hex(arrival + SAMPLE_VALUES), lit(SAMPLE_DIGITS)),
    )
    bands = (
        _with_arrival_times(draws)
        .groupBy(*key_aliases, "band")
        .agg(unhex(array_join(hex_samples, "")).alias("drawn"))
    )
    sorted_bands = transform(
        sort_array(collect_list(struct("band", "drawn"))),
        lambda band: F.hex(band.drawn),
    )
    return (
        bands.groupBy(*key_aliases)
        .agg(lower(array_join(sorted_bands, "")))
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    left_samples, right_samples = (
        regexp_extract_all(fingerprint, lit("." * SAMPLE_DIGITS), 0)
        for fingerprint in (left, right)
    )
    matches = F.filter(
        zip_with(left_samples, right_samples, lambda a, b: a == b),
        lambda is_match: is_match,
    )
    return size(matches) * SAMPLE_DIGITS / length(left)


def _count_word_hashes() -> Column:
    """Return each text's distinct word hashes and their counts, sorting within the row to avoid a shuffle."""

    def run_length_encode(hashes: Column) -> Column:
        run_ends = F.filter(
            sequence(lit(0), size(hashes) - 1),
            lambda i: ~hashes[i].eqNullSafe(get(hashes, i + 1)),
        )

        def encode_run(end: Column, prev_end: Column) -> Column:
            return struct(
                hashes[end].alias("term"),
                (end - coalesce(prev_end, lit(-1))).alias("count"),
            )

        return bind(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(end, get(ends, i - 1))
            ),
        )

    def hash_and_sort(words: Column) -> Column:
        hashes = sort_array(transform(words, lambda word: xxhash64(word)))
        return when(size(words) > 0, hashes).otherwise(array(lit(0)))

    return bind(
        bind(
            regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0),
            hash_and_sort,
        ),
        run_length_encode,
    )


def _with_arrival_times(draws: DataFrame) -> DataFrame:
    """Add ``arrival``, which packs the arrival time into the high bits and the sample value into the low bits.

    The gamma variates are ``r = -ln(u0 * u1)`` and ``c = -ln(u2 * u3)``, and ``beta = -ln(u0) / r`` is uniform and
    independent of both. The time ``c * exp(-r * (step + 1 - beta))`` simplifies to ``c * u1 * (u0 * u1)^step``, where
    the step is 0 unless ``weight * u1 >= 1``. This allows a cheap arithmetic prefilter to drop nearly all draws that
    exceed the ``HORIZON`` cutoff.
    """
    bits = col("bits")
    weight = col("weight")
    step = col("step")
    u0, u1, u2, u3 = (
        (shiftrightunsigned(bits, 16 * i).bitwiseAND(0xFFFF) + 0.5) * 2.0**-16
        for i in range(4)
    )
    is_first_step = weight * u1 < 1
    # Prefilter using the bound -ln(x) >= 2 * (1 - x) / (1 + x).
    lower_bound = (1 - u2 * u3) * u1 * col("rate")
    cutoff = (1 + u2 * u3) * (HORIZON / 2)
    candidates = draws.where(
        when(is_first_step, lower_bound <= cutoff).otherwise(
            lower_bound * u0 <= cutoff * weight
        )
    )

    computed_step = floor(log(weight / u0) / -log(u0 * u1))
    with_step = candidates.withColumn(
        "step", when(is_first_step, 0).otherwise(computed_step)
    )
    arrival_time = -log(u2 * u3) * u1 * F.pow(u0 * u1, step)
    sample_value = xxhash64(bits, step).bitwiseAND(SAMPLE_VALUES - 1)
    return with_step.withColumn(
        "arrival",
        floor(arrival_time * col("rate") * TIME_STEPS) * SAMPLE_VALUES + sample_value,
    )
