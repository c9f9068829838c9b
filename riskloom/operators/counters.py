"""Rates, latency percentiles and uptime from scraped counters, which reset to zero on every restart."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    get,
    inline_outer,
    isnotnull,
    lag,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from riskloom.functions.clock import period_start
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.traffic import (
    LATENCY_HISTOGRAM,
    PREDICTION_COUNTER,
    REQUEST_COUNTER,
    UPTIME_TARGET,
)

SERIES_KEYS = (
    "instance_id",
    "metric",
    "http_method",
    "endpoint",
    "http_status",
    "le",
    "prediction",
)
SCRAPE_ORDER = ("scraped_at", "sample_id")
FAILURES_PER_OUTAGE = 3
TIME_BUCKET_DURATION = "10 minutes"


def _bucket_scrapes_by_time(
    samples_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Collect sorted ``scrapes`` per series and ``TIME_BUCKET_DURATION`` in one shuffle, deduplicating map-side.

    Bucketing spreads a long series across tasks; only the samples at bucket boundaries need to be combined later.
    """
    scrapes = sort_array(collect_set(struct(*SCRAPE_ORDER, "sample_value"))).alias(
        "scrapes"
    )
    return samples_df.groupBy(
        *series_keys, period_start("scraped_at", TIME_BUCKET_DURATION).alias("stretch")
    ).agg(scrapes)


def compute_increases(samples_df: DataFrame) -> DataFrame:
    """Compute the counter ``increase`` and ``reset`` flag for every finite sample except the first of each series."""

    def delta_columns(previous: Column, current: Column) -> list[Column]:
        value = current["sample_value"]
        previous_value = previous["sample_value"]
        increase = when(value < previous_value, value).otherwise(value - previous_value)
        return [
            current["scraped_at"].alias("scraped_at"),
            (value < previous_value).alias("reset"),
            increase.alias("increase"),
        ]

    buckets_df = _bucket_scrapes_by_time(
        samples_df.where(finite_or_null("sample_value").isNotNull()), SERIES_KEYS
    )
    adjacent_scrapes = arrays_zip(
        "scrapes", F.slice("scrapes", 2, size("scrapes")).alias("next")
    )
    pairs_df = buckets_df.select(*SERIES_KEYS, inline_outer(adjacent_scrapes))
    within_bucket_df = pairs_df.select(
        *SERIES_KEYS, *delta_columns(col("scrapes"), col("next"))
    )
    previous_scrape = lag(element_at("scrapes", -1)).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("stretch")
    )
    boundaries_df = buckets_df.select(
        *SERIES_KEYS, get("scrapes", 0).alias("first"), previous_scrape.alias("before")
    )
    return within_bucket_df.union(
        boundaries_df.select(*SERIES_KEYS, *delta_columns(col("before"), col("first")))
    ).where(isnotnull("increase"))


def compute_rates_per_minute(samples_df: DataFrame) -> DataFrame:
    """Compute request and prediction counter increases per minute and label set, summed across instances."""
    counters_df = samples_df.where(
        col("metric").isin(REQUEST_COUNTER, PREDICTION_COUNTER)
    )
    minute_start = period_start("scraped_at", "1 minute").alias("minute_start")
    return (
        compute_increases(counters_df)
        .groupBy(
            minute_start,
            "metric",
            "http_method",
            "endpoint",
            "http_status",
            "prediction",
        )
        .agg(
            F.sum("increase").alias("increase"),
            (F.sum("increase") / 60).alias("per_second"),
            count_if("reset").alias("resets"),
        )
    )


def histogram_quantile(
    samples_df: DataFrame, quantile: float, window_duration: str
) -> DataFrame:
    """Compute ``requests`` and the latency quantile ``latency_s`` per time window and endpoint.

    The quantile is linearly interpolated within its histogram bucket. If it falls in the ``+Inf`` bucket, the
    largest finite bound is returned.
    """
    upper_bound = col("le")
    cumulative_count = col("calls")
    buckets_df = samples_df.where(
        (col("metric") == f"{LATENCY_HISTOGRAM}_bucket") & (upper_bound <= math.inf)
    )
    bucket_counts_df = (
        compute_increases(buckets_df)
        .groupBy(
            period_start("scraped_at", window_duration).alias("window_start"),
            "endpoint",
            "le",
        )
        .agg(F.sum("increase").alias("calls"))
    )
    # After aggregation, each window partition holds only one row per bucket bound.
    bucket_window = Window.partitionBy("window_start", "endpoint").orderBy("le")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = bucket_counts_df.withColumns(
        {
            "requests": F.max(when(upper_bound == math.inf, cumulative_count)).over(
                full_window
            ),
            "bound_below": lag("le").over(bucket_window),
            "calls_below": lag("calls", default=0.0).over(bucket_window),
        }
    )
    target_rank = quantile * col("requests")
    lower_bound = coalesce("bound_below", lit(0.0))
    fraction = try_divide(
        target_rank - col("calls_below"), cumulative_count - col("calls_below")
    )
    estimate = when(upper_bound == math.inf, col("bound_below")).otherwise(
        lower_bound + (upper_bound - lower_bound) * fraction
    )
    return (
        histogram_df.where((col("requests") > 0) & (cumulative_count >= target_rank))
        .groupBy("window_start", "endpoint")
        .agg(
            F.max("requests").alias("requests"),
            min_by(estimate, "le").alias("latency_s"),
        )
    )


def uptime(samples_df: DataFrame) -> DataFrame:
    """Compute each instance's scrape, failure and outage counts, uptime versus target and longest failure streak."""
    probes_df = samples_df.where(
        (col("metric") == "up") & col("sample_value").isin(0.0, 1.0)
    )
    status_string = array_join(
        col("scrapes.sample_value").cast("array<int>").cast("array<string>"), ""
    )
    encoded_df = _bucket_scrapes_by_time(probes_df, ["instance_id"]).select(
        "instance_id", "stretch", status_string.alias("outcomes")
    )
    # Gaps and islands: failures share a streak if and only if the same number of successful scrapes precede them.
    success_count = regexp_count("outcomes", lit("1"))
    prior_success_count = (
        F.sum(success_count).over(Window.partitionBy("instance_id").orderBy("stretch"))
        - success_count
    )
    failure_count = length("failed")
    streaks_df = (
        encoded_df.withColumn("worked_before", prior_success_count)
        .select(
            "instance_id",
            "worked_before",
            posexplode(split("outcomes", "1")).alias("worked", "failed"),
        )
        .groupBy(
            "instance_id",
            when(failure_count > 0, col("worked_before") + col("worked")).alias(
                "streak"
            ),
        )
        .agg(
            (F.sum(failure_count) + count_if(col("worked") > 0)).alias("probes"),
            F.sum(failure_count).alias("failures"),
        )
    )
    uptime_ratio = (F.sum("probes") - F.sum("failures")) / F.sum("probes")
    return streaks_df.groupBy("instance_id").agg(
        F.sum("probes").alias("scrapes"),
        F.sum("failures").alias("failed"),
        uptime_ratio.alias("uptime"),
        (uptime_ratio >= UPTIME_TARGET).alias("meets_target"),
        count_if(col("failures") >= FAILURES_PER_OUTAGE).alias("outages"),
        F.max("failures").alias("longest_streak"),
    )
