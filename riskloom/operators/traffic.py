"""Counters, latency histograms and service levels from the access log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    min_by,
    percentile_approx,
    regexp_replace,
    struct,
    when,
)

from riskloom.functions.clock import period_start
from riskloom.functions.numeric import finite_or_null
from riskloom.functions.templates import array_of
from riskloom.operators.joins import join_null_safe
from riskloom.operators.quantiles import SKETCH_ACCURACY, quantile, rank_values
from riskloom.operators.requests import STATUS_INVALID
from riskloom.runtime import materialize

# The service's metric names, latency bucket upper bounds in seconds, and SLO targets.
REQUEST_COUNTER = "api_requests_total"
PREDICTION_COUNTER = "predictions_total"
LATENCY_HISTOGRAM = "api_request_latency_seconds"
LATENCY_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.075",
    "0.1",
    "0.25",
    "0.5",
    "0.75",
    "1.0",
    "2.5",
    "5.0",
    "7.5",
    "10.0",
    "+Inf",
)
P95_LATENCY_TARGET = 0.1
ERROR_RATE_TARGET = 0.001
UPTIME_TARGET = 0.999


def deduplicate_calls(access_log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``entry_id`` and ``columns``, then deduplicate.

    Rows with the same ID are exact duplicates, so only these columns need to be shuffled.
    """
    return access_log_df.select("entry_id", *columns).distinct()


def finite_latency() -> Column:
    """Return a call's latency, or null if it is not finite."""
    return finite_or_null("latency_s").alias("latency_s")


def status_label() -> Column:
    """Return a call's HTTP status as a string, or ``none`` if it failed without a response."""
    return coalesce(col("http_status").cast("string"), lit("none")).alias("status")


def is_error() -> Column:
    """Return whether a call failed server-side (a 5xx status or no response)."""
    return coalesce(col("http_status") >= 500, lit(True))


def latency_histogram() -> list[Column]:
    """Return aggregates over ``latency_s``: the non-null count ``calls``, ``latency_sum`` and cumulative ``buckets``."""
    buckets = array_of(
        f"count_if(latency_s <= double('{bound}'))" for bound in LATENCY_BOUNDS
    )
    return [
        count("latency_s").alias("calls"),
        F.sum("latency_s").alias("latency_sum"),
        buckets.alias("buckets"),
    ]


def merge_histograms(histograms_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``latency_histogram`` rows by ``keys``."""
    buckets = array_of(f"sum(buckets[{index}])" for index in range(len(LATENCY_BOUNDS)))
    return histograms_df.groupBy(*keys).agg(
        F.sum("calls").alias("calls"),
        F.sum("latency_sum").alias("latency_sum"),
        buckets.alias("buckets"),
    )


def build_metrics_snapshot(access_log_df: DataFrame) -> DataFrame:
    """Build the request counter and latency histogram, one row per metric and label set. Unused labels are empty."""
    labels = ["http_method", "endpoint", "status"]
    calls_df = deduplicate_calls(
        access_log_df, "http_method", "endpoint", status_label(), finite_latency()
    )
    totals_df = materialize(
        calls_df.groupBy(*labels).agg(
            count("*").alias("requests"), *latency_histogram()
        )
    )

    def render_sample(metric: str, value_expr: str, bound: str = "") -> str:
        return f"struct('{metric}' AS metric, '{bound}' AS le, double({value_expr}) AS amount)"

    samples = [
        render_sample(f"{LATENCY_HISTOGRAM}_bucket", f"buckets[{i}]", bound)
        for i, bound in enumerate(LATENCY_BOUNDS)
    ]
    samples += [
        render_sample(f"{LATENCY_HISTOGRAM}_count", "calls"),
        render_sample(f"{LATENCY_HISTOGRAM}_sum", "latency_sum"),
    ]
    histograms_df = merge_histograms(totals_df.where(col("calls") > 0), ["endpoint"])
    return (
        totals_df.select(
            *labels, inline(array_of([render_sample(REQUEST_COUNTER, "requests")]))
        )
        .unionByName(
            histograms_df.select("endpoint", inline(array_of(samples))),
            allowMissingColumns=True,
        )
        .fillna("", subset=labels)
        .select("metric", *labels, "le", "amount")
    )


def format_prometheus_lines(snapshot_df: DataFrame) -> DataFrame:
    """Format ``build_metrics_snapshot`` output as Prometheus text, sorted so that each metric's lines are contiguous."""

    def format_label(name: str, column: str, condition: Column) -> Column:
        escaped = regexp_replace(
            regexp_replace(column, r'([\\"])', r"\\$1"), "\n", r"\\n"
        )
        return when(condition, concat(lit(f'{name}="'), escaped, lit('"')))

    is_counter = col("metric") == REQUEST_COUNTER
    labels = concat_ws(
        ",",
        format_label("method", "http_method", is_counter),
        format_label("endpoint", "endpoint", lit(True)),
        format_label("status", "status", is_counter),
        format_label("le", "le", col("le") != ""),
    )
    sorted_df = snapshot_df.orderBy(
        "metric", "endpoint", "http_method", "status", col("le").try_cast("double")
    )
    return sorted_df.select(
        format_string("%s{%s} %s", "metric", labels, "amount").alias("line")
    )


def compute_service_levels(access_log_df: DataFrame) -> DataFrame:
    """Compute hourly request and error counts and exact p95 latency, and flag whether the SLO targets are met."""
    hour = period_start("started_at", "1 hour").alias("hour_start")
    counts_df = (
        deduplicate_calls(
            access_log_df, hour, is_error().alias("failed"), finite_latency()
        )
        .groupBy("hour_start", col("latency_s").alias("value"))
        .agg(count("*").alias("records"), count_if("failed").alias("errors"))
    )
    return (
        rank_values(counts_df, ["hour_start"])
        .groupBy("hour_start")
        .agg(
            F.sum("records").alias("requests"),
            F.sum("errors").alias("errors"),
            (F.sum("errors") / F.sum("records")).alias("error_share"),
            quantile(0.95).alias("p95_latency_s"),
        )
        .withColumn("meets_latency", col("p95_latency_s") < P95_LATENCY_TARGET)
        .withColumn("meets_errors", col("error_share") < ERROR_RATE_TARGET)
    )


def summarize_usage_by_client(access_log_df: DataFrame) -> DataFrame:
    """Compute each client's request and failure counts, first and last call times, exact p95 latency and peak minute."""
    minute = period_start("started_at", "1 minute").alias("minute")
    calls_df = materialize(
        deduplicate_calls(
            access_log_df, "client_id", "started_at", "http_status", finite_latency()
        ).drop("entry_id")
    )
    per_minute_df = calls_df.groupBy("client_id", minute).agg(
        count("*").alias("calls"),
        count_if(col("http_status") == STATUS_INVALID).alias("rejected"),
        count_if(is_error()).alias("errors"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    usage_df = per_minute_df.groupBy("client_id").agg(
        F.sum("calls").alias("requests"),
        F.sum("rejected").alias("rejected"),
        F.sum("errors").alias("errors"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        min_by("minute", struct(-col("calls"), "minute")).alias("peak_minute"),
        F.max("calls").alias("peak_requests"),
    )
    counts_df = calls_df.groupBy("client_id", col("latency_s").alias("value")).agg(
        count("*").alias("records")
    )
    latency_df = (
        rank_values(counts_df, ["client_id"])
        .groupBy("client_id")
        .agg(quantile(0.95).alias("p95_latency_s"))
    )
    *leading_cols, peak_minute, peak_requests = usage_df.columns
    return join_null_safe(usage_df, latency_df, ["client_id"]).select(
        *leading_cols, "p95_latency_s", peak_minute, peak_requests
    )


def compute_approx_latency_percentiles(access_log_df: DataFrame) -> DataFrame:
    """Compute the count, maximum and approximate percentiles of finite latencies per day and endpoint."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        deduplicate_calls(
            access_log_df,
            col("started_at").cast("date").alias("day"),
            "endpoint",
            finite_latency(),
        )
        .where(col("latency_s").isNotNull())
        .groupBy("day", "endpoint")
        .agg(
            count("*").alias("n"),
            F.max("latency_s").alias("max_latency_s"),
            percentile_approx(
                "latency_s", list(percentiles.values()), SKETCH_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(percentiles)}
        )
        .withColumn("meets_latency", col("p95") < P95_LATENCY_TARGET)
        .drop("estimates")
    )
