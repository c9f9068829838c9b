"""Queries over the access log, scraped counters and text log. Duplicate entries are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.operators import counters, text_log, traffic
from riskloom.plans.monitoring.job import run_metrics_snapshot
from riskloom.runtime import resolve_output_dir
from riskloom.sources.formats import publish_partitions
from riskloom.sources.tables import read_table


def request_metrics_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute counters and latency histograms over all requests and publish them for monitoring.

    Requests that failed without a response have status ``none``. Histograms include only finite latencies.
    """
    return run_metrics_snapshot(
        read_table(spark, data_dir, "access_log"), resolve_output_dir(spark, output_dir)
    )


def service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hour against the SLOs: p95 latency under 100 ms and an error rate under 0.1 percent.

    A request is an error if its status is missing or at least 500. The percentile is exact.
    """
    return traffic.compute_service_levels(read_table(spark, data_dir, "access_log"))


def client_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, failures, latency and peak minute per client, for capacity planning and rate limiting.

    Anonymous requests are grouped under a null client ID. Ties for the peak minute resolve to the earliest.
    """
    return traffic.summarize_usage_by_client(read_table(spark, data_dir, "access_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per endpoint for dashboards."""
    return traffic.compute_approx_latency_percentiles(
        read_table(spark, data_dir, "access_log")
    )


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scraped request and prediction counters to per-minute rates, handling counter resets.

    A sample lower than the previous one indicates a restart, so its full value counts as the increase. Each increase
    is attributed entirely to the minute of the later sample.
    """
    return counters.compute_rates_per_minute(
        read_table(spark, data_dir, "counter_samples")
    )


def latency_p95_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency per endpoint and five-minute window from the scraped histogram buckets."""
    estimates = counters.histogram_quantile(
        read_table(spark, data_dir, "counter_samples"), 0.95, "5 minutes"
    )
    return estimates.withColumnRenamed("latency_s", "p95_latency_s")


def instance_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each instance's availability against the 99.9 percent SLO.

    Three consecutive failed scrapes count as an outage, regardless of the time between them.
    """
    return counters.uptime(read_table(spark, data_dir, "counter_samples"))


def parse_service_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the text log into a typed table. Publish rows to ``parsed`` and raw unparsed lines to ``quarantine``."""
    is_unparsed = col("kind") == text_log.UNPARSED
    parsed = text_log.parse_log(read_table(spark, data_dir, "service_log"))
    parsed = parsed.withColumn("line_text", when(is_unparsed, col("line_text")))
    partition_key = when(is_unparsed, "quarantine").otherwise("parsed")
    return publish_partitions(
        parsed, f"{resolve_output_dir(spark, output_dir)}/log", partition_key
    ).drop("line_text")


def logged_prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of predictions by risk level from the text log.

    The logged risk level is used rather than recomputed, because the logged probability is rounded.
    """
    return text_log.compute_prediction_distribution(
        read_table(spark, data_dir, "service_log")
    )


def logged_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily batch prediction totals from the text log, which has one line per batch, not per patient."""
    return text_log.compute_daily_batch_totals(
        read_table(spark, data_dir, "service_log")
    )


def logged_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize text log errors and affected instances by hour and cause, for alerting."""
    return text_log.summarize_errors(read_table(spark, data_dir, "service_log"))
