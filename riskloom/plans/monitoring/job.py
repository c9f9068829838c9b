"""Job that publishes service metrics for Prometheus to scrape."""

from pyspark.sql import DataFrame

from riskloom.operators.traffic import format_prometheus_lines, build_metrics_snapshot
from riskloom.sources.formats import publish_lines


def run_metrics_snapshot(access_log: DataFrame, output_dir: str) -> DataFrame:
    """Publish counters and histograms from ``access_log`` to ``metrics`` in Prometheus text format and return them."""
    snapshot = build_metrics_snapshot(access_log)
    publish_lines(format_prometheus_lines(snapshot), f"{output_dir}/metrics")
    return snapshot
