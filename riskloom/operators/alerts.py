"""Sessionise each instance's error logs into alerts, separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, min_by, struct, when

from riskloom.functions.clock import period_start

ALERT_SCHEMA = (
    "instance_id bigint, opened_at timestamp_ntz, last_at timestamp_ntz, lines bigint, severity string, "
    "first_message string, first_id bigint"
)


def build_alerts(errors_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Build alerts from deduplicated error log lines.

    Lines in the same tumbling window of ``gap_seconds`` always belong to the same alert. They are pre-aggregated
    before the shuffle, so a burst of errors reaches its instance's window partition as only a few rows.
    """
    line_alerts_df = errors_df.selectExpr(
        "instance_id",
        "logged_at AS opened_at",
        "logged_at AS last_at",
        "1L AS lines",
        "log_level AS severity",
        "message AS first_message",
        "log_id AS first_id",
    )
    return merge_alerts(
        _aggregate_alerts(
            line_alerts_df, period_start("opened_at", f"{gap_seconds} seconds")
        ),
        gap_seconds,
    )


def merge_alerts(alerts_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each instance's alerts that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("instance_id").orderBy("opened_at", "first_id")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("opened_at") - previous_end > lit(
        timedelta(seconds=gap_seconds)
    )
    return _aggregate_alerts(
        alerts_df.withColumn("follows_quiet", is_new_session),
        count_if("follows_quiet").over(window),
    )


def _aggregate_alerts(alerts_df: DataFrame, session_key: Column) -> DataFrame:
    first_error = min_by(
        struct("first_message", "first_id"), struct("opened_at", "first_id")
    )
    severity = when(bool_or(col("severity") == "CRITICAL"), "CRITICAL").otherwise(
        "ERROR"
    )
    aggregated_df = (
        alerts_df.withColumn("spell", session_key)
        .groupBy("instance_id", "spell")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max("last_at").alias("last_at"),
            F.sum("lines").alias("lines"),
            severity.alias("severity"),
            first_error.alias("first"),
        )
    )
    return aggregated_df.select("*", "first.*").drop("spell", "first")
