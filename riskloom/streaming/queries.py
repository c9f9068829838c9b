"""Queries that read an input table as a file stream and incrementally update an output table.

Each call processes the data that has arrived since the last call with the same ``output_dir`` and returns the output
table. If ``every`` is set to a trigger interval such as ``"1 minute"``, the query keeps running instead. Late data is
never dropped, and the result does not depend on row order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from riskloom.errors import SettingsError
from riskloom.models.package import SERVED_VERSION
from riskloom.operators import traffic
from riskloom.operators.alerts import ALERT_SCHEMA, merge_alerts, build_alerts
from riskloom.operators.lines import parse_lines, get_rejected_lines
from riskloom.operators.profiling import compute_summary_stats
from riskloom.operators.readings import coerce_to_numeric
from riskloom.operators.requests import (
    validate_requests,
    is_accepted,
    get_rejected_requests,
)
from riskloom.operators.responses import PREDICTION_COLUMNS, count_predictions
from riskloom.operators.text_log import filter_error_lines
from riskloom.plans.scoring.job import answer, load_model
from riskloom.runtime import cached, resolve_output_dir
from riskloom.schema import NUMERIC_FEATURES
from riskloom.sources.tables import read_rules, stream_table
from riskloom.streaming.runner import (
    create_foreach_batch_writer,
    deduplicate_stream,
    create_parquet_writer,
    run_streams,
)
from riskloom.streaming.stored_table import ManifestTable

RATE_WINDOW_SECONDS = 10
SCORES_SCHEMA = (
    "request_id bigint, patient_id int, received_at timestamp_ntz, probability double, prediction int, "
    "risk_level string, model_version string"
)
REJECTED_REQUESTS_SCHEMA = (
    "request_id bigint, client_id bigint, received_at timestamp_ntz, endpoint string, http_status int, body string, "
    "reasons array<struct<patient_id int, feature string, rule string>>"
)


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse landed lines as they arrive and append them to ``raw``. Overlong lines are written to ``quarantine``."""
    query_dir = f"{resolve_output_dir(spark, output_dir)}/ingested_lines"
    lines_df = stream_table(spark, data_dir, "landed_lines")
    sinks = {"raw": parse_lines(lines_df), "quarantine": get_rejected_lines(lines_df)}
    writers = [
        create_parquet_writer(
            df, f"{query_dir}/{name}", f"{query_dir}/checkpoint/{name}"
        )
        for name, df in sinks.items()
    ]
    run_streams(spark, *writers, every=every)
    return spark.read.schema(sinks["raw"].schema).parquet(f"{query_dir}/raw")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model: str = SERVED_VERSION,
) -> DataFrame:
    """Score single and batch requests as they arrive. Invalid requests go to ``quarantine`` with rejection reasons.

    The ``scores`` table has one row per patient in each valid request, including the model version that scored it.
    """
    query_dir = f"{resolve_output_dir(spark, output_dir)}/scored_requests"
    package = load_model(spark, data_dir, model)
    rules = read_rules(spark, data_dir)
    scores_table = ManifestTable(
        f"{query_dir}/scores", SCORES_SCHEMA, dated_by="received_at"
    )
    quarantine_table = ManifestTable(
        f"{query_dir}/quarantine", REJECTED_REQUESTS_SCHEMA, dated_by="received_at"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_requests(batch_df, rules)) as validated_df:
            scored_df = answer(validated_df.where(is_accepted()), package)
            columns = [
                "request_id",
                "patient_id",
                "received_at",
                *PREDICTION_COLUMNS,
                "model_version",
            ]
            scores_table.apply(scored_df.select(columns), batch_id)
            quarantine_table.apply(get_rejected_requests(validated_df), batch_id)

    requests_df = deduplicate_stream(
        stream_table(spark, data_dir, "score_requests"), "request_id"
    )
    run_streams(
        spark,
        create_foreach_batch_writer(
            requests_df, write_batch, f"{query_dir}/checkpoint"
        ),
        every=every,
    )
    return scores_table.read(spark).drop("model_version")


def stream_prediction_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model: str = SERVED_VERSION,
) -> DataFrame:
    """Maintain prediction counts by day, endpoint and class, and return them with a running total across days."""
    query_dir = f"{resolve_output_dir(spark, output_dir)}/prediction_counts"
    package = load_model(spark, data_dir, model)
    rules = read_rules(spark, data_dir)
    counts_table = ManifestTable(
        f"{query_dir}/table",
        "day date, endpoint string, prediction int, predictions bigint",
        lambda df: df.groupBy("day", "endpoint", "prediction").agg(
            F.sum("predictions").alias("predictions")
        ),
        dated_by="day",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = col("received_at").cast("date").alias("day")
        counts_table.apply(
            count_predictions(
                answer(validate_requests(batch_df, rules), package), day, "endpoint"
            ),
            batch_id,
        )

    requests_df = deduplicate_stream(
        stream_table(spark, data_dir, "score_requests").drop("client_id"), "request_id"
    )
    run_streams(
        spark,
        create_foreach_batch_writer(
            requests_df, write_batch, f"{query_dir}/checkpoint"
        ),
        every=every,
    )
    cumulative_window = Window.partitionBy("endpoint", "prediction").orderBy("day")
    return counts_table.read(spark).withColumn(
        "running_total", F.sum("predictions").over(cumulative_window)
    )


def stream_running_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain summary statistics per clinic and numeric feature. State holds running moments, never exam rows."""
    query_dir = f"{resolve_output_dir(spark, output_dir)}/running_profile"

    def get_latest_stats(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), col("n") + col("missing"))
        return (
            df.groupBy("source", "feature").agg(latest_row.alias("row")).select("row.*")
        )

    stats_table = ManifestTable(
        f"{query_dir}/table",
        "source string, feature string, n bigint, missing bigint, mean double, stddev double, min_value double, "
        "max_value double",
        get_latest_stats,
    )
    stats_df = compute_summary_stats(
        coerce_to_numeric(stream_table(spark, data_dir, "exams"), NUMERIC_FEATURES),
        NUMERIC_FEATURES,
        by=["source"],
    )
    run_streams(
        spark,
        create_foreach_batch_writer(
            stats_df, stats_table.apply, f"{query_dir}/checkpoint", "update"
        ),
        every=every,
    )
    return stats_table.read(spark)


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    quiet_seconds: int = 300,
) -> DataFrame:
    """Sessionise each instance's logged errors into alerts, using an inactivity gap of ``quiet_seconds``.

    A late log line may extend an alert at either end or merge two alerts.
    """
    if quiet_seconds < 1:
        raise SettingsError("The quiet time must be at least one second.")
    query_dir = f"{resolve_output_dir(spark, output_dir)}/error_alerts"
    alerts_table = ManifestTable(
        f"{query_dir}/table",
        ALERT_SCHEMA,
        lambda df: merge_alerts(df, quiet_seconds),
        "opened_at",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.apply(build_alerts(batch_df, quiet_seconds), batch_id)

    errors_df = filter_error_lines(stream_table(spark, data_dir, "service_log")).drop(
        "line_text", "logger"
    )
    run_streams(
        spark,
        create_foreach_batch_writer(
            deduplicate_stream(errors_df, "log_id"),
            write_batch,
            f"{query_dir}/checkpoint",
        ),
        every=every,
    )
    return alerts_table.read(spark).drop("first_id")
