"""Parse the service's text log into a typed table and summarize it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    regexp_extract,
    split,
    substring,
    substring_index,
    translate,
    try_divide,
    try_sum,
    when,
)

from riskloom.functions.clock import period_start

# Patterns for the log line prefix and the messages the service writes. The message is everything after the prefix.
LINE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} - [^ ]++ - [A-Z]++ - "
REQUEST_MESSAGE_PATTERN = r"\A[A-Z]++ /[^ ]*+ - [0-9]{3}\z"
PREDICTION_PREFIX = "Prediction made - "
PREDICTION_MESSAGE_PATTERN = (
    rf"\A{PREDICTION_PREFIX}Risk: (Low|Medium|High), Probability: ([0-9]\.[0-9]{{3}})\z"
)
BATCH_PREFIX = "Batch prediction completed - "
BATCH_MESSAGE_PATTERN = (
    rf"\A{BATCH_PREFIX}Total: ([0-9]{{1,18}}), Positive: ([0-9]{{1,18}})\z"
)
ERROR_LEVELS = ("ERROR", "CRITICAL")
UNPARSED = "unparsed"


def extract_log_fields(log_df: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``logger``, ``log_level`` and ``message``, all of which are null for malformed lines."""
    line, tokens = col("line_text"), col("words")
    timestamp_str = translate(
        substring(line, 1, len("YYYY-MM-DD HH:MM:SS,mmm")), ",", "."
    )
    return (
        log_df.withColumn(
            "logged_at",
            when(
                line.rlike(LINE_PREFIX_PATTERN), timestamp_str.try_cast("timestamp_ntz")
            ),
        )
        .withColumn("words", when(col("logged_at").isNotNull(), split(line, " ", 8)))
        .withColumns(
            {
                "logger": get(tokens, 3),
                "log_level": get(tokens, 5),
                "message": get(tokens, 7),
            }
        )
        .drop("words")
    )


def parse_log(log_df: DataFrame) -> DataFrame:
    """Deduplicate entries, apply ``extract_log_fields``, and add ``kind`` plus each request's method, path and status."""
    message = col("message")
    request = col("request")
    kind = (
        when(message.isNull(), UNPARSED)
        .when(request.isNotNull(), "request")
        .when(message.startswith(PREDICTION_PREFIX), "prediction")
        .when(message.startswith(BATCH_PREFIX), "batch")
        .otherwise("other")
    )
    return (
        extract_log_fields(log_df.distinct())
        .withColumn(
            "request", when(message.rlike(REQUEST_MESSAGE_PATTERN), split(message, " "))
        )
        .select(
            "log_id",
            "instance_id",
            "line_text",
            kind.alias("kind"),
            "logged_at",
            "logger",
            "log_level",
            "message",
            get(request, 0).alias("http_method"),
            get(request, 1).alias("endpoint"),
            get(request, 3).cast("int").alias("http_status"),
        )
    )


def compute_prediction_distribution(log_df: DataFrame) -> DataFrame:
    """Compute the prediction count, share of the daily total and mean probability per day and logged risk level."""
    predictions_df = (
        extract_log_fields(log_df.where(col("line_text").contains(PREDICTION_PREFIX)))
        .where(col("message").rlike(PREDICTION_MESSAGE_PATTERN))
        .select(
            "log_id",
            col("logged_at").cast("date").alias("day"),
            regexp_extract("message", PREDICTION_MESSAGE_PATTERN, 1).alias(
                "risk_level"
            ),
            substring_index("message", " ", -1).cast("double").alias("probability"),
        )
        .distinct()
    )
    daily_share = col("predictions") / F.sum("predictions").over(
        Window.partitionBy("day")
    )
    return (
        predictions_df.groupBy("day", "risk_level")
        .agg(
            count("*").alias("predictions"),
            avg("probability").alias("mean_probability"),
        )
        .select(
            "day",
            "risk_level",
            "predictions",
            daily_share.alias("share"),
            "mean_probability",
        )
    )


def compute_daily_batch_totals(log_df: DataFrame) -> DataFrame:
    """Compute the logged batch count, patient count, maximum batch size and positive predictions per day."""
    batches_df = (
        extract_log_fields(log_df.where(col("line_text").contains(BATCH_PREFIX)))
        .where(col("message").rlike(BATCH_MESSAGE_PATTERN))
        .select(
            "log_id",
            col("logged_at").cast("date").alias("day"),
            regexp_extract("message", BATCH_MESSAGE_PATTERN, 1)
            .cast("bigint")
            .alias("size"),
            regexp_extract("message", BATCH_MESSAGE_PATTERN, 2)
            .cast("bigint")
            .alias("ill"),
        )
        .distinct()
    )
    return batches_df.groupBy("day").agg(
        count("*").alias("batches"),
        try_sum("size").alias("patients"),
        F.max("size").alias("largest_batch"),
        try_sum("ill").alias("positives"),
        try_divide(try_sum("ill"), try_sum("size")).alias("positive_share"),
    )


def filter_error_lines(log_df: DataFrame) -> DataFrame:
    """Return the well-formed lines with a level in ``ERROR_LEVELS``, parsed by ``extract_log_fields``."""
    candidates_df = log_df.where(
        col("line_text").rlike(f" - (?:{'|'.join(ERROR_LEVELS)}) - ")
    )
    return extract_log_fields(candidates_df).where(col("log_level").isin(*ERROR_LEVELS))


def summarize_errors(log_df: DataFrame) -> DataFrame:
    """Aggregate error lines by hour, level and cause (the message up to its first colon)."""
    errors_df = (
        filter_error_lines(log_df)
        .select(
            "log_id",
            "instance_id",
            "logged_at",
            "log_level",
            substring_index("message", ":", 1).alias("cause"),
        )
        .distinct()
    )
    return errors_df.groupBy(
        period_start("logged_at", "1 hour").alias("hour_start"), "log_level", "cause"
    ).agg(
        count("*").alias("lines"),
        count_distinct("instance_id").alias("instances"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
