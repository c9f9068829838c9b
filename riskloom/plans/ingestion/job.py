"""Ingestion job: write the raw zone, quarantine, processed table and report from landed lines."""

from pyspark.sql import DataFrame

from riskloom.errors import UnusableDataError
from riskloom.operators.cleaning import clean, summarize_cleaning
from riskloom.operators.lines import parse_lines, get_rejected_lines
from riskloom.operators.profiling import compute_summary_stats
from riskloom.plans.reporting import markdown_report
from riskloom.runtime import cached, run_concurrently
from riskloom.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FILE_COLUMNS,
    NUMERIC_FEATURES,
    TARGET,
)
from riskloom.sources.formats import (
    publish_csv,
    publish_documents,
    publish_parquet,
    read_csv,
)


def run_ingestion(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``raw``, ``quarantine``, ``processed`` and ``report`` to ``output_dir``; return the processed table.

    Lines are parsed once. The processed table is replaced only after verifying that no missing values remain.
    """
    spark = lines.sparkSession
    with cached(parse_lines(lines).select("line_id", *FILE_COLUMNS, "source")) as raw:
        processed, cleaning_summary, *_ = run_concurrently(
            spark,
            [
                lambda: clean(raw, NUMERIC_FEATURES, CATEGORICAL_FEATURES, TARGET),
                lambda: summarize_cleaning(raw, FEATURES, TARGET).first(),
                lambda: publish_csv(raw, f"{output_dir}/raw"),
                lambda: publish_parquet(
                    get_rejected_lines(lines), f"{output_dir}/quarantine"
                ),
            ],
        )
        statistics = compute_summary_stats(processed, FILE_COLUMNS).collect()
        missing_after = sum(row.missing for row in statistics)
        if missing_after:
            raise UnusableDataError(
                f"Cleaning left {missing_after:,} missing values; nothing was published."
            )
        processed_dir = publish_csv(processed, f"{output_dir}/processed")

    sections = {
        "Cleaning": [cleaning_summary.asDict() | {"missing_after": missing_after}],
        "Processed columns": statistics,
    }
    publish_documents(
        spark,
        {"ingestion.md": markdown_report("Ingestion", sections)},
        f"{output_dir}/report",
    )
    return read_csv(spark, processed_dir, processed.schema)
