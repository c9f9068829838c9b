"""Queries over ``landed_lines``."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.lines import DELIVERY_KEYS, audit_deliveries
from riskloom.plans.ingestion.job import run_ingestion
from riskloom.plans.ingestion.raw_zone import RawZone
from riskloom.runtime import materialize, resolve_output_dir
from riskloom.sources.tables import read_table


def ingest_and_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all landed lines, impute missing values and publish the processed table used for training.

    Deliveries are not deduplicated. Blank lines are skipped and overlong lines are quarantined. The result has one
    complete row for each remaining line that has a diagnosis; value ranges are not validated.
    """
    return run_ingestion(
        read_table(spark, data_dir, "landed_lines"),
        resolve_output_dir(spark, output_dir),
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, short, full and overlong lines and missing values per delivery, to catch bad files early.

    A delivery is identified by its file and landing time. Missing values are counted in the lines that ingestion
    would accept, so a header is reported as a full line with every value missing.
    """
    return audit_deliveries(read_table(spark, data_dir, "landed_lines"))


def refresh_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert deliveries into the raw zone and return the lines of each file's latest delivery.

    The landing dates are split into at most ``batches`` ranges; an interruption loses only the batch in progress.
    """
    lines = read_table(spark, data_dir, "landed_lines")
    raw_zone = RawZone(spark, f"{resolve_output_dir(spark, output_dir)}/raw_lines")
    deliveries = materialize(lines.select(*DELIVERY_KEYS).distinct())
    min_date, max_date = deliveries.selectExpr(
        "date(min(landed_at))", "date(max(landed_at))"
    ).first()
    num_days = (max_date - min_date).days + 1 if min_date else 0
    day_offsets = sorted(
        {num_days * batch_index // batches for batch_index in range(batches + 1)}
    )
    for batch_bounds in pairwise(day_offsets):
        start_ts, end_ts = (
            lit(min_date + timedelta(offset)).cast("timestamp_ntz")
            for offset in batch_bounds
        )
        in_batch = (col("landed_at") >= start_ts) & (col("landed_at") < end_ts)
        raw_zone.merge(lines.where(in_batch), deliveries.where(in_batch))
    return raw_zone.read()
