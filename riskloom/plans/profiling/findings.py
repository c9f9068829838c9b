"""Key findings for patient data: row count, class balance, missing values, age and rates above clinical thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from riskloom.functions.diagnosis import balance_status, binary_class
from riskloom.functions.numeric import count_missing, total
from riskloom.operators.readings import numeric_columns
from riskloom.schema import TARGET

# Values above these thresholds count as high: cholesterol in mg/dL and resting blood pressure in mmHg.
HIGH_CHOLESTEROL = 240
HIGH_BLOOD_PRESSURE = 140


def compute_key_findings(
    patients: DataFrame, missing_check_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of findings per ``by`` group. Missing values are counted in ``missing_check_columns``."""
    exam_count = count("*")
    prevalence = avg(binary_class(col(TARGET)))
    high_chol_count = count_if(col("chol") > HIGH_CHOLESTEROL)
    high_bp_count = count_if(col("trestbps") > HIGH_BLOOD_PRESSURE)
    return patients.groupBy(*by).agg(
        exam_count.alias("exams"),
        total(count_missing(missing_check_columns)).alias("missing_cells"),
        prevalence.alias("prevalence"),
        balance_status(prevalence).alias("balance"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        avg("age").alias("age_mean"),
        high_chol_count.alias("high_chol"),
        try_divide(high_chol_count, exam_count).alias("high_chol_share"),
        high_bp_count.alias("high_bp"),
        try_divide(high_bp_count, exam_count).alias("high_bp_share"),
    )


def summary_report(patients: DataFrame) -> DataFrame:
    """Unpivot table-level ``compute_key_findings`` and column type counts into (section, item, amount, status) rows."""
    num_columns = len(patients.columns)
    num_numeric = len(numeric_columns(patients))
    findings = [
        ("overview", "samples", "exams", "NULL"),
        ("overview", "columns", num_columns, "NULL"),
        ("balance", "prevalence", "prevalence", "balance"),
        (
            "missing",
            "total",
            "missing_cells",
            "if(missing_cells = 0, 'Complete', 'Incomplete')",
        ),
        ("types", "numeric", num_numeric, "NULL"),
        ("types", "text", num_columns - num_numeric, "NULL"),
        ("age", "min", "age_min", "NULL"),
        ("age", "max", "age_max", "NULL"),
        ("age", "mean", "age_mean", "NULL"),
        ("cholesterol", "count", "high_chol", "NULL"),
        ("cholesterol", "share", "high_chol_share", "NULL"),
        ("pressure", "count", "high_bp", "NULL"),
        ("pressure", "share", "high_bp_share", "NULL"),
    ]
    stack_args = ", ".join(
        f"'{section}', '{item}', double({amount}), {status}"
        for section, item, amount, status in findings
    )
    stack_expr = (
        f"stack({len(findings)}, {stack_args}) AS (section, item, amount, status)"
    )
    return compute_key_findings(patients, patients.columns).selectExpr(stack_expr)
