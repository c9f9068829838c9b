"""Monitoring and evaluation queries on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from riskloom.plans.evaluation import queries as evaluation
from riskloom.plans.monitoring import queries as monitoring
from riskloom.streaming.queries import stream_error_alerts
from tests.support import collect_rows, write_tables

DAY = date(2030, 3, 10)


def at(seconds):
    """Return a timestamp ``seconds`` after the start of the session time zone's DST gap (02:00 to 03:00)."""
    return datetime(2030, 3, 10, 2) + timedelta(seconds=seconds)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, table_name, rows, *columns):
        result_df = (
            query(spark, write_tables(tmp_path, {table_name: rows}, files=2))
            .select(*columns)
            .orderBy(*columns)
        )
        return [tuple(row.values()) for row in collect_rows(result_df)]

    return run_query


def scrapes(metric, samples, first_id=0, instance_id=1, **labels):
    series = {"instance_id": instance_id, "metric": metric, **labels}
    indexed_samples = enumerate(samples, first_id)
    return [
        series | {"sample_id": i, "scraped_at": at(seconds), "sample_value": value}
        for i, (seconds, value) in indexed_samples
    ]


def make_log_rows(entries, instance_id=1, first_id=0):
    lines = (
        f"{at(seconds):%Y-%m-%d %H:%M:%S,%f}"[:-3] + f" - app - {text}"
        for seconds, text in entries
    )
    return [
        {"log_id": i, "instance_id": instance_id, "line_text": line}
        for i, line in enumerate(lines, first_id)
    ]


def outcomes(entries):
    base_row = {"model_name": "model", "data_split": "test"}
    return [
        base_row | {"scored_at": at(86_400 * day), "actual": label, "probability": p}
        for day, label, p in entries
    ]


def test_counter_increases_handle_gaps_duplicates_and_resets(answer):
    samples = [
        (0, 10),
        (30, 14),
        (50, math.nan),
        (60, 14),
        (590, 20),
        (7200, 3),
        (7200, 5),
    ]
    rows = scrapes("predictions_total", samples) * 2 + scrapes(
        "predictions_total", [(0, 7), (59, 9)], 10, 2
    )
    actual = answer(
        monitoring.counter_increases,
        "counter_samples",
        rows,
        "minute_start",
        "increase",
        "resets",
    )
    assert actual == [(at(0), 6, 0), (at(60), 0, 0), (at(540), 6, 0), (at(7200), 5, 1)]


def test_percentile_is_interpolated_within_bucket_or_capped_at_last_finite_bound(
    answer,
):
    bucket_counts = {
        0.1: [0, 90, 190, 190, 190],
        0.5: [0, 100, 200, 210, 210],
        math.inf: [0, 100, 200, 220, 220],
    }
    rows = []
    for bound, counts in bucket_counts.items():
        rows += scrapes(
            "api_request_latency_seconds_bucket",
            zip(range(0, 1500, 300), counts),
            len(rows),
            le=bound,
        )
    actual = answer(
        monitoring.latency_p95_from_buckets,
        "counter_samples",
        rows,
        "window_start",
        "p95_latency_s",
    )
    assert actual == [
        (at(300), pytest.approx(0.3)),
        (at(600), pytest.approx(0.095)),
        (at(900), 0.5),
    ]


def test_failure_streak_spans_time_gaps(answer):
    samples = [
        (0, 0),
        (10, 0),
        (20, 1),
        (590, 0),
        (600, 0),
        (610, 2),
        (9000, 0),
        (9010, 0),
        (9020, 1),
        (9030, 1),
    ]
    rows = scrapes("up", samples) * 2 + scrapes(
        "up", [(seconds, int(seconds > 0)) for seconds in range(1000)], 100, 2
    )
    columns = (
        "instance_id",
        "scrapes",
        "failed",
        "meets_target",
        "outages",
        "longest_streak",
    )
    actual = answer(monitoring.instance_uptime, "counter_samples", rows, *columns)
    assert actual == [(1, 9, 6, False, 1, 4), (2, 1000, 1, True, 0, 1)]


def test_roc_curve_drops_intermediate_points_between_equal_steps(answer):
    scores = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.7),
        (0, 0.6),
        (1, 0.6),
        (0, 0.3),
        (0, 0.1),
        (2, 0.5),
        (1, math.nan),
    ]
    rows = outcomes((0, *score) for score in scores)
    actual = answer(
        evaluation.roc_curve_points,
        "scored_outcomes",
        rows,
        "point_no",
        "threshold",
        "tp",
        "fp",
    )
    assert actual == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.7, 3, 0),
        (3, 0.6, 4, 1),
        (4, 0.1, 4, 3),
    ]


def test_rolling_accuracy_spans_seven_calendar_days_and_auc_counts_ties_as_half(answer):
    rows = outcomes([(0, 1, 0.5), (0, 0, 0.5), (6, 1, 0.9), (6, 0, 0.2), (7, 1, 0.1)])
    actual = answer(
        evaluation.daily_model_quality,
        "scored_outcomes",
        rows,
        "day",
        "roc_auc",
        "week_accuracy",
    )
    assert actual == [
        (DAY, 0.5, 0.5),
        (DAY + timedelta(6), 1, 0.75),
        (DAY + timedelta(7), None, 2 / 3),
    ]


def test_client_usage_groups_null_client_ids_and_picks_earliest_peak_on_ties(answer):
    requests = [
        (None, 0, 200, 0.1),
        (None, 59, 422, 0.2),
        (None, 60, None, math.nan),
        (None, 61, 500, 1.2),
    ]
    rows = [
        {
            "entry_id": i,
            "client_id": client_id,
            "started_at": at(seconds),
            "http_status": status,
            "latency_s": latency,
        }
        for i, (client_id, seconds, status, latency) in enumerate(
            [*requests, (7, 70, 499, None)]
        )
    ]
    columns = (
        "client_id",
        "requests",
        "rejected",
        "errors",
        "p95_latency_s",
        "peak_minute",
        "peak_requests",
    )
    actual = answer(monitoring.client_usage, "access_log", rows * 2, *columns)
    assert actual == [
        (None, 4, 1, 2, pytest.approx(1.1), at(0), 2),
        (7, 1, 0, 0, None, at(60), 1),
    ]


def test_prediction_distribution_uses_logged_risk_levels_and_skips_padded_lines(answer):
    suffixes = [
        "Low, Probability: 0.300",
        "Low, Probability: 0.100",
        "High, Probability: 0.900",
    ]
    rows = make_log_rows(
        (0, f"INFO - Prediction made - Risk: {suffix}")
        for suffix in [*suffixes, f"{suffixes[0]} "]
    )
    columns = "risk_level", "predictions", "share", "mean_probability"
    actual = answer(
        monitoring.logged_prediction_distribution, "service_log", rows * 2, *columns
    )
    assert actual == [("High", 1, 1 / 3, 0.9), ("Low", 2, 2 / 3, 0.2)]


def test_batch_totals_may_exceed_32_bits(answer):
    rows = make_log_rows(
        (0, f"INFO - Batch prediction completed - Total: {total}, Positive: 2")
        for total in (3, 3, 10**10)
    )
    actual = answer(
        monitoring.logged_batch_totals,
        "service_log",
        rows * 2,
        "day",
        "batches",
        "patients",
        "positives",
    )
    assert actual == [(DAY, 3, 10**10 + 6, 6)]


def test_errors_are_grouped_by_text_before_first_colon(answer):
    rows = make_log_rows(
        [
            (5, "ERROR - db: a: b"),
            (3600, "ERROR - db"),
            (9, "WARNING - db: - ERROR - "),
            (7, "ERROR - db :"),
        ]
    )
    rows += make_log_rows([(3599, "ERROR - db: c")], 2, 10) * 2
    columns = "hour_start", "cause", "lines", "instances", "last_at"
    actual = answer(monitoring.logged_error_summary, "service_log", rows, *columns)
    assert actual == [
        (at(0), "db", 2, 2, at(3599)),
        (at(0), "db ", 1, 1, at(7)),
        (at(3600), "db", 1, 1, at(3600)),
    ]


def test_late_event_merges_two_alerts_at_session_gap_boundary(answer, tmp_path):
    def collect_alerts(rows):
        def query(spark, data_dir):
            return stream_error_alerts(spark, data_dir, f"{tmp_path}/output")

        return answer(
            query,
            "service_log",
            rows,
            "opened_at",
            "lines",
            "severity",
            "first_message",
        )

    assert (
        len(
            collect_alerts(
                make_log_rows(
                    [
                        (0, "ERROR - first"),
                        (600, "CRITICAL - second"),
                        (900.001, "ERROR - third"),
                    ]
                )
            )
        )
        == 3
    )
    merged_alerts = collect_alerts(
        make_log_rows([(300, "ERROR - late")], first_id=9) * 2
    )
    assert merged_alerts == [
        (at(0), 3, "CRITICAL", "first"),
        (at(900.001), 1, "ERROR", "third"),
    ]
