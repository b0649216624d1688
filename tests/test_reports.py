"""Reports over small logs, compared with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import at, replies_df, reply, request, requests_df

from queuelens.operators import metrics, reports

MINUTE = 60_000
HOUR = 60 * MINUTE


@pytest.fixture(scope="module")
def logs(spark):
    """Two callers on two nodes over two hours; ``a`` is logged and answered twice."""
    requests = [
        request("a", 0, caller=1, deq_ms=2),
        request("a", 0, caller=1, deq_ms=2),
        request("b", 20_000, 40, caller=1, deq_ms=4),  # answered too late
        request("c", 50_000, caller=2, extra='{"lang":"en"}'),
        request("d", 50_000, rejected=True, caller=2, extra='{"lang":"en"} junk'),
        request("e", HOUR, caller=2, deq_ms=None, log_ms=HOUR + 2 * MINUTE),  # never answered
        request("f", HOUR + 30_001, caller=2, node="n2"),
    ]
    replies = [
        reply("a", 0, 12),
        reply("a", 0, 32),
        reply("b", 20_000, 20_104),
        reply("c", 50_000, 50_030),
        reply("f", HOUR + 30_001, HOUR + 30_006),
    ]
    return requests_df(spark, requests), replies_df(spark, replies)


def rows(df, *columns):
    """The collected rows in order, nulls last, with times in UTC."""
    found = [tuple(x.astimezone(dt.UTC) if isinstance(x, dt.datetime) else x for x in r) for r in df.select(*columns).collect()]
    return sorted(found, key=lambda r: [(x is None, x) for x in r])


def test_usage_of_each_caller(logs):
    usage = reports.caller_usage(*logs)
    assert rows(usage, "caller_id", "requests", "completed", "timed_out", "rejected", "pending", "avg_latency_us") == [
        (1, 2, 1, 1, 0, 0, 12_000.0),
        (2, 4, 2, 0, 1, 1, 17_500.0),
    ]


def test_callers_by_hour(logs):
    requests, _ = logs
    assert rows(reports.distinct_callers_by_hour(requests), "hour", "callers", "requests") == [
        (at(0), 2, 4),
        (at(HOUR), 1, 2),
    ]
    # Callers 1 and 2 tie in the first hour; the lower id comes first.
    assert rows(reports.top_callers_by_hour(requests, k=1), "hour", "rank", "caller_id", "requests") == [
        (at(0), 1, 1, 2),
        (at(HOUR), 1, 2, 2),
    ]


def test_language_counts_only_where_extra_is_an_object(logs):
    traffic = reports.lang_traffic_by_hour(logs[0]).where("hour < timestamp '2026-05-04 10:00:00'")
    assert rows(traffic, "lang", "requests") == [("en", 1), (None, 3)]


def test_slowest_requests_of_each_node(logs):
    assert rows(reports.slowest_requests(*logs, k=1), "node", "rank", "request_id", "latency_us") == [
        ("n1", 1, "c", 30_000),
        ("n2", 1, "f", 5_000),
    ]


def test_waiting_and_scoring_times(logs):
    waits = reports.queue_wait_breakdown(*logs).where("node = 'n1'")
    # Waits of 2, 4 and 0.5 ms; scoring of 10, 100 and 29.5 ms. "d" and "e" never left the queue.
    assert rows(waits, "dequeued", "avg_wait_us", "answered", "avg_service_us") == [
        (3, pytest.approx(6_500 / 3), 3, pytest.approx(139_500 / 3))
    ]


def test_rejections_by_minute(logs):
    rejected = reports.rejection_report_by_node(logs[0]).where("rejected > 0")
    assert rows(rejected, "node", "minute", "requests", "rejected", "rejected_ratio") == [
        ("n1", at(0), 4, 1, 0.25)
    ]


def test_late_rows_count_copies(logs):
    audit = reports.late_row_audit(*logs)
    assert rows(audit, "table_name", "hour", "rows", "late_rows", "max_delay_us") == [
        ("replies", at(0), 4, 0, 1_000),
        ("replies", at(HOUR), 1, 0, 1_000),
        ("requests", at(0), 5, 0, 1_000),
        ("requests", at(HOUR), 2, 1, 120_000_000),
    ]


def test_silence_of_thirty_seconds_joins_a_session_and_more_splits_it(spark):
    times = [0, 30_000, 60_001, HOUR - 10_000, HOUR + 10_000]
    sessions = reports.caller_sessions(requests_df(spark, [request(f"r{t}", t) for t in times]))
    assert rows(sessions, "session_start", "session_end", "requests") == [
        (at(0), at(60_000), 2),
        (at(60_001), at(90_001), 1),
        (at(HOUR - 10_000), at(HOUR + 40_000), 2),
    ]


def test_a_request_counts_in_every_window_that_covers_it(spark):
    log = requests_df(spark, [request("a", 65_000), request("a", 65_000), request("b", 65_000, rejected=True)])
    windows = reports.sliding_throughput(log)
    assert rows(windows, "window_start", "requests", "admitted") == [
        (at(s), 2, 1) for s in range(10_000, 70_000, 10_000)
    ]


def test_alert_needs_enough_requests_and_timeouts(spark):
    # 20 requests in each minute: 2 time out in the first, 1 (exactly a twentieth) in the second; 19 in the third.
    timeouts = {0: (20, 2), 1: (20, 1), 2: (19, 19)}
    requests, replies = [], []
    for minute, (n, late) in timeouts.items():
        for i in range(n):
            start = minute * MINUTE + i
            requests.append(request(f"{minute}-{i}", start, 40))
            replies.append(reply(f"{minute}-{i}", start, start + (50 if i < late else 10)))
    alerts = reports.timeout_rate_alerts(requests_df(spark, requests), replies_df(spark, replies))
    assert rows(alerts, "window_start", "resolved", "timed_out", "rate") == [(at(0), 20, 2, 0.1)]


def test_peak_gauges(spark):
    # Both wait at the end of the first second; one has left the queue by the next, and both are answered by the third.
    requests = requests_df(spark, [request("a", 0, deq_ms=1_500), request("b", 100, deq_ms=2_100)])
    replies = replies_df(spark, [reply("a", 0, 1_900), reply("b", 100, 2_500)])
    peaks = metrics.peak_gauges_by_window(metrics.queue_depth(requests), metrics.in_flight(requests, replies))
    assert rows(peaks, "node", "minute", "max_depth", "max_in_flight") == [("n1", at(0), 2, 2)]
