"""Retried calls, open requests and model comparisons, checked against rows worked out by hand."""

from __future__ import annotations

import pytest
from builders import at, replies_df, reply, request, requests_df

from queuelens.operators import models, replies as reply_ops, reports, resolution, retries


@pytest.fixture(scope="module")
def calls(spark):
    """One call tried three times, one that failed twice, and one that worked at once."""
    requests = [
        request("a", 0, 10, caller=1),
        request("a2", 1_000, 10, caller=1, retry_of="a"),
        request("a3", 2_000, 10, caller=1, retry_of="a2"),
        request("b", 0, 10, caller=1),
        request("b2", 1_000, rejected=True, caller=1, retry_of="b"),
        request("c", 0, caller=2),
        request("c", 0, caller=2),
    ]
    replies = [reply("a2", 1_000, 1_005), reply("a3", 2_000, 2_001), reply("c", 0, 50), reply("b", 0, 99)]
    return requests_df(spark, requests), replies_df(spark, replies)


def test_a_call_is_complete_if_any_try_is(calls):
    requests, replies = calls
    found = retries.logical_call_outcomes(requests, replies, retries.retry_chains(requests))
    found = found.selectExpr("root_id", "caller_id", "attempts", "final_status", "unix_millis(completed_at) as done")
    start = int(at(0).timestamp() * 1_000)
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, 3, "completed", start + 1_005),
        ("b", 1, 2, "rejected", None),
        ("c", 2, 1, "completed", start + 50),
    ]


def test_retries_of_each_caller(calls):
    found = retries.retry_amplification(calls[0], retries.retry_chains(calls[0]))
    found = found.select("caller_id", "attempts", "retries", "logical_calls", "amplification")
    assert sorted(map(tuple, found.collect())) == [(1, 5, 3, 2, 2.5), (2, 1, 0, 1, 1.0)]


def test_requests_open_at_a_time(spark):
    requests = requests_df(
        spark,
        [
            request("queued", 0, deq_ms=900),
            request("running", 100, 1_000, deq_ms=1),
            request("answered", 0),
            request("answered later", 0),
            request("timed out", 0, 50),
            request("refused", 0, rejected=True),
            request("not yet sent", 501),
        ],
    )
    replies = replies_df(spark, [reply("answered", 0, 500), reply("answered later", 0, 501)])
    pending = resolution.pending_as_of(requests, replies, at(500)).select("request_id", "age_us", "queued")
    assert sorted(map(tuple, pending.collect())) == [
        ("answered later", 500_000, False),
        ("queued", 500_000, True),
        ("running", 400_000, False),
    ]
    again = resolution.unanswered_requests(requests, replies, at(500))
    assert sorted(r["request_id"] for r in again.collect()) == ["answered later", "queued", "running"]


def test_deliveries_of_each_epoch(spark):
    rows = [reply("a", 0, 5), reply("a", 0, 5), reply("b", 0, 9), reply("a", 0, 7, epoch=2), reply("a", 0, 8, run=2)]
    found = reply_ops.epoch_delivery_summary(replies_df(spark, rows))
    found = found.selectExpr(
        "run_id", "epoch_id", "rows", "requests", "partitions", "timestampdiff(MILLISECOND, first_replied_at, last_replied_at)"
    )
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 2, 1, 4), (1, 2, 1, 1, 1, 0), (2, 1, 1, 1, 1, 0)]


def test_errors_against_labels(spark):
    requests = requests_df(spark, [request(rid, 0, 100) for rid in ("a", "b", "late", "null", "unlabelled")])
    results = [("a", 5, 13.0), ("b", 5, 6.0), ("late", 200, 50.0), ("null", 5, None), ("unlabelled", 5, 99.0)]
    replies = replies_df(spark, [reply(rid, 0, ms, result) for rid, ms, result in results])
    labels = spark.createDataFrame([(rid, 10.0) for rid in ("a", "b", "late", "null")], "request_id string, label double")
    # Errors of 3 and -4.
    assert [tuple(r) for r in models.model_error_report(requests, replies, labels).collect()] == [
        (101, 2, -0.5, 3.5, pytest.approx(12.5**0.5))
    ]
    trace = reports.request_trace(requests, replies, labels).select("request_id", "status", "run_id", "reply_rows", "label")
    assert {r[0]: tuple(r)[1:] for r in trace.collect()} == {
        "a": ("completed", 1, 1, 10.0),
        "b": ("completed", 1, 1, 10.0),
        "late": ("timed_out", 1, 1, 10.0),
        "null": ("completed", 1, 1, 10.0),
        "unlabelled": ("completed", 1, 1, None),
    }


def test_scores_of_two_versions_and_of_the_log(spark):
    registry = spark.createDataFrame(
        [(201, "length", None, None), (202, "linear", 1.0, 2.0)],
        "model_id long, kind string, intercept double, slope double",
    )
    texts = {"a": ("abc", 201), "b": (None, 202), "c": ("abcde", 202), "d": ("abcdefg", 999)}
    requests = requests_df(spark, [request(rid, foo=foo, model=model) for rid, (foo, model) in texts.items()])
    # 1 + 2L - L for lengths 3, 0 and 5.
    diff = models.model_version_diff(requests, registry).select("n", "mean_diff", "max_abs_diff")
    assert [tuple(r) for r in diff.collect()] == [(3, pytest.approx(11 / 3), 6.0)]
    replies = replies_df(spark, [reply("a", 0, 5, 3.0), reply("b", 0, 5, None), reply("c", 0, 5, 11.1), reply("c", 0, 6, 11.0)])
    wrong = models.reply_reconciliation(requests, replies, registry, resolution.first_replies(replies))
    assert sorted(map(tuple, wrong.collect())) == [("b", 202, None, 1.0), ("c", 202, 11.1, 11.0)]
