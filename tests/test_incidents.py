"""Operator reports on small logs, with the expected rows worked out by hand."""

from __future__ import annotations

from builders import at, replies_df, reply, request, requests_df
from pyspark.sql import functions as F

from queuelens.operators import incidents, metrics, models
from queuelens.sources.schemas import RUNS

MINUTE = 60_000


def test_failures_name_their_error_and_stage(spark):
    reqs = [
        request("full", 0, 50, rejected=True),
        request("queued", 0, 50, deq_ms=50),
        request("scoring", 0, 50, deq_ms=49),
        request("never", 0, -5, deq_ms=None),
        request("fine", 0, 50),
    ]
    reps = [reply("fine", 0, 10), reply("scoring", 0, 60)]
    got = incidents.failed_requests(requests_df(spark, reqs), replies_df(spark, reps))
    assert sorted((r.request_id, r.error, r.message, r.stage) for r in got.collect()) == [
        ("full", "IllegalStateException", "Requests queue if full", "admission"),
        ("never", "TimeoutException", "Spark failed to process request in -5 ms", "queue"),
        ("queued", "TimeoutException", "Spark failed to process request in 50 ms", "queue"),
        ("scoring", "TimeoutException", "Spark failed to process request in 50 ms", "scoring"),
    ]


def test_incident_joins_consecutive_bad_minutes(spark):
    """Minutes 0, 1 and 3 are bad on one node: two incidents."""
    reqs = [
        request(f"r{minute}-{i}", minute * MINUTE + i, 50, caller=i % 2) for minute in (0, 1, 2, 3) for i in range(20)
    ] + [request("full", MINUTE + 30, rejected=True, caller=7)]
    late = {(0, 0), (0, 2), (1, 0), (1, 1), (3, 0), (3, 1)}
    reps = [
        reply(f"r{minute}-{i}", minute * MINUTE + i, minute * MINUTE + i + 10)
        for minute in range(4)
        for i in range(20)
        if (minute, i) not in late
    ]
    started = [(1, at(MINUTE + 5), None), (2, at(2 * MINUTE), None), (3, at(3 * MINUTE), "invalid config")]
    blank = dict.fromkeys(RUNS.names)
    runs = spark.createDataFrame(
        [tuple((blank | {"run_id": i, "node": "n1", "started_at": t, "stop_reason": why}).values()) for i, t, why in started],
        RUNS,
    )
    got = incidents.service_incidents(requests_df(spark, reqs), replies_df(spark, reps), runs)
    minute_of = lambda c: ((F.unix_millis(c) - int(at(0).timestamp() * 1000)) / MINUTE).cast("int")
    rows = got.select(minute_of("started_at"), minute_of("ended_at"), "requests", "failed", "callers", "query_starts")
    assert sorted(tuple(r) for r in rows.collect()) == [(0, 2, 41, 5, 3, 1), (3, 4, 20, 2, 2, 0)]


def test_meters_read_events_when_they_happen(spark):
    reqs = [
        request("a", 0, 0, deq_ms=MINUTE),
        request("b", 10, 100, deq_ms=None),
        request("c", 20, 0, rejected=True),
        request("d", MINUTE, 0),
        request("d", MINUTE, 0),
    ]
    reps = [reply("a", 0, 2 * MINUTE), reply("a", 0, 2 * MINUTE + 1), reply("b", 10, 210)]
    logs = requests_df(spark, reqs), replies_df(spark, reps)
    got = [tuple(r)[1:] for r in incidents.meter_readings(*logs).orderBy("read_at").collect()]
    assert got == [
        (3, 1, 1, 0, 1, 0, 200_000, 2, 1),
        (4, 1, 1, 0, 1, 0, 200_000, 1, 2),
        (4, 1, 1, 1, 2, 120_000_000, 120_201_000, 1, 1),
    ]
    total = metrics.request_counters(*logs).first()
    assert got[-1][:5] == (total.requests, total.rejected, total.timed_out, total.completed, total.unmatched)


def test_best_scorer_has_the_lowest_error(spark):
    rows = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0)], "length double, label double")
    scorers = {"exact": 2 * F.col("length") + 1, "off": F.col("length")}
    got = {r.scorer: (r.n, r.mae, round(r.rmse, 6), r.best) for r in models.compare_scorers(rows, scorers).collect()}
    assert got == {"exact": (2, 0.0, 0.0, True), "off": (2, 2.5, 2.54951, False)}
    assert [tuple(r)[1:] for r in models.compare_scorers(rows.limit(0), scorers).collect()] == [(0, None, None, False)] * 2


def test_candidate_finds_both_slopes(spark):
    rows = spark.createDataFrame(
        [(float(x), float(p), 1 + 2.0 * x + 3 * p) for x in range(5) for p in range(3)],
        "length double, priority double, label double",
    )
    fitted = models.fit_quality_candidate(rows).stages[-1]
    assert [round(v, 6) for v in (fitted.intercept, *fitted.coefficients)] == [1.0, 2.0, 3.0]
