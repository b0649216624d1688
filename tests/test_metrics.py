"""Gauges, admission and counters against brute-force counting over small built logs."""

from __future__ import annotations

import random

from builders import at, replies_df, reply, request, requests_df

from queuelens.operators import admission, metrics, resolution


def _brute_gauge(events):
    """events: (node, t_us, delta). Sample at each second end with a change, counting all changes before it."""
    ends = {(n, t - t % 1_000_000 + 1_000_000) for n, t, _ in events}
    return {(n, e): sum(d for m, t, d in events if m == n and t < e) for n, e in ends}


def _us(ts):
    import datetime as dt

    ts = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def test_queue_depth_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        sub = rng.uniform(0, 20_000)
        deq = None if rng.random() < 0.1 else rng.uniform(0, 3_000)
        rows.append(request(f"r{i}", sub, node=rng.choice(["a", "b"]), deq_ms=deq, rejected=rng.random() < 0.05))
    rows += rows[:10]  # repeated rows are copies
    df = requests_df(spark, rows)
    got = {(r["node"], _us(r["window_end"])): r["depth"] for r in metrics.queue_depth(df).collect()}
    distinct = {r[0]: r for r in rows}.values()
    events = []
    for r in distinct:
        if r[9]:
            continue
        events.append((r[3], _us(r[7]), 1))
        if r[10] is not None:
            events.append((r[3], _us(r[10]), -1))
    assert got == _brute_gauge(events)
    assert min(got.values()) >= 0


def test_in_flight_counts_until_resolution(spark):
    reqs = [request("done", 0, 0), request("waits", 0, 0), request("expires", 500, 2000), request("no", 0, 0, rejected=True)]
    reps = [reply("done", 0, 1500)]
    got = {
        _us(r["window_end"]): r["in_flight"]
        for r in metrics.in_flight(requests_df(spark, reqs), replies_df(spark, reps)).collect()
    }
    base = _us(at(0))
    assert got == {base + 1_000_000: 3, base + 2_000_000: 2, base + 3_000_000: 1}


def test_admission_rejects_only_past_capacity(spark):
    rows = [request(f"r{i:05d}", i * 0.1) for i in range(3001)]
    out = admission.admit_requests(requests_df(spark, rows), capacity=3000).collect()
    rejected = [r["request_id"] for r in out if r["rejected"]]
    assert rejected == ["r03000"]
    assert sorted(r["arrival"] for r in out) == list(range(1, 3002))


def test_counters_law(spark):
    reqs = [request("a", 0, 40), request("b", 0, 0), request("c", 0, 40, rejected=True), request("d", 0, 40)]
    reps = [reply("a", 0, 10), reply("a", 0, 10), reply("c", 0, 5), reply("x", 0, 1), reply("d", 0, 50)]
    row = metrics.request_counters(requests_df(spark, reqs), replies_df(spark, reps)).first()
    assert row["requests"] == row["completed"] + row["timed_out"] + row["rejected"] + row["pending"] == 4
    assert (row["completed"], row["timed_out"], row["rejected"], row["pending"]) == (1, 1, 1, 1)
    assert row["unmatched"] == len(reps) - row["completed"]


def test_timers_present_when_empty(spark):
    out = {r["timer"]: r for r in metrics.latency_timers(spark, requests_df(spark, []), replies_df(spark, [])).collect()}
    assert set(out) == {"success", "unmatched"}
    assert all(r["count"] == 0 and r["total_us"] == 0 and r["avg_us"] is None for r in out.values())


def test_results_do_not_depend_on_partitioning(spark):
    rows = [request(f"r{i}", i * 37.0 % 5000, timeout_ms=[0, 40, 100][i % 3]) for i in range(200)]
    reps = [reply(f"r{i}", i * 37.0 % 5000, i * 37.0 % 5000 + (i % 7) * 20) for i in range(0, 200, 2)]
    a = resolution.request_outcomes(requests_df(spark, rows), replies_df(spark, reps))
    b = resolution.request_outcomes(requests_df(spark, rows).repartition(7), replies_df(spark, reps).repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())
