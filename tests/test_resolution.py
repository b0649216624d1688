"""Resolution rules on small logs with explicit times (milliseconds after a base time)."""

from __future__ import annotations

import datetime as dt

from builders import BASE, at, replies_df, reply, request, requests_df

from queuelens.operators import resolution


def _outcomes(spark, reqs, reps, as_of=None):
    out = resolution.request_outcomes(requests_df(spark, reqs), replies_df(spark, reps), as_of)
    return {r["request_id"]: r for r in out.collect()}


def _unmatched(spark, reqs, reps):
    rows = resolution.unmatched_replies(requests_df(spark, reqs), replies_df(spark, reps)).collect()
    return sorted((r["request_id"], r["reason"]) for r in rows)


def test_service_cases(spark):
    reqs = [
        request("plain", 0, 0),
        request("timeout", 0, 40, deq_ms=1),
        request("in_time", 0, 100),
    ]
    reps = [reply("plain", 0, 1), reply("in_time", 0, 50)]
    oc = _outcomes(spark, reqs, reps)
    assert oc["plain"]["status"] == "completed" and oc["plain"]["result"] == 10.0
    assert oc["in_time"]["status"] == "completed" and oc["in_time"]["result"] == 10.0
    assert oc["timeout"]["status"] == "timed_out"
    assert _utc(oc["timeout"]["resolved_at"]) == at(40)
    assert oc["plain"]["latency_us"] == 1000


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def test_edge_cases(spark):
    reqs = [
        request("at_deadline", 0, 40),
        request("late", 0, 40),
        request("two", 0, 100),
        request("twins", 0, 100),
        request("on_then_late", 0, 40),
        request("negative", 0, -1),
        request("waiting", 0, 0),
        request("rejected", 0, 40, rejected=True),
        request("ties", 0, 0),
        request("null_last", 0, 0),
    ]
    reps = [
        reply("at_deadline", 0, 40),
        reply("late", 0, 60),
        reply("two", 0, 20, 10.0),
        reply("two", 0, 30, 11.0),
        reply("twins", 0, 20),
        reply("twins", 0, 20),
        reply("on_then_late", 0, 20),
        reply("on_then_late", 0, 60),
        reply("negative", 0, 1),
        reply("rejected", 0, 10),
        reply("stranger", 0, 10),
        reply("ties", 0, 5, 5.0),
        reply("ties", 0, 5, 3.0),
        reply("null_last", 0, 5, None),
        reply("null_last", 0, 5, 7.0),
    ]
    oc = _outcomes(spark, reqs, reps)
    assert oc["at_deadline"]["status"] == "timed_out"
    assert oc["late"]["status"] == "timed_out"
    assert oc["two"]["status"] == "completed" and oc["two"]["result"] == 10.0
    assert oc["twins"]["status"] == "completed"
    assert oc["on_then_late"]["status"] == "completed"
    assert oc["negative"]["status"] == "timed_out"
    assert _utc(oc["negative"]["resolved_at"]) == BASE
    assert oc["waiting"]["status"] == "pending" and oc["waiting"]["resolved_at"] is None
    assert oc["rejected"]["status"] == "rejected" and _utc(oc["rejected"]["resolved_at"]) == BASE
    assert oc["ties"]["result"] == 3.0
    assert oc["null_last"]["result"] == 7.0
    assert "stranger" not in oc

    um = _unmatched(spark, reqs, reps)
    assert um == sorted(
        [
            ("at_deadline", "late"),
            ("late", "late"),
            ("two", "duplicate"),
            ("twins", "duplicate"),
            ("on_then_late", "duplicate"),
            ("negative", "late"),
            ("rejected", "unknown"),
            ("stranger", "unknown"),
            ("ties", "duplicate"),
            ("null_last", "duplicate"),
        ]
    )
    completed = sum(1 for r in oc.values() if r["status"] == "completed")
    assert len(um) + completed == len(reps)


def test_as_of(spark):
    reqs = [request("due_later", 0, 40), request("due", 0, 20), request("after", 40, 0)]
    reps = [reply("due_later", 0, 35)]
    cut = at(30)
    oc = _outcomes(spark, reqs, reps, as_of=cut)
    assert oc["due_later"]["status"] == "pending"
    assert oc["due"]["status"] == "timed_out"
    assert "after" not in oc


def test_copies_give_one_outcome(spark):
    reqs = [request("a", 0, 0)] * 3 + [request("b", 0, 0)]
    reps = [reply("a", 0, 2)]
    oc = resolution.request_outcomes(requests_df(spark, reqs), replies_df(spark, reps))
    assert oc.count() == 2
    assert oc.select("request_id").distinct().count() == 2


def test_empty_inputs(spark):
    oc = resolution.request_outcomes(requests_df(spark, []), replies_df(spark, []))
    assert oc.count() == 0
    assert resolution.unmatched_replies(requests_df(spark, []), replies_df(spark, [])).count() == 0


def test_timed_out_message(spark):
    reqs = [request("neg", 0, -1), request("pos", 0, 40)]
    rows = resolution.timed_out_requests(requests_df(spark, reqs), replies_df(spark, [])).collect()
    msgs = {r["request_id"]: r["message"] for r in rows}
    assert msgs == {
        "neg": "Spark failed to process request in -1 ms",
        "pos": "Spark failed to process request in 40 ms",
    }


def test_late_replies_measure_lateness(spark):
    reqs = [request("r", 0, 40)]
    reps = [reply("r", 0, 40), reply("r", 0, 41), reply("r", 0, 39)]
    rows = resolution.late_replies(requests_df(spark, reqs), replies_df(spark, reps)).collect()
    assert sorted(r["lateness_us"] for r in rows) == [0, 1000]


def test_completed_and_timed_out_as_of(spark):
    reqs = [request("done", 0, 100), request("expired", 0, 20), request("later", 0, 500)]
    reps = [reply("done", 0, 10), reply("later", 0, 400)]
    req_df, rep_df = requests_df(spark, reqs), replies_df(spark, reps)
    cut = at(300)
    done = {r["request_id"] for r in resolution.completed_requests(req_df, rep_df, cut).collect()}
    expired = {r["request_id"] for r in resolution.timed_out_requests(req_df, rep_df, cut).collect()}
    assert done == {"done"} and expired == {"expired"}
