"""Retry chains, run audits and interval unions against brute force."""

from __future__ import annotations

import datetime as dt

from builders import at, replies_df, reply, request, requests_df

from queuelens.operators import retries, runs
from queuelens.sources.schemas import RUNS


def _brute_chain(links):
    out = {}
    for rid in links:
        seen, cur, n = {rid}, rid, 0
        while True:
            parent = links[cur]
            if parent is None:
                out[rid] = (cur, n, False)
                break
            if parent not in links:
                out[rid] = (cur, n, True)
                break
            if parent in seen:
                out[rid] = (None, None, False)
                break
            seen.add(parent)
            cur, n = parent, n + 1
    return out


def test_retry_chains_match_brute_force(spark):
    links = {f"c{i}": (f"c{i-1}" if i else None) for i in range(40)}  # one long chain
    links.update({"b0": "missing", "b1": "b0", "b2": "b1"})  # broken chain
    links.update({"x": "y", "y": "z", "z": "x", "w": "x"})  # cycle and a tail into it
    links.update({"self": "self", "solo": None})
    rows = [request(rid, retry_of=parent) for rid, parent in links.items()]
    rows.append(request("c5", retry_of="c4"))  # a copy
    got = {
        r["request_id"]: (r["root_id"], r["attempt"], r["broken"])
        for r in retries.retry_chains(requests_df(spark, rows)).collect()
    }
    assert got == _brute_chain(links)


def _run(run_id, node, start_s, stop_s, reason, parallelism=1, parts=1, trigger="1 hour", options=()):
    base = dt.datetime(2026, 5, 4, 8, 0, tzinfo=dt.timezone.utc)
    return (
        run_id,
        node,
        "q",
        parallelism,
        parts,
        trigger,
        list(options),
        "/chk",
        base + dt.timedelta(seconds=start_s),
        None if stop_s is None else base + dt.timedelta(seconds=stop_s),
        reason,
    )


def test_validate_runs(spark):
    rows = [
        _run(1, "n", 0, 1, None, trigger=" 10 Seconds "),
        _run(2, "n", 0, 1, None, parallelism=0),
        _run(3, "n", 0, 1, None, parts=-1),
        _run(4, "n", 0, 1, None, trigger="ten seconds"),
        _run(5, "n", 0, 1, None, trigger="500 milliseconds"),
        _run(6, "n", 0, 1, None, trigger="0 seconds"),
        _run(7, "n", 0, 1, None, trigger="1 day"),
    ]
    got = {r["run_id"]: (r["valid"], r["reason"], r["trigger_ms"]) for r in runs.validate_runs(spark.createDataFrame(rows, RUNS)).collect()}
    assert got == {
        1: (True, None, 10_000),
        2: (False, "bad_parallelism", 3_600_000),
        3: (False, "bad_num_partitions", 3_600_000),
        4: (False, "bad_trigger", None),
        5: (True, None, 500),
        6: (False, "bad_trigger", None),
        7: (True, None, 86_400_000),
    }


def test_uptime_is_union_of_intervals(spark):
    rows = [
        _run(1, "n", -600, 3600, "crash"),
        _run(2, "n", 1800, 5400, "deploy"),  # overlaps run 1
        _run(3, "n", 7200, 7201, "invalid config"),
        _run(4, "n", 10800, None, None),  # still running
        _run(5, "m", 0, 0.5, "invalid config"),
    ]
    got = {r["node"]: r for r in runs.run_uptime(spark.createDataFrame(rows, RUNS), "2026-05-04 08:00:00", "2026-05-04 12:00:00").collect()}
    assert got["n"]["uptime_us"] == (5400 + 3600) * 1_000_000
    assert got["n"]["downtime_us"] == (14400 - 9000) * 1_000_000
    assert (got["n"]["runs"], got["n"]["restarts"], got["n"]["failed_launches"]) == (3, 2, 1)
    assert (got["m"]["runs"], got["m"]["restarts"], got["m"]["failed_launches"], got["m"]["uptime_us"]) == (0, 0, 1, 0)


def test_restart_gaps_count_queued_requests(spark):
    rows = [_run(1, "n", 0, 100, "crash"), _run(2, "n", 160, None, None), _run(3, "n", 120, 121, "invalid config")]
    reqs = [
        request("before", 99_000, node="n"),
        request("at_stop", 100_000, node="n"),
        request("inside", 130_000, node="n"),
        request("inside", 130_000, node="n"),
        request("at_start", 160_000, node="n"),
        request("rejected", 130_000, node="n", rejected=True),
        request("other_node", 130_000, node="m"),
    ]
    base_ms = (dt.datetime(2026, 5, 4, 8, 0, tzinfo=dt.timezone.utc) - at(0)).total_seconds() * 1000
    reqs = [request(r[0], base_ms + (r[7] - at(0)).total_seconds() * 1000, node=r[3], rejected=r[9]) for r in reqs]
    out = runs.restart_gaps(spark.createDataFrame(rows, RUNS), requests_df(spark, reqs)).collect()
    assert len(out) == 1
    assert (out[0]["run_id"], out[0]["next_run_id"], out[0]["gap_us"], out[0]["queued_in_gap"]) == (1, 2, 60_000_000, 2)


def test_option_audit_last_wins(spark):
    opts = [("a", "1"), ("b", "2"), ("a", "3"), (None, "x"), ("A", "4")]
    rows = [_run(1, "n", 0, 1, None, options=opts), _run(2, "n", 0, 1, None, options=[])]
    got = {(r["run_id"], r["option_key"]): (r["option_value"], r["occurrences"]) for r in runs.run_option_audit(spark.createDataFrame(rows, RUNS)).collect()}
    assert got == {(1, "a"): ("3", 2), (1, "b"): ("2", 1), (1, "A"): ("4", 1)}


def test_lost_requests_name_the_run_that_served_their_node(spark):
    log = spark.createDataFrame(
        [
            _run(1, "n1", 0, 4_000, "stopped"),
            _run(2, "n1", 5_000, None, None),  # died without a record of its stop
            _run(3, "n1", 6_000, 7_000, "failed"),
            _run(4, "n1", 8_000, None, None),
            _run(5, "n1", 8_500, 9_000, "invalid config"),
            _run(6, "n2", 0, None, None),
        ],
        RUNS,
    )
    # Seconds after the first run's start; the log's base time is an hour later.
    seconds = {"in1": 3_700, "gap": 4_500, "in2": 5_500, "in3": 6_500, "again2": 7_500, "in4": 8_600, "much later": 90_000}
    rows = [request(rid, (s - 3_600) * 1_000, deq_ms=None) for rid, s in seconds.items()]
    rows += [request("other", 0, deq_ms=None, node="n2"), request("nowhere", 0, deq_ms=None, node="n3")]
    rows += [request("scored", 0), request("refused", 0, rejected=True), request("answered", 0, deq_ms=None)]
    lost = runs.lost_requests(requests_df(spark, rows), replies_df(spark, [reply("answered", 0, 5)]), log)
    assert {r["request_id"]: r["run_id"] for r in lost.collect()} == {
        "in1": 1, "gap": None, "in2": 2, "in3": 3, "again2": 2, "in4": 4, "much later": 4, "other": 6, "nowhere": None,
    }
