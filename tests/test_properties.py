"""Invariants over random small logs (hypothesis): outcomes, unmatched replies and gauges."""

from __future__ import annotations

from builders import BASE, replies_df, reply, request, requests_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from queuelens.operators import metrics, resolution

_request = st.tuples(
    st.sampled_from(["a", "b", "c", "d", "e"]),
    st.integers(0, 3000),
    st.sampled_from([0, 0, 40, 100, -1]),
    st.booleans(),
    st.one_of(st.none(), st.integers(0, 2000)),
)
_reply = st.tuples(
    st.sampled_from(["a", "b", "c", "d", "e", "zz"]),
    st.integers(0, 4000),
    st.one_of(st.none(), st.floats(0, 50, allow_nan=False)),
)


def _logs(spark, req_specs, rep_specs):
    seen = {}
    for rid, sub, tmo, rej, deq in req_specs:
        seen.setdefault(rid, request(rid, sub, tmo, rejected=rej, deq_ms=deq))
    reqs = list(seen.values()) + list(seen.values())[:1]  # one copy
    subs = {r[0]: (r[7] - BASE).total_seconds() * 1000 for r in reqs}
    # Replies echo their request's submit time; unknown ids echo the base time.
    reps = [reply(rid, subs.get(rid, 0), subs.get(rid, 0) + at_ms, res) for rid, at_ms, res in rep_specs]
    return requests_df(spark, reqs), replies_df(spark, reps), len(seen), len(reps)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_request, min_size=1, max_size=8), st.lists(_reply, max_size=10))
def test_outcome_invariants(spark, req_specs, rep_specs):
    req, rep, n_req, n_rep = _logs(spark, req_specs, rep_specs)
    outcomes = resolution.request_outcomes(req, rep).collect()
    assert len(outcomes) == n_req
    assert len({r["request_id"] for r in outcomes}) == n_req
    completed = sum(1 for r in outcomes if r["status"] == "completed")
    unmatched = resolution.unmatched_replies(req, rep).count()
    assert completed + unmatched == n_rep
    counters = metrics.request_counters(req, rep).first()
    assert counters["requests"] == sum(counters[s] for s in ("completed", "timed_out", "rejected", "pending"))
    split = resolution.request_outcomes(req.repartition(3), rep.repartition(5)).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, outcomes))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_request, min_size=1, max_size=8))
def test_queue_depth_never_negative(spark, req_specs):
    req, _, _, _ = _logs(spark, req_specs, [])
    depths = [r["depth"] for r in metrics.queue_depth(req).collect()]
    assert all(d >= 0 for d in depths)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(0, 24)), min_size=1, max_size=20))
def test_retry_chains_match_a_direct_walk(spark, parents):
    from queuelens.operators.retries import retry_chains

    # Request i retries request parents[i]; ids 20-24 never exist, so links to them dangle.
    links = {f"r{i}": (None if p is None else f"r{p}") for i, p in enumerate(parents)}
    rows = [request(rid, retry_of=parent) for rid, parent in links.items()]
    got = {
        r["request_id"]: (r["root_id"], r["attempt"], r["broken"])
        for r in retry_chains(requests_df(spark, rows)).collect()
    }
    expected = {}
    for rid in links:
        seen, cur, n = {rid}, rid, 0
        while True:
            parent = links[cur]
            if parent is None or parent not in links:
                expected[rid] = (cur, n, parent is not None)
                break
            if parent in seen:
                expected[rid] = (None, None, False)
                break
            seen.add(parent)
            cur, n = parent, n + 1
    assert got == expected
