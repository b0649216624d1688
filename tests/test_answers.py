"""Live answers on small logs made up for the test, checked against hand-worked rows and plain code."""

from __future__ import annotations

import random

from builders import at, replies_df, reply, request, requests_df

from queuelens.operators import resolution
from queuelens.sources import read_log_stream, write_stream
from queuelens.streaming.answers import Call, live_answers

SECOND = 1_000
# Far beyond every other row, so that all of them are passed.
FLUSH = [90_000_000_000, 99_000_000_000]


def late_reply(rid, sub_ms, rep_ms, log_ms, result=10.0):
    return (*reply(rid, sub_ms, rep_ms, result)[:-1], at(log_ms))


def append(spark, tmp_dir, reqs, reps):
    requests_df(spark, reqs).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/requests")
    replies_df(spark, reps).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/replies")


def run(spark, tmp_dir):
    logs = [read_log_stream(spark, f"{tmp_dir}/{name}", name, max_files_per_trigger=1) for name in ("requests", "replies")]
    query = write_stream(
        live_answers(*logs), f"{tmp_dir}/answers", f"{tmp_dir}/checkpoint", available_now=True, state_partitions=2, keyed_timers=True
    )
    query.awaitTermination()
    return sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/answers").where("request_id < '~'").collect())


def test_answers_are_given_once_known_and_corrected(spark, tmp_dir):
    first = [request("a", 0, 100), request("a", 0, 100), request("b", 10, 0), request("c", 20, 100, rejected=True), request("d", 30, 50)]
    append(spark, tmp_dir, first, [reply("a", 0, 40, 3.0), reply("a", 0, 40, 3.0), reply("x", 0, 50)])
    # The log moves on by ten minutes: the deadline of "d" has passed for good, as it seems.
    append(spark, tmp_dir, [request("e", 600 * SECOND)], [reply("e", 600 * SECOND, 600 * SECOND + 5)])
    append(spark, tmp_dir, [request("f", 1_200 * SECOND)], [reply("f", 1_200 * SECOND, 1_200 * SECOND + 5)])
    known = run(spark, tmp_dir)
    assert [row[:2] for row in known] == [("a", 1), ("c", 1), ("d", 1), ("e", 1)]
    # After a restart come an on-time reply of "d" that was logged late, and an earlier one of "a".
    late = [late_reply("d", 30, 60, 1_800 * SECOND), late_reply("a", 0, 20, 1_800 * SECOND, None), late_reply("b", 10, 9_000, 1_900 * SECOND)]
    append(spark, tmp_dir, [request("g", 1_900 * SECOND, -5)], late)
    for ms in FLUSH:
        append(spark, tmp_dir, [request("~", ms)], [reply("~", ms, ms)])
    answers = run(spark, tmp_dir)
    given = [(rid, n, known_at.timestamp(), status, result, resolved.timestamp()) for rid, n, known_at, status, result, resolved in answers]
    stamp = lambda ms: at(ms).timestamp()
    assert given == [
        ("a", 1, stamp(41), "completed", 3.0, stamp(40)),
        ("a", 2, stamp(1_800 * SECOND), "completed", None, stamp(20)),
        ("b", 1, stamp(1_900 * SECOND), "completed", 10.0, stamp(9_000)),
        ("c", 1, stamp(21), "rejected", None, stamp(20)),
        ("d", 1, stamp(80 + 60 * SECOND), "timed_out", None, stamp(80)),
        ("d", 2, stamp(1_800 * SECOND), "completed", 10.0, stamp(60)),
        ("e", 1, stamp(600 * SECOND + 6), "completed", 10.0, stamp(600 * SECOND + 5)),
        ("f", 1, stamp(1_200 * SECOND + 6), "completed", 10.0, stamp(1_200 * SECOND + 5)),
        ("g", 1, stamp(1_960 * SECOND - 5), "timed_out", None, stamp(1_900 * SECOND)),
    ]
    logs = [spark.read.parquet(f"{tmp_dir}/{name}").where("request_id < '~'") for name in ("requests", "replies")]
    final = {r["request_id"]: (r["status"], r["result"], r["resolved_at"]) for r in resolution.request_outcomes(*logs).collect()}
    assert {row[0]: row[3:] for row in answers} == {rid: row for rid, row in final.items() if row[0] != "pending"}


def test_any_order_and_cut_of_rows_gives_the_same_answers():
    pick = random.Random(5)
    for _ in range(400):
        request_row = (pick.randrange(50), pick.randrange(30), pick.choice([0, -1, 1]), pick.random() < 0.1)
        replies = [(pick.randrange(60), pick.randrange(2_000), pick.choice([None, 1.0, 2.0])) for _ in range(pick.randrange(5))]
        found = []
        for cuts in ([10_000], sorted(pick.sample(range(3_000), 4)) + [10_000]):
            call, given = Call(), []
            rows = [("request", *request_row), *(("reply", *row) for row in replies)]
            pick.shuffle(rows)
            for cut in cuts:
                for kind, seen, *row in [r for r in rows if call.upto < r[1] <= cut or (r[1] == 0 and cut == cuts[0])]:
                    (call.see_request if kind == "request" else call.see_reply)(seen, *row)
                given += call.changes(cut, grace=7)
            found.append(given)
        assert found[0] == found[1]
        assert [revision for revision, *_ in found[0]] == list(range(1, len(found[0]) + 1))


def test_many_replies_leave_a_small_state():
    call = Call()
    call.see_request(0, 0, 0, False)
    for i in range(10_000):
        call.see_reply(i, 5_000 + i % 97, 1.0)
    assert len(call.firsts) == 1
