"""Jobs that write tables: incremental upsert, stream delivery, quarantine splits."""

from __future__ import annotations

import os

from builders import at, replies_df, reply, request, requests_df
from pyspark.sql import functions as F

from queuelens.operators import resolution
from queuelens.plans import batch
from queuelens.plans.incremental import read_outcomes, upsert_outcomes_by_hour
from queuelens.sources import read_log_stream, write_replies
from queuelens.sources.schemas import REPLIES


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _write_logs(spark, folder, reqs, reps):
    requests_df(spark, reqs).write.parquet(os.path.join(folder, "requests.parquet"))
    replies_df(spark, reps).write.parquet(os.path.join(folder, "replies.parquet"))


def test_upsert_by_hour_ends_equal_to_batch_and_reruns_add_nothing(spark, tmp_dir):
    hour = 3_600_000
    reqs = [
        request("a", 0, 0, log_ms=10),
        request("b", 100, 40, log_ms=20),
        request("late", 200, 0, log_ms=2 * hour + 5),  # its log row arrives two hours late
        request("c", hour + 50, 0, log_ms=hour + 60),
    ]
    reps = [
        reply("a", 0, 5),
        reply("late", 200, 210),
        reply("b", 100, 160),
        reply("c", hour + 50, hour + 70),
        reply("a", 0, 4),  # an earlier reply that arrives in the next hour
    ]
    reps[-1] = reps[-1][:7] + (at(hour + 1),)
    data = tmp_dir + "/logs"
    _write_logs(spark, data, reqs, reps)
    job = tmp_dir + "/job"
    first = upsert_outcomes_by_hour(spark, data, job)
    expected = resolution.request_outcomes(requests_df(spark, reqs), replies_df(spark, reps))
    assert _sorted(first) == _sorted(expected)
    assert first.select("request_id").distinct().count() == first.count()
    batches = spark.read.json(job + "/batches").count()
    again = upsert_outcomes_by_hour(spark, data, job)
    assert spark.read.json(job + "/batches").count() == batches
    assert _sorted(again) == _sorted(expected)
    # After the first hour only, the late request is unseen and "a" has its later reply.
    v1 = {r["request_id"]: r for r in read_outcomes(spark, job, at(hour), version=1).collect()}
    assert "late" not in v1 and "c" not in v1
    assert v1["a"]["result"] == 10.0


def test_upsert_rewrites_only_the_submit_hours_of_new_rows(spark, tmp_dir):
    hour = 3_600_000
    reqs = [request("a", 0), request("b", hour, 40), request("c", 2 * hour), request("d", 5 * hour)]
    reps = [
        reply("a", 0, 5),
        # Comes five hours late, and changes "b" from timed out to completed.
        (*reply("b", hour, hour + 20)[:7], at(5 * hour + 9)),
        # Echoes another hour than its request was submitted in.
        (*reply("c", 0, 2 * hour + 9)[:7], at(5 * hour + 9)),
        # Comes an hour before the row of its request.
        reply("d", 5 * hour, 4 * hour + 9),
    ]
    _write_logs(spark, tmp_dir + "/logs", reqs, reps)
    job = tmp_dir + "/job"
    final = upsert_outcomes_by_hour(spark, tmp_dir + "/logs", job)
    assert _sorted(final) == _sorted(resolution.request_outcomes(requests_df(spark, reqs), replies_df(spark, reps)))
    first = int(at(0).timestamp()) // 3600
    batches = spark.read.json(job + "/batches").orderBy("version").collect()
    written = [sorted(h - first for h in b.submit_hours) for b in batches]
    assert written == [[0], [1], [2], [5], [0, 1, 5]]
    for b in batches:
        folders = os.listdir(f"{job}/state/{b.folder}")
        assert {f for f in folders if "=" in f} == {f"submit_hour={h}" for h in b.submit_hours}
    status = [{r.request_id: r.status for r in read_outcomes(spark, job, at(v * hour), version=v).collect()} for v in (3, 5)]
    assert status[0] == {"a": "completed", "b": "timed_out", "c": "pending"}
    assert status[1] == {"a": "completed", "b": "completed", "c": "completed", "d": "completed"}


def test_stream_delivery_is_exactly_once_across_restarts(spark, tmp_dir):
    rows = [reply(f"r{i}", 0, i) for i in range(12)] + [reply("r0", 0, 0)]
    src = tmp_dir + "/src"
    replies_df(spark, rows[:6]).coalesce(1).write.parquet(src)
    out, chk = tmp_dir + "/out", tmp_dir + "/chk"
    q = write_replies(read_log_stream(spark, src, "replies"), out, chk, available_now=True)
    q.awaitTermination()
    replies_df(spark, rows[6:]).coalesce(1).write.mode("append").parquet(src)
    for _ in range(2):
        q = write_replies(read_log_stream(spark, src, "replies"), out, chk, available_now=True)
        q.awaitTermination()
    got = spark.read.schema(REPLIES).parquet(out)
    assert got.count() == len(rows)
    assert _sorted(got) == _sorted(replies_df(spark, rows))


def test_validate_requests_splits_clean_and_quarantine(spark, tmp_dir):
    data = tmp_dir + "/logs"
    reqs = [
        request("0a4f3b6e-8c1d-4e2a-9b7f-1c2d3e4f5a6b"),
        request("0a4f3b6e-8c1d-4e2a-9b7f-1c2d3e4f5a6b"),
        request("NOT-A-UUID"),
        request("1b5e4c7f-9d2e-4f3b-8c6a-2d3e4f5a6b7c", model=999),
        request("2c6f5d8a-ae3f-4a4c-9d7b-3e4f5a6b7c8d", extra='{"lang":"en","prio'),
        request("3d7a6e9b-bf4a-4b5d-8e8c-4f5a6b7c8d9e", rejected=True, deq_ms=None),
    ]
    _write_logs(spark, data, reqs, [])
    spark.createDataFrame(
        [(101,)], "model_id long"
    ).select(
        "model_id", *[F.lit(None).cast(t).alias(n) for n, t in [
            ("name", "string"), ("version", "int"), ("kind", "string"), ("input_col", "string"),
            ("feature_schema", "string"), ("intercept", "double"), ("slope", "double"),
            ("default_timeout_ms", "int"), ("deployed_at", "timestamp"), ("retired_at", "timestamp")]]
    ).write.parquet(os.path.join(data, "models.parquet"))
    batch.validate_requests_to(spark, data, tmp_dir + "/clean", tmp_dir + "/quarantine")
    clean = spark.read.parquet(tmp_dir + "/clean")
    bad = {r["request_id"]: r["reason"] for r in spark.read.parquet(tmp_dir + "/quarantine").collect()}
    assert sorted(r["request_id"] for r in clean.collect()) == [
        "0a4f3b6e-8c1d-4e2a-9b7f-1c2d3e4f5a6b",
        "3d7a6e9b-bf4a-4b5d-8e8c-4f5a6b7c8d9e",
    ]
    assert bad == {
        "0a4f3b6e-8c1d-4e2a-9b7f-1c2d3e4f5a6b": "duplicate",
        "NOT-A-UUID": "bad_id",
        "1b5e4c7f-9d2e-4f3b-8c6a-2d3e4f5a6b7c": "unknown_model",
        "2c6f5d8a-ae3f-4a4c-9d7b-3e4f5a6b7c8d": "bad_extra",
    }
