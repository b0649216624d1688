"""Results worked out by hand for log rows built for the test."""

import os

import pytest
from pyspark.sql import functions as F

from builders import at, replies_df, reply, request, requests_df
from queuelens.functions.features import extra_lang, is_json_object, json_int_field
from queuelens.operators import checks, metrics, replies, reports, resolution
from queuelens.plans.incremental import upsert_outcomes_by_hour


def test_a_run_rescores_when_any_of_its_replies_follows_another_runs(spark):
    rows = [reply("r", 0, 1, run=1), reply("r", 0, 2, run=2), reply("r", 0, 3, run=1), reply("s", 0, 1, run=3)]
    found = replies.replayed_replies_by_run(replies_df(spark, rows)).collect()
    assert {r["run_id"]: r["rescored"] for r in found} == {1: 1, 2: 1, 3: 0}


@pytest.mark.parametrize("partitions", [1, 5])
def test_unmatched_and_duplicate_rows_do_not_depend_on_partitions(spark, partitions):
    reqs = requests_df(spark, [request("a"), request("a"), request("b", timeout_ms=5)]).repartition(partitions)
    rows = [reply("a", 0, 3)] * 3 + [reply("a", 0, 4), reply("b", 0, 9), reply("x", 0, 1)]
    reps = replies_df(spark, rows).repartition(partitions)
    found = resolution.unmatched_replies(reqs, reps).groupBy("request_id", "reason").count().collect()
    assert {tuple(r) for r in found} == {("a", "duplicate", 3), ("b", "late", 1), ("x", "unknown", 1)}
    early = resolution.unmatched_replies(reqs, reps, at(3)).collect()
    assert sorted(r["reason"] for r in early) == ["duplicate", "duplicate", "unknown"]
    models = spark.createDataFrame([(101,)], "model_id bigint")
    checked = checks.check_requests(reqs, models).groupBy("request_id", "reason").count().collect()
    assert {tuple(r) for r in checked} == {("a", "duplicate", 1), ("a", "bad_id", 1), ("b", "bad_id", 1)}


def test_text_after_a_json_object_or_a_number_makes_it_invalid(spark):
    texts = ['{"lang":"en","n":"5"}', ' {"lang":"en"} ', '{"lang":"en"} xyz', '{"lang":"en"}}', "{'lang':'en'}", '{"n":"5\\n"}', '{"lang":"en"}] [', '{"n":1}, {"n":2}', "[1]", None]
    value, problem = json_int_field("t", "n")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", is_json_object("t"), extra_lang("t"), value, problem).orderBy("i").collect()
    assert [r[1] for r in found] == [True, True, False, False, False, True, False, False, False, None]
    assert [r[2] for r in found] == ["en", "en"] + [None] * 8
    assert (found[0][3], found[5][4]) == (5, "bad_cast")
    uuid = "01234567-89ab-cdef-0123-456789abcdef"
    ids = spark.createDataFrame([(uuid,), (uuid + "\n",)], "id string")
    assert [r[0] for r in ids.select(F.col("id").rlike(checks.REQUEST_ID_PATTERN)).collect()] == [True, False]


def test_histogram_buckets_are_exact_powers_of_two(spark):
    latencies = {1: 1, 2: 2, 3: 4, 2**29: 2**29, 2**29 + 1: 2**30, 2**39: 2**39}
    reqs = requests_df(spark, [request(f"r{us}", sub_ms=0) for us in latencies])
    reps = replies_df(spark, [reply(f"r{us}", 0, 0) for us in latencies])
    reps = reps.withColumn("replied_at", F.timestamp_micros(F.unix_micros("submitted_at") + F.substring("request_id", 2, 20).cast("long")))
    found = reports.latency_histogram(reqs, reps).collect()
    assert sorted(r["le_us"] for r in found) == sorted(latencies.values())


def test_gauge_carries_its_level_over_hours(spark):
    hour = 3_600_000
    rows = [request("a", 0, deq_ms=None), request("b", 10, deq_ms=2 * hour), request("c", hour, deq_ms=5)]
    found = metrics.queue_depth(requests_df(spark, rows)).orderBy("window_end").collect()
    assert [r["depth"] for r in found] == [2, 2, 1]


def test_upsert_merges_an_hour_that_grew_and_ignores_what_comes_after_it(spark, tmp_dir):
    data, job, hour = os.path.join(tmp_dir, "logs"), os.path.join(tmp_dir, "job"), 3_600_000
    write = lambda reqs, reps: (
        requests_df(spark, reqs).write.mode("append").parquet(os.path.join(data, "requests.parquet")),
        replies_df(spark, reps).write.mode("append").parquet(os.path.join(data, "replies.parquet")),
    )
    # The reply is delivered after the hour it is logged in, as a skewed clock would have it.
    skewed = reply("a", 0, 2 * hour)[:-1] + (at(5),)
    write([request("a", 0), request("ahead", 3 * hour, log_ms=6)], [skewed])
    found = upsert_outcomes_by_hour(spark, data, job, final=False).collect()
    assert [(r["request_id"], r["status"]) for r in found] == [("a", "pending")]
    write([request("b", 10)], [reply("b", 10, 20)])
    found = upsert_outcomes_by_hour(spark, data, job).collect()
    assert sorted((r["request_id"], r["status"]) for r in found) == [("a", "completed"), ("ahead", "pending"), ("b", "completed")]
