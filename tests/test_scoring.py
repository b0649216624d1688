"""Scoring, stamping, reading and feature conforming."""

from __future__ import annotations

import re

import pytest
from builders import replies_df, request, requests_df

from queuelens.functions.columns import code_points
from queuelens.operators import scoring
from queuelens.sources import read_requests
from queuelens.sources.schemas import REQUESTS

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.mark.parametrize(
    "text,length",
    [
        ("testString", 10),
        ("", 0),
        (None, None),
        ("ab  ", 4),
        ("\u00e9", 1),
        ("e\u0301", 2),
        ("\U0001F600", 1),
        ("\u65e5\u672c\u8a9e", 3),
        ("\tx\n", 3),
        ("\u200b\u00a0", 2),
        ("\ufb01", 1),
    ],
)
def test_code_point_length(spark, text, length):
    df = spark.createDataFrame([(text,)], "foo string")
    assert df.select(code_points("foo").alias("n")).first()["n"] == length


def test_score_and_replies(spark):
    reqs = requests_df(
        spark,
        [request("a", foo="SomeString"), request("b", foo=None), request("c", foo="", rejected=True)],
    )
    scored = scoring.score_length(reqs)
    assert set(scored.columns) == set(REQUESTS.fieldNames()) | {"foo_length"}
    got = {r["request_id"]: r["foo_length"] for r in scored.collect()}
    assert got == {"a": 10, "b": None, "c": 0}
    replies = scoring.to_replies(scored.filter("not rejected")).collect()
    assert sorted((r["request_id"], r["result"]) for r in replies) == [("a", 10.0), ("b", 0.0)]
    assert all(r["replied_at"] is not None for r in replies)


def test_score_admitted_dedupes_and_skips_rejected(spark):
    reqs = requests_df(spark, [request("a"), request("a"), request("r", rejected=True), request("n", foo=None)])
    rows = {r["request_id"]: r["result"] for r in scoring.score_admitted(reqs).collect()}
    assert rows == {"a": 10.0, "n": 0.0}


def test_stamp_requests(spark):
    docs = spark.createDataFrame([("x",), ("y",), ("x",)], "foo string")
    stamped = scoring.stamp_requests(docs).cache()
    rows = stamped.collect()
    assert len(rows) == 3
    assert len({r["request_id"] for r in rows}) == 3
    assert all(UUID4.match(r["request_id"]) for r in rows)
    assert len({r["submitted_at"] for r in rows}) == 1
    assert all(r["timeout_ms"] == 0 and r["rejected"] is False for r in rows)
    assert sorted(r["foo"] for r in rows) == ["x", "x", "y"]


def test_read_requests_partitions(spark, tmp_dir):
    df = requests_df(spark, [request(f"r{i}") for i in range(20)])
    df.write.parquet(tmp_dir + "/req")
    for bad in (0, -1):
        with pytest.raises(ValueError):
            read_requests(spark, tmp_dir + "/req", num_partitions=bad)
    got = read_requests(spark, tmp_dir + "/req", num_partitions=3)
    assert got.rdd.getNumPartitions() == 3
    assert got.count() == 20
    assert got.schema == REQUESTS


def test_conform_features(spark):
    schema = scoring.parse_feature_schema(
        '{"type":"struct","fields":[{"name":"foo","type":"string","nullable":true,"metadata":{}},'
        '{"name":"priority","type":"integer","nullable":true,"metadata":{}}]}'
    )
    cases = [
        ("num", '{"priority":5}', 5, None),
        ("text", '{"priority":" -12 "}', -12, None),
        ("word", '{"priority":"high"}', None, "bad_cast:priority"),
        ("big", '{"priority":99999999999}', None, "bad_cast:priority"),
        ("bool", '{"priority":true}', None, "bad_cast:priority"),
        ("frac", '{"priority":2.5}', None, "bad_cast:priority"),
        ("jnull", '{"priority":null}', None, "missing:priority"),
        ("absent", '{"lang":"en"}', None, "missing:priority"),
        ("cut", '{"lang":"en","prio', None, "missing:priority"),
        ("array", "[1,2]", None, "missing:priority"),
        ("none", None, None, "missing:priority"),
    ]
    reqs = requests_df(spark, [request(rid, extra=extra) for rid, extra, _, _ in cases])
    got = {r["request_id"]: r for r in scoring.conform_features(reqs, schema).collect()}
    for rid, _, priority, error in cases:
        assert got[rid]["priority"] == priority, rid
        assert got[rid]["error"] == error, rid
        assert got[rid]["foo"] == "SomeString"


def test_registered_model_scores(spark):
    models = spark.createDataFrame(
        [(1, "length", None, None), (2, "linear", 0.5, 2.0)], "model_id long, kind string, intercept double, slope double"
    )
    reqs = requests_df(spark, [request("a", model=1), request("b", model=2), request("c", model=3, foo=None)])
    got = {r["request_id"]: r["result"] for r in scoring.score_with_registered_model(reqs, models).collect()}
    assert got == {"a": 10.0, "b": 20.5}


def test_backfill_round_trip(spark, tmp_dir):
    from queuelens.plans.batch import backfill_replies_into

    reqs = requests_df(spark, [request("a"), request("b"), request("c", rejected=True), request("d", timeout_ms=1)])
    reqs.write.parquet(tmp_dir + "/requests")
    replies_df(spark, []).write.parquet(tmp_dir + "/replies")
    assert backfill_replies_into(spark, tmp_dir + "/requests", tmp_dir + "/replies") == 3
    assert backfill_replies_into(spark, tmp_dir + "/requests", tmp_dir + "/replies") == 0
    ids = sorted(r["request_id"] for r in spark.read.parquet(tmp_dir + "/replies").collect())
    assert ids == ["a", "b", "d"]
