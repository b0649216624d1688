"""Timeout advice, score reuse and the timeout forecast on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from builders import replies_df, reply, request, requests_df

from queuelens.operators.planning import advise_timeouts, reusable_scores
from queuelens.plans import batch
from queuelens.sources.schemas import MODELS


def model(model_id, timeout_ms):
    return (model_id, "m", 1, "length", "foo", "{}", None, None, timeout_ms, None, None)


def test_advised_timeout_is_the_shortest_that_enough_answers_meet(spark):
    asked = [request(f"r{i}", timeout_ms=5, model=1) for i in range(200)] + [request("silent", model=1)]
    # Latencies of 1 to 200 ms: 198 of them are 99 %, and a reply at the timeout itself is too late.
    answered = [reply(f"r{i}", 0, i + 1) for i in range(200)]
    models = spark.createDataFrame([model(1, 50), model(2, 0), model(3, None)], MODELS)
    rows = advise_timeouts(models, requests_df(spark, asked), replies_df(spark, answered)).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [
        (1, 201, 200, 50, 152, 199, 3),
        (2, 0, 0, 0, 0, None, None),
        (3, 0, 0, None, None, None, None),
    ]


def test_reuse_takes_the_latest_score_of_another_request(spark):
    minute = 60_000
    asked = [
        request("first", 0, foo="a"),
        request("too soon", 5, foo="a"),
        request("same instant", 10, foo="a"),
        request("hours later", 200 * minute, foo="a"),
        request("decomposed", 200 * minute, foo="á"),
        request("composed", 201 * minute, foo="á"),
        request("empty", 0, foo=""),
        request("null", 1 * minute, foo=None),
        # Its own reply is dated before it, as clocks differ; that is no score to reuse.
        request("skewed", 5 * minute, foo="b"),
        request("skewed after another", 5 * minute, foo="c"),
        request("another", 0, foo="c"),
    ]
    answered = [
        reply("first", 0, 10, 1.0),
        reply("too soon", 5, 20, 2.0),
        reply("same instant", 10, 20, 3.0),
        reply("hours later", 200 * minute, 200 * minute + 7, 2.0),
        reply("decomposed", 200 * minute, 200 * minute + 1, 2.0),
        reply("empty", 0, 1, 0.0),
        reply("skewed", 5 * minute, 4 * minute, 1.0),
        reply("skewed after another", 5 * minute, 5 * minute - 1, 5.0),
        reply("another", 0, 1, 4.0),
    ]
    for slice_us in (1_000, 60_000_000, 10**12):
        (row,) = reusable_scores(requests_df(spark, asked), replies_df(spark, answered), slice_us).collect()
        # "same instant" reuses 1.0, "hours later" 2.0, "skewed after another" 4.0.
        assert tuple(row) == (101, 11, 3, 2, 10_000 + 7_000 - 1_000)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_forecast_ranks_timeouts_above_completions(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    chance = batch.predict_timeouts(spark, data_dir)
    status = batch.resolve_request_outcomes(spark, data_dir).select("request_id", "status")
    rows = chance.join(status, "request_id").toPandas()
    assert rows.request_id.is_unique and rows.probability.between(0, 1).all()
    late = np.sort(rows.probability[rows.status == "timed_out"].to_numpy())
    done = np.sort(rows.probability[rows.status == "completed"].to_numpy())
    below = (np.searchsorted(done, late, "left") + np.searchsorted(done, late, "right")) / 2
    assert len(late) >= 100 and below.mean() / len(done) >= 0.75
