"""Approximate percentiles checked against exact ranks computed by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from queuelens.functions.columns import HOUR_US, MINUTE_US, floor_time
from queuelens.operators import reports, resolution
from queuelens.sources import read_table


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    """``got`` is a value whose rank (1 = smallest) lies within 1% of n (at least 1) of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.floor(0.01 * n))
    lo = max(1, target - slack)
    hi = min(n, target + slack)
    return values[lo - 1] <= got <= values[hi - 1]


def _groups(spark, data_dir, size_us):
    req = read_table(spark, data_dir, "requests")
    rep = read_table(spark, data_dir, "replies")
    done = resolution.resolve(req, rep, keep=("model_id",)).filter(F.col("status") == "completed")
    rows = done.select("model_id", floor_time("submitted_at", size_us).alias("w"), "latency_us").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["model_id"], r["w"]), []).append(r["latency_us"])
    return req, rep, groups


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latency_percentiles_within_rank_tolerance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    req, rep, groups = _groups(spark, data_dir, 5 * MINUTE_US)
    out = reports.latency_percentiles(req, rep).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r["model_id"], r["window_start"])]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50_us"), (0.95, "p95_us"), (0.99, "p99_us")):
            assert _rank_ok(values, r[col], q), (r, col)
        assert r["p50_us"] <= r["p95_us"] <= r["p99_us"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sla_p95_within_rank_tolerance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    req, rep, groups = _groups(spark, data_dir, HOUR_US)
    for r in reports.model_sla_report(req, rep).collect():
        values = groups.get((r["model_id"], r["hour"]))
        if not values:
            assert r["p95_us"] is None
        else:
            assert _rank_ok(values, r["p95_us"], 0.95), r
