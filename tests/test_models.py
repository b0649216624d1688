"""Label reduction, the length regression and the saved pipeline."""

from __future__ import annotations

import numpy as np
from builders import at, request, requests_df

from queuelens.operators import models
from queuelens.sources.schemas import FEEDBACK


def test_latest_labels(spark):
    rows = [
        ("a", 1.0, at(0), "auto"),
        ("a", 2.0, at(10), "review"),
        ("a", 3.0, at(10), "auto"),
        ("a", None, at(20), "auto"),
        ("b", 1.0, at(5), "survey"),
        ("b", 1.0, at(5), "auto"),
        ("c", None, at(0), "auto"),
    ]
    got = {r["request_id"]: (r["label"], r["source"], r["n_labels"]) for r in models.latest_labels(spark.createDataFrame(rows, FEEDBACK)).collect()}
    assert got == {"a": (3.0, "auto", 3), "b": (1.0, "auto", 2)}


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    texts = ["x" * int(n) for n in rng.integers(0, 400, 120)] + [None]
    reqs = requests_df(spark, [request(f"r{i}", foo=t) for i, t in enumerate(texts)])
    labels = spark.createDataFrame(
        [(f"r{i}", float(0.3 + 0.01 * len(t or "") + rng.normal(0, 0.1))) for i, t in enumerate(texts)],
        "request_id string, label double",
    )
    fit = models.fit_length_regression(models.training_rows(reqs, labels)).first()
    x = np.array([len(t or "") for t in texts], float)
    y = np.array([r["label"] for r in labels.orderBy("request_id").collect()])
    y = np.array([dict((r["request_id"], r["label"]) for r in labels.collect())[f"r{i}"] for i in range(len(texts))])
    A = np.vstack([np.ones_like(x), x]).T
    (b0, b1), *_ = np.linalg.lstsq(A, y, rcond=None)
    rmse = np.sqrt(np.mean((y - (b0 + b1 * x)) ** 2))
    assert fit["n"] == len(texts)
    assert abs(fit["intercept"] - b0) <= 1e-6 * max(1, abs(b0))
    assert abs(fit["slope"] - b1) <= 1e-6 * max(1, abs(b1))
    assert abs(fit["rmse"] - rmse) <= 1e-6 * max(1, rmse)


def test_saved_pipeline_scores_like_the_fit(spark, tmp_dir):
    rows = requests_df(spark, [request(f"r{i}", foo="y" * (i * 3)) for i in range(30)])
    train = rows.select("request_id", "foo").join(
        spark.createDataFrame([(f"r{i}", 0.5 + 0.02 * i * 3) for i in range(30)], "request_id string, label double"),
        "request_id",
    )
    fitted = models.fit_length_pipeline(train)
    reloaded = models.save_and_reload(fitted, tmp_dir + "/model")
    a = {r["request_id"]: r["prediction"] for r in models.score_with_pipeline(fitted, rows).collect()}
    b = {r["request_id"]: r["prediction"] for r in models.score_with_pipeline(reloaded, rows).collect()}
    assert a == b
    assert abs(b["r10"] - (0.5 + 0.02 * 30)) < 1e-6
