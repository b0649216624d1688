"""Forecast at submission whether a request will time out, so that its caller can fall back at once.

What delays a reply is mostly the traffic ahead of it, so the model sees each request's timeout
together with how many requests its node was sent in the seconds before. Both are measured on a
logarithmic scale in tenths, so requests that look alike can be counted together before fitting:
the fit then reads a small table however long the logs are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import SECOND_US, length_or_zero, utc_timestamp
from queuelens.functions.sizing import cut_lineage
from queuelens.operators.resolution import COMPLETED, TIMED_OUT, distinct_requests, request_outcomes, requests_by_id

# Seconds before a request over which its node's traffic is counted.
TRAFFIC_SECONDS = (1, 10, 60)
FEATURES = ["timeout", "expired", "length", "retry", *(f"traffic_{s}" for s in TRAFFIC_SECONDS)]


def _level(count: Column) -> Column:
    return F.round(F.log1p(count), 1)


def submission_features(requests: DataFrame) -> DataFrame:
    """Distinct admitted requests with a timeout, and what is known of each when it is submitted.

    Traffic is counted per node and second first; only these counts are put in order, and the
    second of the request itself is left out.
    """
    second = F.floor(F.unix_micros("submitted_at") / SECOND_US).alias("second")
    sent = distinct_requests(requests.select("request_id", "node", "submitted_at"))
    per_second = sent.groupBy("node", second).agg(F.count("*").alias("sent"))
    node = Window.partitionBy("node").orderBy("second")
    traffic = per_second.select(
        "node",
        "second",
        *(
            _level(F.coalesce(F.sum("sent").over(node.rangeBetween(-s, -1)), F.lit(0))).alias(f"traffic_{s}")
            for s in TRAFFIC_SECONDS
        ),
    )
    waiting = requests_by_id(requests.where("not rejected and timeout_ms <> 0")).select(
        "request_id",
        "submitted_at",
        "node",
        second,
        _level(F.greatest("timeout_ms", F.lit(0))).alias("timeout"),
        (F.col("timeout_ms") < 0).cast("double").alias("expired"),
        _level(length_or_zero("foo")).alias("length"),
        F.col("retry_of").isNotNull().cast("double").alias("retry"),
    )
    return waiting.join(traffic, ["node", "second"]).select("request_id", "submitted_at", *FEATURES)


def fit_timeout_forecast(requests: DataFrame, replies: DataFrame, cut) -> PipelineModel:
    """Fit the chance of a timeout on requests submitted before ``cut``, as resolved by then.

    Replies delivered after ``cut`` have no influence. Raises ``ValueError`` if nothing was resolved.
    """
    resolved = request_outcomes(requests, replies, cut).where(F.col("status").isin(COMPLETED, TIMED_OUT))
    rows = (
        submission_features(requests.where(F.col("submitted_at") < utc_timestamp(cut)))
        .join(resolved.select("request_id", "status"), "request_id")
        .groupBy(*FEATURES, (F.col("status") == TIMED_OUT).cast("double").alias("timed_out"))
        .agg(F.count("*").cast("double").alias("requests"))
    )
    rows = cut_lineage(rows)
    if rows.isEmpty():
        raise ValueError("no request with a timeout was resolved before the cut")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regress = LogisticRegression(labelCol="timed_out", weightCol="requests", regParam=1e-4)
    return Pipeline(stages=[assemble, regress]).fit(rows)


def forecast_timeouts(model: PipelineModel, requests: DataFrame, cut) -> DataFrame:
    """``request_id`` and ``probability`` of a timeout for each request submitted at or after ``cut``."""
    rows = submission_features(requests).where(F.col("submitted_at") >= utc_timestamp(cut))
    return model.transform(rows).select("request_id", vector_to_array("probability")[1].alias("probability"))
