"""Audits of the scoring query's runs on each node.

Runs are few per node, but the requests they are compared with are many. A
request is matched to the run (or the gap between runs) covering its submit
time with an equi-join on ``(node, time bucket)``: each interval is listed
once per bucket it touches, so the join never pairs a request with every run
of its node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import HOUR_US, MINUTE_US, micros_between, utc_micros
from queuelens.operators.resolution import distinct_requests, requests_by_id

INVALID_CONFIG = "invalid config"
# Units of a trigger interval and their length in milliseconds.
TRIGGER_UNITS_MS = {
    "millisecond": 1,
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}
_TRIGGER_TEXT = r"^\s*([0-9]+) +(millisecond|second|minute|hour|day)s?\s*\z"


def serving_runs(runs: DataFrame) -> DataFrame:
    """Runs that actually served: all but launches stopped as ``invalid config``."""
    return runs.filter(F.col("stop_reason").isNull() | (F.col("stop_reason") != F.lit(INVALID_CONFIG)))


def trigger_interval_ms(c: str = "trigger_interval"):
    """Milliseconds of an interval such as ``10 seconds`` (case and outer white space ignored); null if invalid."""
    text = F.lower(c)
    n = F.regexp_extract(text, _TRIGGER_TEXT, 1).try_cast("long")
    unit = F.regexp_extract(text, _TRIGGER_TEXT, 2)
    unit_ms = F.create_map(*[x for k, v in TRIGGER_UNITS_MS.items() for x in (F.lit(k), F.lit(v))])[unit]
    ms = F.try_multiply(n, unit_ms.cast("long"))
    return F.when(text.rlike(_TRIGGER_TEXT) & (n > 0), ms)


def validate_runs(runs: DataFrame) -> DataFrame:
    """Check each launch configuration as the query does at start, and parse its trigger."""
    ms = trigger_interval_ms()
    reason = (
        F.when(F.col("parallelism").isNotNull() & (F.col("parallelism") < 1), F.lit("bad_parallelism"))
        .when(
            F.col("num_partitions").isNotNull() & (F.col("num_partitions") < 1), F.lit("bad_num_partitions")
        )
        .when(ms.isNull(), F.lit("bad_trigger"))
    )
    return runs.select(
        "run_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        ms.alias("trigger_ms"),
    )


def run_option_audit(runs: DataFrame) -> DataFrame:
    """Session options of each run, one row per distinct key, the last setting winning."""
    opts = runs.select("run_id", F.posexplode("options").alias("pos", "opt")).select(
        "run_id", "pos", F.col("opt.key").alias("option_key"), F.col("opt.value").alias("value")
    )
    return (
        opts.filter(F.col("option_key").isNotNull())
        .groupBy("run_id", "option_key")
        .agg(
            F.max(F.struct("pos", "value")).getField("value").alias("option_value"),
            F.count(F.lit(1)).cast("int").alias("occurrences"),
        )
    )


def run_uptime(runs: DataFrame, span_start, span_end) -> DataFrame:
    """Per node: serving runs, restarts, failed launches, up and down time within the span.

    Uptime is the length of the union of the serving runs' intervals
    ``[started_at, stopped_at)`` clipped to the span; a run still going counts
    as up to the span's end.
    """
    s0, s1 = utc_micros(span_start), utc_micros(span_end)
    span_us = s1 - s0
    serving = serving_runs(runs)
    clipped = (
        serving.select(
            "node",
            F.greatest(F.unix_micros("started_at"), F.lit(s0)).alias("s"),
            F.least(F.coalesce(F.unix_micros("stopped_at"), F.lit(s1)), F.lit(s1)).alias("e"),
        )
        .filter(F.col("s") < F.col("e"))
    )
    order = Window.partitionBy("node").orderBy("s", "e")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    islands = (
        clipped.withColumn("reach", F.max("e").over(before))
        .withColumn(
            "island",
            F.sum(F.when(F.col("reach").isNull() | (F.col("s") > F.col("reach")), 1).otherwise(0)).over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy("node", "island")
        .agg((F.max("e") - F.min("s")).alias("len"))
        .groupBy("node")
        .agg(F.sum("len").alias("uptime_us"))
    )
    counts = runs.groupBy("node").agg(
        F.count_if(F.col("stop_reason").isNull() | (F.col("stop_reason") != F.lit(INVALID_CONFIG))).alias(
            "runs"
        ),
        F.count_if(F.col("stop_reason") == F.lit(INVALID_CONFIG)).alias("failed_launches"),
    )
    up = F.coalesce(F.col("uptime_us"), F.lit(0)).cast("long")
    return counts.join(islands, "node", "left").select(
        "node",
        "runs",
        F.greatest(F.col("runs") - 1, F.lit(0)).cast("long").alias("restarts"),
        "failed_launches",
        up.alias("uptime_us"),
        (F.lit(span_us) - up).cast("long").alias("downtime_us"),
    )


def _bucket_index(us, bucket_us: int):
    """Index of the ``bucket_us`` bucket holding epoch microsecond ``us`` (exact integer division)."""
    return ((us - F.pmod(us, F.lit(bucket_us))) / F.lit(bucket_us)).cast("long")


def _bucketed(intervals: DataFrame, start: str, end: str, bucket_us: int) -> DataFrame:
    """List an interval once per bucket of ``bucket_us`` that ``[start, end)`` touches."""
    first = _bucket_index(F.unix_micros(start), bucket_us)
    last = _bucket_index(F.unix_micros(end) - F.lit(1), bucket_us)
    return intervals.withColumn("bucket", F.explode(F.sequence(first, F.greatest(first, last))))


def _bucket_of(ts: str, bucket_us: int):
    return _bucket_index(F.unix_micros(ts), bucket_us)


def restart_gaps(runs: DataFrame, requests: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """Each restart: how long the node had no run and how many requests queued meanwhile.

    Consecutive serving runs per node (by ``started_at``, then ``run_id``)
    form a pair; requests counted are distinct, admitted, on that node, with
    ``stopped_at <= submitted_at < next started_at``.
    """
    order = Window.partitionBy("node").orderBy("started_at", "run_id")
    pairs = (
        serving_runs(runs)
        .select(
            "node",
            "run_id",
            "stop_reason",
            "stopped_at",
            F.lead("run_id").over(order).alias("next_run_id"),
            F.lead("started_at").over(order).alias("next_started_at"),
        )
        .filter(F.col("next_run_id").isNotNull())
        .withColumn("gap_us", micros_between("next_started_at", "stopped_at"))
    )
    gaps = _bucketed(
        pairs.filter(F.col("gap_us") > 0).select("node", "run_id", "stopped_at", "next_started_at"),
        "stopped_at",
        "next_started_at",
        bucket_us,
    )
    admitted = distinct_requests(
        requests.filter(~F.col("rejected")).select("request_id", "node", "submitted_at")
    ).withColumn("bucket", _bucket_of("submitted_at", bucket_us))
    queued = (
        admitted.join(gaps, ["node", "bucket"])
        .filter((F.col("submitted_at") >= F.col("stopped_at")) & (F.col("submitted_at") < F.col("next_started_at")))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("queued_in_gap"))
    )
    return pairs.join(queued, "run_id", "left").select(
        "node",
        "run_id",
        "next_run_id",
        "stop_reason",
        "gap_us",
        F.coalesce(F.col("queued_in_gap"), F.lit(0)).cast("long").alias("queued_in_gap"),
    )


def lost_requests(requests: DataFrame, replies: DataFrame, runs: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Admitted requests never dequeued nor answered, with the run serving their node then.

    The serving run covers the submit time (``started_at <= t`` and
    ``stopped_at`` null or after ``t``); the latest-started one wins.
    """
    lost = requests_by_id(
        requests.filter(~F.col("rejected") & F.col("dequeued_at").isNull()).select(
            "request_id", "node", "submitted_at"
        )
    ).join(replies.select("request_id"), "request_id", "left_anti")
    lost = lost.withColumn("bucket", _bucket_of("submitted_at", bucket_us))
    serving = serving_runs(runs).select("node", "run_id", "stop_reason", "started_at", "stopped_at")
    # A run without a stop counts until the next such run of its node starts, which then wins.
    # That leaves one run with no end for each node.
    order = Window.partitionBy("node").orderBy("started_at", "run_id")
    unstopped = serving.where("stopped_at is null").withColumn("until", F.lead("started_at").over(order))
    ended = serving.where("stopped_at is not null").withColumn("until", F.col("stopped_at"))
    ended = ended.union(unstopped.where("until is not null")).where("until > started_at")
    covering = _bucketed(ended, "started_at", "until", bucket_us)
    run = ["request_id", "started_at", "run_id", "stop_reason"]
    within = lost.join(covering, ["node", "bucket"]).where("started_at <= submitted_at and submitted_at < until")
    after = lost.join(unstopped.where("until is null"), "node").where("started_at <= submitted_at")
    cand = (
        within.select(*run)
        .union(after.select(*run))
        .groupBy("request_id")
        .agg(F.max(F.struct("started_at", "run_id", "stop_reason")).alias("run"))
    )
    return lost.join(cand, "request_id", "left").select(
        "request_id",
        "node",
        "submitted_at",
        F.col("run.run_id").alias("run_id"),
        F.col("run.stop_reason").alias("stop_reason"),
    )
