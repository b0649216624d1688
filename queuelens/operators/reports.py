"""Traffic and service-quality reports over the request and reply logs.

All are aggregations over distinct requests (and their resolution), grouped
by UTC-aligned tumbling or sliding windows. Percentiles use Spark's
``percentile_approx`` sketch and top-k lists use ``row_number`` filters, which
Spark turns into a map-side window group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import HOUR_US, MINUTE_US, floor_time, micros_between
from queuelens.functions.features import extra_lang
from queuelens.operators.resolution import (
    COMPLETED,
    PENDING,
    REJECTED,
    TIMED_OUT,
    distinct_requests,
    resolve,
)

# Relative rank error of percentile_approx is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Two requests of a caller belong to one session when at most this far apart.
SESSION_GAP_US = 30 * 1_000_000


def lang_traffic_by_hour(requests: DataFrame) -> DataFrame:
    """Distinct requests per hour and declared language (normalized; null when absent)."""
    return (
        distinct_requests(requests.select("request_id", "submitted_at", "extra"))
        .select(floor_time("submitted_at", HOUR_US).alias("hour"), extra_lang("extra").alias("lang"))
        .groupBy("hour", "lang")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def latency_percentiles(requests: DataFrame, replies: DataFrame, size_us: int = 5 * MINUTE_US) -> DataFrame:
    """Approximate p50, p95 and p99 latency of completed requests per model and window."""
    done = resolve(requests, replies, keep=("model_id",)).filter(F.col("status") == F.lit(COMPLETED))
    q = F.percentile_approx("latency_us", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        done.groupBy("model_id", floor_time("submitted_at", size_us).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "model_id",
            "window_start",
            "n",
            F.col("q")[0].cast("long").alias("p50_us"),
            F.col("q")[1].cast("long").alias("p95_us"),
            F.col("q")[2].cast("long").alias("p99_us"),
        )
    )


def _status_counts(prefix: str = ""):
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias(f"{prefix}requests"),
        F.count_if(s == F.lit(COMPLETED)).alias(f"{prefix}completed"),
        F.count_if(s == F.lit(TIMED_OUT)).alias(f"{prefix}timed_out"),
        F.count_if(s == F.lit(REJECTED)).alias(f"{prefix}rejected"),
        F.count_if(s == F.lit(PENDING)).alias(f"{prefix}pending"),
    ]


def latency_histogram(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Completed-request latency per model and hour in power-of-two buckets.

    ``le_us`` is the bucket's upper bound: the smallest power of two at or
    above the latency (1 for 1 microsecond), and 0 for latencies of 0 or
    below (clock skew). Buckets with no request are omitted; summed over
    buckets, ``requests`` equals the completed requests of the model-hour.
    """
    lat = F.col("latency_us")
    le = F.when(lat <= 0, F.lit(0)).otherwise(F.expr("if(latency_us = 1, 1L, shiftleft(1L, length(bin(latency_us - 1))))"))
    return (
        resolve(requests, replies, keep=("model_id",))
        .filter(F.col("status") == F.lit(COMPLETED))
        .groupBy("model_id", floor_time("submitted_at", HOUR_US).alias("hour"), le.alias("le_us"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def caller_usage(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per caller: requests by status and mean latency of its completed requests."""
    return (
        resolve(requests, replies, keep=("caller_id",))
        .groupBy("caller_id")
        .agg(*_status_counts(), F.avg("latency_us").alias("avg_latency_us"))
    )


def model_sla_report(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Hourly per model: volume, completion and timeout ratios, approximate p95 latency."""
    s = F.col("status")
    return (
        resolve(requests, replies, keep=("model_id",))
        .groupBy("model_id", floor_time("submitted_at", HOUR_US).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(s == F.lit(COMPLETED)).alias("completed"),
            F.count_if(s == F.lit(TIMED_OUT)).alias("timed_out"),
            F.percentile_approx("latency_us", 0.95, PERCENTILE_ACCURACY).alias("p95_us"),
        )
        .select(
            "model_id",
            "hour",
            "requests",
            (F.col("completed") / F.col("requests")).alias("completed_ratio"),
            (F.col("timed_out") / F.col("requests")).alias("timed_out_ratio"),
            F.col("p95_us").cast("long").alias("p95_us"),
        )
    )


def distinct_callers_by_hour(requests: DataFrame) -> DataFrame:
    """Distinct callers and distinct requests per hour.

    Counted exactly with two-level aggregation: (hour, caller) pairs are
    combined map-side before the shuffle, so the exact count costs about what
    a sketch would at these cardinalities.
    """
    per_request = distinct_requests(requests.select("request_id", "caller_id", "submitted_at")).select(
        floor_time("submitted_at", HOUR_US).alias("hour"), "caller_id"
    )
    per_caller = per_request.groupBy("hour", "caller_id").agg(F.count(F.lit(1)).alias("n"))
    return per_caller.groupBy("hour").agg(
        F.count(F.lit(1)).alias("callers"), F.sum("n").cast("long").alias("requests")
    )


def queue_wait_breakdown(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per node and minute: time waiting in the queue and time being scored."""
    rows = resolve(requests, replies, keep=("dequeued_at",)).filter(F.col("dequeued_at").isNotNull())
    service = F.when(
        F.col("first_replied_at").isNotNull(), micros_between("first_replied_at", "dequeued_at")
    )
    return rows.groupBy("node", floor_time("submitted_at", MINUTE_US).alias("minute")).agg(
        F.count(F.lit(1)).alias("dequeued"),
        F.avg(micros_between("dequeued_at", "submitted_at")).alias("avg_wait_us"),
        F.count(service).alias("answered"),
        F.avg(service).alias("avg_service_us"),
    )


def slowest_requests(requests: DataFrame, replies: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` slowest completed requests per node (latency descending, id ascending)."""
    done = resolve(requests, replies).filter(F.col("status") == F.lit(COMPLETED))
    w = Window.partitionBy("node").orderBy(F.col("latency_us").desc(), F.col("request_id"))
    return (
        done.select("node", "request_id", "latency_us")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("node", "rank", "request_id", "latency_us")
    )


def top_callers_by_hour(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest callers per hour by distinct requests (ties to the lower caller id)."""
    counts = (
        distinct_requests(requests.select("request_id", "caller_id", "submitted_at"))
        .groupBy(floor_time("submitted_at", HOUR_US).alias("hour"), "caller_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("hour").orderBy(F.col("requests").desc(), F.col("caller_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("hour", "rank", "caller_id", "requests")
    )


def rejection_report_by_node(requests: DataFrame) -> DataFrame:
    """Per node and minute: requests, rejections and their ratio."""
    return (
        distinct_requests(requests.select("request_id", "node", "submitted_at", "rejected"))
        .groupBy("node", floor_time("submitted_at", MINUTE_US).alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("rejected").alias("rejected"))
        .withColumn("rejected_ratio", F.col("rejected") / F.col("requests"))
    )


def late_row_audit(requests: DataFrame, replies: DataFrame, late_us: int = 60 * 1_000_000) -> DataFrame:
    """How late log rows arrive, per table and hour of arrival (copies included)."""
    req = requests.select(
        F.lit("requests").alias("table_name"),
        "logged_at",
        micros_between("logged_at", "submitted_at").alias("delay_us"),
    )
    rep = replies.select(
        F.lit("replies").alias("table_name"),
        "logged_at",
        micros_between("logged_at", "replied_at").alias("delay_us"),
    )
    return (
        req.unionByName(rep)
        .groupBy("table_name", floor_time("logged_at", HOUR_US).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_us") > late_us).alias("late_rows"),
            F.max("delay_us").alias("max_delay_us"),
        )
    )


def sliding_throughput(requests: DataFrame, size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Requests and admissions per node over sliding windows of submit time."""
    return (
        distinct_requests(requests.select("request_id", "node", "submitted_at", "rejected"))
        .groupBy("node", F.window("submitted_at", size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("rejected")).alias("admitted"))
        .select("node", F.col("w.start").alias("window_start"), "requests", "admitted")
    )


def session_gap() -> str:
    """Session gap as an interval: a gap of exactly 30 s still joins the session."""
    return f"{SESSION_GAP_US + 1} microseconds"


def caller_sessions(requests: DataFrame, chunk_us: int = HOUR_US) -> DataFrame:
    """Bursts of each caller's requests separated by more than 30 seconds of silence.

    ``session_end`` is the last request's submit time plus 30 seconds.
    Sessions are first built within each caller and ``chunk_us`` slice of
    time, so a caller sending a large share of all requests is spread over
    many tasks. The partial sessions are then stitched per caller where the
    gap across a slice boundary is 30 seconds or less. A caller has at most
    one session per 30 seconds of its span, so the stitching window stays
    small.
    """
    rows = distinct_requests(requests.select("request_id", "caller_id", "submitted_at"))
    partial = (
        rows.groupBy(
            "caller_id",
            floor_time("submitted_at", chunk_us).alias("chunk"),
            F.session_window("submitted_at", session_gap()).alias("s"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
    )
    order = Window.partitionBy("caller_id").orderBy("first_at", "last_at")
    gap = micros_between(F.col("first_at"), F.lag("last_at").over(order))
    starts = partial.withColumn("new", F.when(gap.isNull() | (gap > SESSION_GAP_US), 1).otherwise(0))
    stitched = starts.withColumn(
        "sid", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return stitched.groupBy("caller_id", "sid").agg(
        F.min("first_at").alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max("last_at")) + F.lit(SESSION_GAP_US)).alias("session_end"),
        F.sum("n").alias("requests"),
    ).select("caller_id", "session_start", "session_end", "requests")


def timeout_rate_alerts(
    requests: DataFrame, replies: DataFrame, min_resolved: int = 20, max_rate: float = 0.05
) -> DataFrame:
    """Node-minutes where more than ``max_rate`` of at least ``min_resolved`` resolved requests timed out."""
    s = F.col("status")
    return (
        resolve(requests, replies)
        .groupBy("node", floor_time("submitted_at", MINUTE_US).alias("window_start"))
        .agg(
            F.count_if(s.isin(COMPLETED, TIMED_OUT)).alias("resolved"),
            F.count_if(s == F.lit(TIMED_OUT)).alias("timed_out"),
        )
        .withColumn("rate", F.col("timed_out") / F.col("resolved"))
        .filter((F.col("resolved") >= min_resolved) & (F.col("rate") > max_rate))
    )


def request_trace(requests: DataFrame, replies: DataFrame, labels: DataFrame) -> DataFrame:
    """One wide row per request: log entry, outcome, first reply's run, reply count, current label."""
    resolved = resolve(requests, replies, keep=("caller_id", "model_id"))
    return resolved.join(labels.select("request_id", "label"), "request_id", "left").select(
        "request_id",
        "caller_id",
        "model_id",
        "node",
        "submitted_at",
        "status",
        "latency_us",
        F.col("first_run_id").alias("run_id"),
        "reply_rows",
        "label",
    )
