"""The service's meters, computed from the logs.

* counters: requests, and those completed, timed out, rejected or pending,
  plus reply rows that found no waiting request (``unmatched``);
* timers: latency of completed requests (``success``) and of unmatched
  replies (``unmatched``);
* gauges: per node, the queue depth (submitted, not yet dequeued) and the
  in-flight count (admitted, not yet resolved), sampled at each second's end.

Counters and timers are plain aggregations with map-side partial aggregation.
Gauges first sum +1/-1 changes per node and second, so the running sum that
follows sees one row per node-second rather than one per request, and run it hour by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import HOUR_US, MINUTE_US, SECOND_US, floor_time, window_end
from queuelens.operators.resolution import (
    COMPLETED,
    PENDING,
    REJECTED,
    TIMED_OUT,
    distinct_requests,
    resolve,
    resolve_with_unmatched,
)

COUNTER_COLUMNS = ["requests", "completed", "timed_out", "rejected", "pending", "unmatched"]
TIMERS = ("success", "unmatched")


def _counter_rows(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per distinct request (with its status) or unmatched reply row."""
    resolved, unmatched = resolve_with_unmatched(requests, replies)
    outcomes = resolved.select("submitted_at", "status", F.lit(False).alias("is_unmatched"))
    unmatched = unmatched.select(
        "submitted_at", F.lit(None).cast("string").alias("status"), F.lit(True).alias("is_unmatched")
    )
    return outcomes.unionByName(unmatched)


def _counter_aggs():
    status = F.col("status")
    return [
        F.count_if(~F.col("is_unmatched")).alias("requests"),
        F.count_if(status == F.lit(COMPLETED)).alias("completed"),
        F.count_if(status == F.lit(TIMED_OUT)).alias("timed_out"),
        F.count_if(status == F.lit(REJECTED)).alias("rejected"),
        F.count_if(status == F.lit(PENDING)).alias("pending"),
        F.count_if(F.col("is_unmatched")).alias("unmatched"),
    ]


def request_counters(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """The four status counters and the unmatched-reply counter over the whole log (one row)."""
    return _counter_rows(requests, replies).agg(*_counter_aggs())


def request_counters_by_window(requests: DataFrame, replies: DataFrame, size_us: int = MINUTE_US) -> DataFrame:
    """Counters per tumbling window of submit time (the reply's echoed one for unmatched rows)."""
    return (
        _counter_rows(requests, replies)
        .groupBy(floor_time("submitted_at", size_us).alias("window_start"))
        .agg(*_counter_aggs())
    )


def _timer_rows(requests: DataFrame, replies: DataFrame) -> DataFrame:
    resolved, unmatched = resolve_with_unmatched(requests, replies)
    success = resolved.filter(F.col("status") == F.lit(COMPLETED)).select(
        F.lit("success").alias("timer"), "submitted_at", "latency_us"
    )
    unmatched = unmatched.select(
        F.lit("unmatched").alias("timer"), "submitted_at", "latency_us"
    )
    return success.unionByName(unmatched)


def _timer_aggs():
    return [
        F.count(F.lit(1)).alias("count"),
        F.sum("latency_us").alias("total_us"),
        F.max("latency_us").alias("max_us"),
    ]


def _timer_shape(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        F.col("count").cast("long").alias("count"),
        F.coalesce(F.col("total_us"), F.lit(0)).cast("long").alias("total_us"),
        (F.col("total_us") / F.col("count")).cast("double").alias("avg_us"),
        F.col("max_us").cast("long").alias("max_us"),
    )


def latency_timers(spark: SparkSession, requests: DataFrame, replies: DataFrame) -> DataFrame:
    """The ``success`` and ``unmatched`` timers over the whole log; both rows always present."""
    totals = _timer_rows(requests, replies).groupBy("timer").agg(*_timer_aggs())
    names = spark.createDataFrame([(t,) for t in TIMERS], "timer string")
    both = F.broadcast(names).join(totals, "timer", "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0))
    )
    return _timer_shape(both, ["timer"]).withColumn(
        "avg_us", F.when(F.col("count") > 0, F.col("avg_us"))
    )


def latency_timers_by_window(requests: DataFrame, replies: DataFrame, size_us: int = MINUTE_US) -> DataFrame:
    """Both timers per tumbling window of submit time; windows with a count above 0 only."""
    agg = (
        _timer_rows(requests, replies)
        .groupBy(floor_time("submitted_at", size_us).alias("window_start"), "timer")
        .agg(*_timer_aggs())
    )
    return _timer_shape(agg, ["window_start", "timer"])


def _gauge(changes: DataFrame, value_name: str, size_us: int = SECOND_US) -> DataFrame:
    """Running level per node sampled at each window end that saw a change.

    ``changes`` holds ``node``, ``t`` and ``delta``. A sample counts changes
    strictly before the window end, over all earlier time.
    """
    per_window = changes.groupBy("node", window_end("t", size_us).alias("window_end")).agg(
        F.sum("delta").alias("delta")
    )
    # Levels run within each hour of a node, on top of the level at the hour's start, so one
    # busy node spreads over tasks.
    per_window = per_window.withColumn("hour", floor_time("window_end", HOUR_US))
    earlier = Window.partitionBy("node").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        changes.groupBy("node", floor_time(window_end("t", size_us), HOUR_US).alias("hour"))
        .agg(F.sum("delta").alias("change"))
        .select("node", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("start"))
    )
    running = Window.partitionBy("node", "hour").orderBy("window_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        per_window.withColumn("level", F.sum("delta").over(running))
        .join(starts, ["node", "hour"])
        .select("node", "window_end", (F.col("start") + F.col("level")).cast("long").alias(value_name))
    )


def _changes(df: DataFrame, start: str, end: str) -> DataFrame:
    events = F.explode(
        F.array(
            F.struct(F.col(start).alias("t"), F.lit(1).alias("delta")),
            F.struct(F.col(end).alias("t"), F.lit(-1).alias("delta")),
        )
    )
    return df.select("node", events.alias("e")).select("node", "e.t", "e.delta").filter(
        F.col("t").isNotNull()
    )


def queue_depth(requests: DataFrame, size_us: int = SECOND_US) -> DataFrame:
    """Per node, admitted requests submitted but not yet dequeued, at each window end."""
    admitted = distinct_requests(
        requests.filter(~F.col("rejected")).select("request_id", "node", "submitted_at", "dequeued_at")
    )
    return _gauge(_changes(admitted, "submitted_at", "dequeued_at"), "depth", size_us)


def in_flight(requests: DataFrame, replies: DataFrame, size_us: int = SECOND_US) -> DataFrame:
    """Per node, admitted requests not yet resolved, at each window end; pending never leave."""
    admitted = resolve(requests, replies).filter(~F.col("rejected"))
    return _gauge(_changes(admitted, "submitted_at", "resolved_at"), "in_flight", size_us)


def peak_gauges_by_window(depth: DataFrame, flight: DataFrame, size_us: int = MINUTE_US) -> DataFrame:
    """Largest sampled queue depth and in-flight count per node and window.

    A sample exactly on a window boundary belongs to the window it starts.
    """
    d = depth.select(
        "node", "window_end", F.col("depth").alias("d"), F.lit(None).cast("long").alias("f")
    )
    f = flight.select(
        "node", "window_end", F.lit(None).cast("long").alias("d"), F.col("in_flight").alias("f")
    )
    return (
        d.unionByName(f)
        .groupBy("node", floor_time("window_end", size_us).alias("minute"))
        .agg(F.max("d").alias("max_depth"), F.max("f").alias("max_in_flight"))
    )
