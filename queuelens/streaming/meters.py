"""Per-minute meters on a stream: counters, latency timers and timeout alerts.

A minute of submit time is final when no outcome of it can follow, and only then. How long
that takes depends on its requests' timeouts, so it is worked out for each minute: every log
row keeps its minute open until the log time by which its outcome must be known. The meters
therefore read both logs besides the resolution events. The watermark lies on log time, which
no timeout, however long, puts behind. Read the event folder without a limit on files, so that
what one micro-batch of the resolution wrote is read together.

The state of a minute is its sums, so it stays small whatever the traffic. Each task adds up what it
reads first, so few rows reach that state. Late rows are dropped, and counted, as such sums.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import MINUTE_US, floor_time
from queuelens.operators.resolution import COMPLETED, PENDING, REJECTED, TIMED_OUT
from queuelens.streaming.resolution import DEFAULT_WAIT_SECONDS, request_gap
from queuelens.streaming.sums import summed_by_task

# Log time that one micro-batch of resolution events can span.
DEFAULT_HORIZON = "2 hours"
SUMS = [f"sum_{i}" for i in range(6)]
TOTALS = ", ".join(["grouped string", *(f"{name} bigint" for name in SUMS), "most bigint"])
STATE = ", ".join(["until bigint", "grouped array<string>", *(f"{name} array<bigint>" for name in SUMS), "most array<bigint>"])


def _add_to_minute(key, batches, state):
    """Add a minute's rows to its sums by group; hand them over when the minute is final."""
    names = ["grouped", *SUMS, "most"]
    until, *totals = state.get if state.exists else (0, *([] for _ in names))
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame({"minute_us": key[0], **dict(zip(names, totals))})
        return
    parts = [pd.DataFrame(dict(zip(names, totals)))]
    for rows in batches:
        until = max(until, int(rows["until_us"].max()))
        parts.append(rows.loc[rows["counts"], names])
    how = {name: "sum" for name in SUMS} | {"most": "max"}
    table = pd.concat([part for part in parts if len(part)] or parts[:1]).groupby("grouped", as_index=False).agg(how)
    state.update((until, *(table[name].tolist() for name in names)))
    state.setTimeoutTimestamp(max(until // 1_000, state.getCurrentWatermarkMs()) + 1)


def final_minutes(
    requests: DataFrame,
    replies: DataFrame,
    events: DataFrame,
    sums: list[Column],
    group: Column | None = None,
    most: Column | None = None,
    horizon: str = DEFAULT_HORIZON,
    wait_seconds: int = DEFAULT_WAIT_SECONDS,
) -> DataFrame:
    """Sums of the events of each minute and ``group``, once the minute is final.

    Events whose ``group`` is null add nothing. ``wait_seconds`` is that of the resolution.
    Returns ``window_start``, ``grouped``, ``sum_0`` and so on, and ``most``, the largest value of its kind.
    """
    minute = F.unix_micros(floor_time("submitted_at", MINUTE_US)).alias("minute_us")
    until = lambda at, seconds: (F.unix_micros(at) + ((seconds + 1.0) * 1e6).cast("bigint")).alias("until_us")
    none = [F.lit(None).cast("string").alias("grouped"), *(F.lit(0).cast("bigint").alias(n) for n in [*SUMS, "most"])]
    open_rows = [
        summed_by_task(log.select(minute, F.col("logged_at").alias("at"), until("logged_at", gap)), ["minute_us"], [], ["at", "until_us"])
        .withWatermark("at", horizon)
        .select("minute_us", "at", "until_us", F.lit(False).alias("counts"), *none)
        for log, gap in ((requests, request_gap(wait_seconds)), (replies, F.lit(wait_seconds)))
    ]
    grouped = F.lit("") if group is None else group
    values = [*sums, *[F.lit(0)] * (len(SUMS) - len(sums)), F.lit(0) if most is None else most]
    single = events.select(
        minute,
        F.col("known_at").alias("at"),
        until("known_at", F.lit(0)),
        grouped.isNotNull().alias("counts"),
        grouped.alias("grouped"),
        *(F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint")).alias(name) for name, value in zip([*SUMS, "most"], values)),
    )
    counted = (
        summed_by_task(single, ["minute_us", "counts", "grouped"], SUMS, ["at", "until_us", "most"])
        .withWatermark("at", horizon)
        .select(*single.columns)
    )
    minutes = (
        counted.union(open_rows[0])
        .union(open_rows[1])
        .groupBy("minute_us")
        .applyInPandasWithState(_add_to_minute, f"minute_us bigint, {TOTALS}", STATE, "append", "EventTimeTimeout")
    )
    return minutes.withColumn("window_start", F.timestamp_micros("minute_us"))


def _status(*statuses: str) -> Column:
    return (F.col("kind") == "outcome") & F.col("status").isin(*statuses)


def stream_request_counters(requests: DataFrame, replies: DataFrame, events: DataFrame, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Per-minute counters, each minute emitted once when final."""
    counters = {
        "requests": F.col("kind") == "outcome",
        "completed": _status(COMPLETED),
        "timed_out": _status(TIMED_OUT),
        "rejected": _status(REJECTED),
        "pending": _status(PENDING),
        "unmatched": F.col("kind") == "unmatched",
    }
    minutes = final_minutes(requests, replies, events, list(counters.values()), horizon=horizon)
    return minutes.select("window_start", *(F.col(name).alias(counter) for name, counter in zip(SUMS, counters)))


def stream_latency_timers(requests: DataFrame, replies: DataFrame, events: DataFrame, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Per-minute ``success`` and ``unmatched`` latency timers."""
    timer = F.when(F.col("kind") == "unmatched", "unmatched").when(_status(COMPLETED), "success")
    latency = F.col("latency_us")
    minutes = final_minutes(requests, replies, events, [F.lit(1), latency], timer, latency, horizon)
    return minutes.select(
        "window_start",
        F.col("grouped").alias("timer"),
        F.col("sum_0").alias("count"),
        F.col("sum_1").alias("total_us"),
        (F.col("sum_1") / F.col("sum_0")).alias("avg_us"),
        F.col("most").alias("max_us"),
    )


def stream_timeout_alerts(
    requests: DataFrame,
    replies: DataFrame,
    events: DataFrame,
    horizon: str = DEFAULT_HORIZON,
    min_resolved: int = 20,
    max_rate: float = 0.05,
) -> DataFrame:
    """Node-minutes where more than ``max_rate`` of at least ``min_resolved`` resolved requests timed out."""
    sums = [_status(COMPLETED, TIMED_OUT), _status(TIMED_OUT)]
    nodes = final_minutes(requests, replies, events, sums, F.when(_status(COMPLETED, TIMED_OUT), F.col("node")), horizon=horizon)
    rate = F.try_divide("sum_1", "sum_0")
    return nodes.where((F.col("sum_0") >= min_resolved) & (rate > max_rate)).select(
        F.col("grouped").alias("node"), "window_start", F.col("sum_0").alias("resolved"), F.col("sum_1").alias("timed_out"), rate.alias("rate")
    )
