"""Reports for those who operate the service: failures, floods, incidents, drift and meter history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import HOUR_US, MINUTE_US, floor_time, length_or_zero, window_end
from queuelens.operators.reports import timeout_rate_alerts
from queuelens.operators.resolution import (
    COMPLETED,
    REJECTED,
    TIMED_OUT,
    distinct_requests,
    requests_by_id,
    resolve,
    resolve_with_unmatched,
)
from queuelens.operators.runs import serving_runs


def failed_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests whose caller got an error, with the service's message and where the request was stuck.

    The message of a rejection is spelled as the service spells it.
    """
    rejected = F.col("status") == REJECTED
    queued = F.col("dequeued_at").isNull() | (F.col("dequeued_at") >= F.col("resolved_at"))
    timeout = F.format_string("Spark failed to process request in %d ms", F.col("timeout_ms"))
    return (
        resolve(requests, replies, keep=("caller_id", "dequeued_at"))
        .where(F.col("status").isin(REJECTED, TIMED_OUT))
        .select(
            "request_id",
            "caller_id",
            "node",
            F.col("resolved_at").alias("failed_at"),
            F.when(rejected, "IllegalStateException").otherwise("TimeoutException").alias("error"),
            F.when(rejected, "Requests queue if full").otherwise(timeout).alias("message"),
            F.when(rejected, "admission").when(queued, "queue").otherwise("scoring").alias("stage"),
        )
    )


def caller_quota_breaches(requests: DataFrame, quota: int = 10) -> DataFrame:
    """Callers and minutes with more than ``quota`` distinct requests, over all nodes."""
    return (
        distinct_requests(requests.select("request_id", "caller_id", "submitted_at"))
        .groupBy("caller_id", floor_time("submitted_at", MINUTE_US).alias("minute"))
        .agg(F.count("*").alias("requests"))
        .where(F.col("requests") > quota)
        .withColumn("over_quota", F.col("requests") - quota)
    )


def feature_drift_by_hour(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model and hour, the distance between the lengths of ``foo`` and those of labelled requests.

    The distance is the largest difference between the two cumulative distributions
    (Kolmogorov-Smirnov). It lies at a length of the hour's requests or just below one, so
    counts per length are enough. It is null for a model without labelled requests.
    """
    labelled = labels.select("request_id", F.lit(1).alias("labelled"))
    lengths = (
        requests_by_id(requests.select("request_id", "model_id", "submitted_at", "foo"))
        .join(labelled, "request_id", "left")
        .groupBy("model_id", floor_time("submitted_at", HOUR_US).alias("hour"), length_or_zero("foo").alias("length"))
        .agg(F.count("*").alias("n"), F.count("labelled").alias("labelled"), F.count_if(F.col("foo").isNull()).alias("nulls"))
    )

    def shares(rows: DataFrame, keys: list[str], count: str, total: str) -> DataFrame:
        """Add the total of ``count`` and its shares up to and below each length."""
        group = Window.partitionBy(*keys)
        upto = F.sum(count).over(group.orderBy("length"))
        return rows.withColumn(total, F.sum(count).over(group)).withColumns(
            {
                f"{total}_upto": F.try_divide(upto, F.col(total)),
                f"{total}_below": F.try_divide(upto - F.col(count), F.col(total)),
            }
        )

    model = lengths.groupBy("model_id", "length").agg(F.sum("labelled").alias("labelled"))
    baseline = shares(model, ["model_id"], "labelled", "baseline").drop("labelled")
    hours = shares(lengths.drop("labelled"), ["model_id", "hour"], "n", "requests")
    apart = F.greatest(
        F.abs(F.col("requests_upto") - F.col("baseline_upto")), F.abs(F.col("requests_below") - F.col("baseline_below"))
    )
    return (
        hours.join(baseline, ["model_id", "length"])
        .groupBy("model_id", "hour", "requests", "baseline")
        .agg(F.sum("nulls").alias("nulls"), F.max(apart).alias("drift"))
        .select("model_id", "hour", "requests", (F.col("nulls") / F.col("requests")).alias("null_ratio"), "baseline", "drift")
    )


def service_incidents(requests: DataFrame, replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Unbroken stretches of minutes in which a node timed out too often, with what failed in them."""
    alerts = timeout_rate_alerts(requests, replies).select("node", F.col("window_start").alias("minute"))
    by_node = Window.partitionBy("node")
    # Consecutive minutes share the difference of their number and their rank.
    stretch = F.unix_micros("minute") / MINUTE_US - F.row_number().over(by_node.orderBy("minute"))
    stretches = Window.partitionBy("node", "stretch")
    minutes = alerts.withColumn("stretch", stretch).select(
        "node",
        "minute",
        F.min("minute").over(stretches).alias("started_at"),
        window_end(F.max("minute").over(stretches), MINUTE_US).alias("ended_at"),
    )
    incident = ["node", "started_at", "ended_at"]
    failed = F.col("status").isin(REJECTED, TIMED_OUT)
    impact = (
        resolve(requests, replies, keep=("caller_id",))
        .select("node", floor_time("submitted_at", MINUTE_US).alias("minute"), "caller_id", failed.alias("failed"))
        .join(minutes, ["node", "minute"])
        .groupBy(*incident)
        .agg(
            F.count("*").alias("requests"),
            F.count_if("failed").alias("failed"),
            F.count_distinct(F.when(F.col("failed"), F.col("caller_id"))).alias("callers"),
        )
    )
    starts = (
        serving_runs(runs)
        .select("node", floor_time("started_at", MINUTE_US).alias("minute"))
        .join(minutes, ["node", "minute"])
        .groupBy(*incident)
        .agg(F.count("*").alias("query_starts"))
    )
    return impact.join(starts, incident, "left").fillna(0, ["query_starts"])


METERS = [
    "requests",
    "rejected",
    "timed_out",
    "completed",
    "unmatched",
    "success_us",
    "unmatched_us",
    "queue_depth",
    "in_flight",
]


def _event(at: str, **amounts: int | Column) -> Column:
    """What one event at time ``at`` adds to the meters."""
    return F.struct(F.col(at).alias("at"), *(F.lit(amounts.get(m, 0)).cast("long").alias(m) for m in METERS))


def meter_readings(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """What the service's meters read at the end of each minute that holds an event.

    Events are summed by minute first. The running sum then takes one task, with one row for
    each minute of the log, however many requests it holds.
    """
    resolved, unmatched = resolve_with_unmatched(requests, replies)
    admitted = (~F.col("rejected")).cast("long")
    done, expired = F.col("status") == COMPLETED, F.col("status") == TIMED_OUT
    dequeues = requests_by_id(requests.where("not rejected and dequeued_at is not null").select("request_id", "dequeued_at"))
    submitted = _event("submitted_at", requests=1, rejected=1 - admitted, queue_depth=admitted, in_flight=admitted)
    ended = _event(
        "resolved_at",
        completed=done.cast("long"),
        timed_out=expired.cast("long"),
        success_us=F.coalesce("latency_us", F.lit(0)),
        in_flight=-1,
    )
    missed = _event("replied_at", unmatched=1, unmatched_us=F.col("latency_us"))
    events = (
        resolved.select(F.inline(F.array(submitted, F.when(done | expired, ended))))
        .unionByName(dequeues.select(_event("dequeued_at", queue_depth=-1).alias("e")).select("e.*"))
        .unionByName(unmatched.select(missed.alias("e")).select("e.*"))
        .where("at is not null")
    )
    minutes = events.groupBy(window_end("at", MINUTE_US).alias("read_at")).agg(*(F.sum(m).alias(m) for m in METERS))
    so_far = Window.orderBy("read_at")
    return minutes.select("read_at", *(F.sum(m).over(so_far).alias(m) for m in METERS))
