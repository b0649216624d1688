"""Retry chains: following ``retry_of`` links back to the first attempt.

Chains are resolved by pointer jumping. Every request that has not found its
root holds a pointer ``anc`` some ``dist`` links up its chain; each round
either resolves it (the pointer reached a resolved request) or doubles the
jump by following the pointer's own pointer. A round that resolves nothing
leaves only requests on cycles. Rounds grow with the logarithm of the longest
chain, and each round's result is checkpointed so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.sizing import cut_lineage
from queuelens.operators.resolution import (
    COMPLETED,
    distinct_requests,
    requests_by_id,
    resolve,
)


def retry_chains(requests: DataFrame) -> DataFrame:
    """Root and attempt number of each distinct request.

    ``root_id`` is the last request reached that is in the table; ``attempt``
    the number of links followed (0 for a root); ``broken`` is true when the
    chain ends at an id absent from the table. Requests whose chain never
    ends (a cycle) get null ``root_id`` and ``attempt`` and ``broken`` false.
    """
    nodes = distinct_requests(requests.select("request_id", "retry_of"))
    ids = nodes.select(F.col("request_id").alias("retry_of"), F.lit(True).alias("known"))
    # First attempts need no lookup; joined, their null keys would all meet in one task.
    first = nodes.filter(F.col("retry_of").isNull()).select(
        "request_id", F.lit(None).cast("string").alias("parent"), F.lit(False).alias("dangling")
    )
    retries = nodes.filter(F.col("retry_of").isNotNull()).join(ids, "retry_of", "left")
    linked = first.unionByName(
        retries.select(
            "request_id", F.when(F.col("known"), F.col("retry_of")).alias("parent"), F.col("known").isNull().alias("dangling")
        )
    )
    linked = cut_lineage(linked.repartition("request_id"))

    # Both starting sets are filters of the checkpointed link table.
    resolved = linked.filter(F.col("parent").isNull()).select(
        "request_id",
        F.col("request_id").alias("root_id"),
        F.lit(0).alias("attempt"),
        F.col("dangling").alias("broken"),
    )
    open_rows = linked.filter(F.col("parent").isNotNull()).select(
        "request_id", F.col("parent").alias("anc"), F.lit(1).alias("dist")
    )
    done_parts = [resolved]
    while not open_rows.isEmpty():
        everything_done = done_parts[0] if len(done_parts) == 1 else _union(done_parts)
        hit = open_rows.join(
            everything_done.select(
                F.col("request_id").alias("anc"),
                F.col("root_id"),
                F.col("attempt").alias("anc_attempt"),
                "broken",
            ),
            "anc",
        )
        newly = cut_lineage(
            hit.select(
                "request_id",
                "root_id",
                (F.col("dist") + F.col("anc_attempt")).cast("int").alias("attempt"),
                "broken",
            )
        )
        if newly.isEmpty():
            break
        done_parts.append(newly)
        still = open_rows.join(newly.select("request_id"), "request_id", "left_anti")
        jumped = still.alias("a").join(
            open_rows.select(
                F.col("request_id").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("dist2")
            ),
            "anc",
            "left",
        )
        open_rows = cut_lineage(
            jumped.select(
                "request_id",
                F.coalesce(F.col("anc2"), F.col("anc")).alias("anc"),
                (F.col("dist") + F.coalesce(F.col("dist2"), F.lit(0))).alias("dist"),
            )
        )
    result = _union(done_parts)
    cycles = open_rows.select(
        "request_id",
        F.lit(None).cast("string").alias("root_id"),
        F.lit(None).cast("int").alias("attempt"),
        F.lit(False).alias("broken"),
    )
    return result.unionByName(cycles)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logical_call_outcomes(requests: DataFrame, replies: DataFrame, chains: DataFrame) -> DataFrame:
    """Each logical call judged across its retries.

    ``final_status`` is ``completed`` when any attempt completed, else the
    status of the latest attempt (ties to the greater id). ``completed_at`` is
    the earliest first-reply time among completed attempts.
    """
    resolved = resolve(requests, replies, keep=("caller_id",))
    rows = resolved.join(chains.filter(F.col("root_id").isNotNull()), "request_id")
    done = F.col("status") == F.lit(COMPLETED)
    return rows.groupBy("root_id").agg(
        F.max(F.when(F.col("request_id") == F.col("root_id"), F.col("caller_id"))).alias("caller_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.when(F.max(done.cast("int")) == 1, F.lit(COMPLETED))
        .otherwise(F.max(F.struct("submitted_at", "request_id", "status")).getField("status"))
        .alias("final_status"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.min(F.when(done, F.col("first_replied_at"))).alias("completed_at"),
    )


def retry_amplification(requests: DataFrame, chains: DataFrame) -> DataFrame:
    """Per caller: attempts, retries, logical calls and their ratio."""
    rows = requests_by_id(requests.select("request_id", "caller_id")).join(
        chains.filter(F.col("root_id").isNotNull()), "request_id"
    )
    return (
        rows.groupBy("caller_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("attempt") > 0).alias("retries"),
            F.count_distinct("root_id").alias("logical_calls"),
        )
        .withColumn("amplification", F.col("attempts") / F.col("logical_calls"))
    )
