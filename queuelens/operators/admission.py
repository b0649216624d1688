"""Re-deciding admission with a per-window quota.

The service rejects a request when its node's queue already holds its
capacity (3,000 requests). Queue occupancy depends on consumer speed, which
the logs do not replay, so this operator caps arrivals per node and tumbling
window instead: the first ``capacity`` arrivals of a window are admitted and
the newest beyond it are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import SECOND_US, floor_time
from queuelens.operators.resolution import distinct_requests

# Capacity of the service's request queue.
QUEUE_CAPACITY = 3000


def admit_requests(
    requests: DataFrame,
    capacity: int = QUEUE_CAPACITY,
    size_us: int = SECOND_US,
    slice_us: int = 1_000,
) -> DataFrame:
    """Arrival order per node and window, and rejection beyond ``capacity``.

    Ordered by ``submitted_at`` then ``request_id``; the stored ``rejected``
    column is ignored. A burst can put a large share of all requests into one
    node-window, so the ranking is split by ``slice_us`` slices of time: rows
    are numbered within their slice, and each slice's offset is the number of
    rows in earlier slices of the window (a prefix sum over per-slice counts,
    at most ``size_us / slice_us`` rows per window).
    """
    rows = distinct_requests(requests.select("request_id", "node", "submitted_at")).withColumns(
        {
            "window_start": floor_time("submitted_at", size_us),
            "slice": floor_time("submitted_at", slice_us),
        }
    )
    counts = rows.groupBy("node", "window_start", "slice").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("node", "window_start").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "node", "window_start", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("node", "window_start", "slice").orderBy("submitted_at", "request_id")
    ranked = rows.withColumn("rn", F.row_number().over(within))
    return (
        ranked.join(offsets, ["node", "window_start", "slice"])
        .select(
            "request_id",
            "node",
            "window_start",
            (F.col("offset") + F.col("rn")).cast("int").alias("arrival"),
        )
        .withColumn("rejected", F.col("arrival") > F.lit(capacity))
    )
