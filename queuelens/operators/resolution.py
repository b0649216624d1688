"""Resolving requests against replies.

Each admitted request ends in one state:

* ``rejected``  -- refused at submission because the queue was full;
* ``completed`` -- its first reply came before the deadline (or it had none);
* ``timed_out`` -- its deadline passed with no on-time reply;
* ``pending``   -- no reply and no deadline (or, as of a cut-off, not yet due).

The first reply of an id is the one with the earliest ``replied_at``, ties to
the lower result, null result last; every reply row counts, copies included.
Every other reply row found no waiting request: it is *unmatched*, with the
reason ``unknown`` (no admitted request), ``late`` (the request timed out) or
``duplicate`` (the request had already completed).

Plan shape: requests are deduplicated by ``request_id`` and replies reduced to
one row per id, both with map-side partial aggregation (a hot id or a large
group of copies is combined before the shuffle). The two reduced sides are
hash-partitioned on ``request_id`` and join without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import (
    add_millis,
    deadline,
    length_or_zero,
    micros_between,
    utc_timestamp,
)

REJECTED = "rejected"
COMPLETED = "completed"
TIMED_OUT = "timed_out"
PENDING = "pending"



def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``, for jobs that next group by other keys.

    Rows sharing an id are copies of each other, so a distinct over the
    selected columns keeps exactly one row per id. It plans as a hash
    aggregation with map-side combining.
    """
    return requests.distinct()


def requests_by_id(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``, hash-partitioned and sorted on the id.

    Used before joins on ``request_id``: the deduplication's exchange is on
    the id, so a sort-merge join with other per-id results needs no further
    shuffle or sort (a distinct over all columns would shuffle on all of them
    and force a second exchange).
    """
    return requests.dropDuplicates(["request_id"])


def _first_order(df: DataFrame) -> Column:
    """Order of an id's replies; rows that tie in all of it are interchangeable."""
    echo = ["submitted_at"] if "submitted_at" in df.columns else []
    return F.struct("replied_at", F.col("result").isNull().alias("null_result"), "result", *echo, "run_id")


def first_replies(replies: DataFrame) -> DataFrame:
    """One row per ``request_id`` in the reply log with its first reply and reply count.

    Columns: ``request_id, run_id, result, replied_at, reply_rows``, plus
    ``echoed_at``, the submit time that the first reply echoes, when the replies have it.
    """
    agg = replies.groupBy("request_id").agg(
        F.min(_first_order(replies)).alias("_first"),
        F.count(F.lit(1)).alias("reply_rows"),
    )
    cols = [
        "request_id",
        F.col("_first.run_id").alias("run_id"),
        F.col("_first.result").alias("result"),
        F.col("_first.replied_at").alias("replied_at"),
        "reply_rows",
    ]
    if "submitted_at" in replies.columns:
        cols.append(F.col("_first.submitted_at").alias("echoed_at"))
    return agg.select(*cols)


def status_columns(as_of=None) -> dict[str, Column]:
    """Status rules over a row holding request fields and its ``first_*`` reply fields.

    ``as_of`` (a UTC time) keeps a deadline after the cut-off pending.
    """
    dl = deadline()
    replied = F.col("first_replied_at")
    on_time = replied.isNotNull() & (dl.isNull() | (replied < dl))
    expired = dl.isNotNull()
    if as_of is not None:
        expired = expired & (dl <= utc_timestamp(as_of))
    status = (
        F.when(F.col("rejected"), F.lit(REJECTED))
        .when(on_time, F.lit(COMPLETED))
        .when(expired, F.lit(TIMED_OUT))
        .otherwise(F.lit(PENDING))
    )
    return {"deadline": dl, "status": status}


def outcome_columns() -> dict[str, Column]:
    status = F.col("status")
    done = status == F.lit(COMPLETED)
    return {
        "result": F.when(done, F.col("first_result")),
        "resolved_at": F.when(done, F.col("first_replied_at"))
        .when(status == F.lit(TIMED_OUT), F.greatest(F.col("deadline"), F.col("submitted_at")))
        .when(status == F.lit(REJECTED), F.col("submitted_at")),
        "latency_us": F.when(done, micros_between("first_replied_at", "submitted_at")),
    }


def resolve(requests: DataFrame, replies: DataFrame, as_of=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Join distinct requests to their first reply and apply the status rules.

    Returns one row per distinct request with the request's ``node``,
    ``submitted_at``, ``timeout_ms``, ``rejected`` and any ``keep`` columns,
    the first reply (``first_run_id``, ``first_result``, ``first_replied_at``,
    ``reply_rows``, ``first_echoed_at`` when known), and ``deadline``, ``status``,
    ``result``, ``resolved_at``, ``latency_us``.

    With ``as_of``, requests submitted and replies delivered after it are
    ignored, and a deadline after it leaves the request pending.
    """
    base = ["request_id", "node", "submitted_at", "timeout_ms", "rejected"]
    req = requests.select(*dict.fromkeys(base + list(keep)))
    if as_of is not None:
        cut = utc_timestamp(as_of)
        req = req.filter(F.col("submitted_at") <= cut)
        replies = replies.filter(F.col("replied_at") <= cut)
    req = requests_by_id(req)
    fr = first_replies(replies)
    fr = fr.select(
        "request_id",
        *[F.col(c).alias(f"first_{c}") for c in ("run_id", "result", "replied_at")],
        F.col("reply_rows"),
        *([F.col("echoed_at").alias("first_echoed_at")] if "echoed_at" in fr.columns else []),
    )
    joined = req.join(fr, "request_id", "left").withColumn(
        "reply_rows", F.coalesce(F.col("reply_rows"), F.lit(0).cast("long"))
    )
    return joined.withColumns(status_columns(as_of)).withColumns(outcome_columns())


OUTCOME_COLUMNS = ["request_id", "node", "submitted_at", "status", "result", "resolved_at", "latency_us"]


def request_outcomes(requests: DataFrame, replies: DataFrame, as_of=None) -> DataFrame:
    """The outcomes table: one final state per distinct request."""
    return resolve(requests, replies, as_of).select(*OUTCOME_COLUMNS)


def completed_requests(requests: DataFrame, replies: DataFrame, as_of=None) -> DataFrame:
    """Requests completed by an on-time first reply, with its result and latency (optionally as of a time)."""
    return (
        resolve(requests, replies, as_of)
        .filter(F.col("status") == F.lit(COMPLETED))
        .select(
            "request_id",
            F.col("first_result").alias("result"),
            F.col("first_replied_at").alias("replied_at"),
            "latency_us",
        )
    )


def timed_out_requests(requests: DataFrame, replies: DataFrame, as_of=None) -> DataFrame:
    """Requests whose deadline passed with no on-time reply, with the service's message.

    With ``as_of``, only deadlines at or before it count.
    """
    return (
        resolve(requests, replies, as_of)
        .filter(F.col("status") == F.lit(TIMED_OUT))
        .select(
            "request_id",
            "timeout_ms",
            "deadline",
            "resolved_at",
            F.format_string("Spark failed to process request in %d ms", F.col("timeout_ms")).alias(
                "message"
            ),
        )
    )


def unmatched_reason(status: str) -> Column:
    """Why a reply found no waiting request, by the status of the request with its id (null: none)."""
    return (
        F.when(F.col(status) == F.lit(TIMED_OUT), F.lit("late"))
        .when(F.col(status) == F.lit(COMPLETED), F.lit("duplicate"))
        .otherwise(F.lit("unknown"))
    )


def resolve_with_unmatched(requests: DataFrame, replies: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Resolve requests and list unmatched reply rows.

    Returns ``(resolved, unmatched)``: ``resolved`` as :func:`resolve`, and every reply row
    that found no waiting request with its ``reason`` and ``latency_us``. Equal reply rows
    are counted first and joined once to their request's outcome. One row of the group that
    holds a completed request's first reply matched; all others are listed. With ``as_of``,
    requests submitted and replies delivered later are ignored.
    """
    resolved = resolve(requests, replies, as_of)
    if as_of is not None:
        replies = replies.filter(F.col("replied_at") <= utc_timestamp(as_of))
    keys = ["submitted_at", "replied_at", "result", "run_id"]
    equal_rows = replies.groupBy("request_id", *keys).agg(F.count("*").alias("copies"))
    outcome = resolved.select(
        "request_id",
        F.col("status").alias("request_status"),
        *(F.col(c) for c in ("first_echoed_at", "first_replied_at", "first_result", "first_run_id")),
    )
    rows = equal_rows.join(outcome, "request_id", "left")
    won = F.col("request_status") == F.lit(COMPLETED)
    for key, first in zip(keys, ("first_echoed_at", "first_replied_at", "first_result", "first_run_id")):
        won = won & F.col(key).eqNullSafe(F.col(first))
    left = F.col("copies") - F.coalesce(won, F.lit(False)).cast("int")
    unmatched = rows.withColumn("copy", F.explode(F.when(left > 0, F.sequence(F.lit(1), left)))).select(
        "request_id",
        "submitted_at",
        "replied_at",
        "result",
        unmatched_reason("request_status").alias("reason"),
        micros_between("replied_at", "submitted_at").alias("latency_us"),
    )
    return resolved, unmatched


def unmatched_replies(requests: DataFrame, replies: DataFrame, as_of=None) -> DataFrame:
    """Every reply row that found no waiting request (by ``as_of``, if given), with its reason and latency."""
    return resolve_with_unmatched(requests, replies, as_of)[1]


def with_deadline(requests: DataFrame) -> DataFrame:
    """Distinct requests with their deadline (null when rejected or without timeout)."""
    return distinct_requests(
        requests.select("request_id", "submitted_at", "timeout_ms", "rejected")
    ).withColumn("deadline", deadline())


def with_latency(replies: DataFrame) -> DataFrame:
    """Every reply row with delivery time minus its echoed submit time, in microseconds."""
    return replies.select(
        "request_id",
        "submitted_at",
        "replied_at",
        micros_between("replied_at", "submitted_at").alias("latency_us"),
    )


def late_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Reply rows that arrived at or after their admitted request's deadline, and by how much."""
    req = requests_by_id(
        requests.filter(~F.col("rejected") & (F.col("timeout_ms") != 0)).select(
            "request_id", "submitted_at", "timeout_ms"
        )
    ).select("request_id", "timeout_ms", add_millis("submitted_at", "timeout_ms").alias("deadline"))
    return (
        replies.select("request_id", "replied_at")
        .join(req, "request_id")
        .filter(F.col("replied_at") >= F.col("deadline"))
        .select(
            "request_id",
            "timeout_ms",
            "deadline",
            "replied_at",
            micros_between("replied_at", "deadline").alias("lateness_us"),
        )
    )


def pending_as_of(requests: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """Requests still unresolved at ``as_of``, their age and whether they are still queued."""
    cut = utc_timestamp(as_of)
    return (
        resolve(requests, replies, as_of, keep=("dequeued_at",))
        .filter(F.col("status") == F.lit(PENDING))
        .select(
            "request_id",
            "node",
            "submitted_at",
            micros_between(cut, "submitted_at").alias("age_us"),
            (F.col("dequeued_at").isNull() | (F.col("dequeued_at") > cut)).alias("queued"),
        )
    )


REDRIVE_COLUMNS = ["request_id", "caller_id", "model_id", "foo", "extra", "submitted_at", "timeout_ms"]


def unanswered_requests(requests: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """Admitted requests worth resubmitting at ``as_of``.

    Submitted by then, no reply delivered by then, and either no timeout or a
    deadline still ahead. A subset of the requests pending at ``as_of``.
    """
    cut = utc_timestamp(as_of)
    req = requests_by_id(
        requests.filter(~F.col("rejected") & (F.col("submitted_at") <= cut)).select(*REDRIVE_COLUMNS)
    ).filter((F.col("timeout_ms") == 0) | (add_millis("submitted_at", "timeout_ms") > cut))
    answered = replies.filter(F.col("replied_at") <= cut).select("request_id")
    return req.join(answered, "request_id", "left_anti")


def missing_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies for admitted requests that never got one, scored by the length of ``foo``.

    Timed-out requests are included, since the scorer still scores them.
    """
    req = requests_by_id(
        requests.filter(~F.col("rejected")).select("request_id", "submitted_at", "foo")
    )
    return req.join(replies.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        "submitted_at",
        length_or_zero("foo").cast("double").alias("result"),
    )
