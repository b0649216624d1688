"""Small request and reply logs built row by row for tests, with explicit times."""

from __future__ import annotations

import datetime as dt

from queuelens.sources.schemas import REPLIES, REQUESTS

# Made-up base time for test rows.
BASE = dt.datetime(2026, 5, 4, 9, 0, 0, tzinfo=dt.timezone.utc)


def at(ms: float) -> dt.datetime:
    """BASE plus ``ms`` milliseconds."""
    return BASE + dt.timedelta(milliseconds=ms)


def request(
    rid: str,
    sub_ms: float = 0,
    timeout_ms: int = 0,
    rejected: bool = False,
    foo: str | None = "SomeString",
    node: str = "n1",
    caller: int = 1,
    model: int = 101,
    extra: str | None = None,
    retry_of: str | None = None,
    deq_ms: float | None = 0.5,
    log_ms: float | None = None,
):
    sub = at(sub_ms)
    return (
        rid,
        caller,
        model,
        node,
        foo,
        extra,
        retry_of,
        sub,
        timeout_ms,
        rejected,
        None if rejected or deq_ms is None else at(sub_ms + deq_ms),
        at(log_ms if log_ms is not None else sub_ms + 1),
    )


def reply(rid: str, sub_ms: float, rep_ms: float, result: float | None = 10.0, run: int = 1, epoch: int = 1):
    return (rid, run, epoch, 0, result, at(sub_ms), at(rep_ms), at(rep_ms + 1))


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUESTS)


def replies_df(spark, rows):
    return spark.createDataFrame(rows, REPLIES)
