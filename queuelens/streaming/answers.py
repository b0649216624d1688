"""Live answers: what callers get, as soon as the logs can show it, and corrected if late rows change it.

Both logs are read as streams, and their rows are kept in buckets of ids
(:mod:`queuelens.streaming.buckets`). Timers on log time wake a bucket when there is something to
say: when a row of it has been passed by both logs, and when a deadline has been over for a grace
period in which on-time replies still reach the log. The answers of an id follow from its rows
alone, so they do not depend on how rows fall into micro-batches.

An id's rows go some time after it has been silent for ``keep_seconds``. A million replies to one
id leave only those that were its first reply at some time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import MICROS_PER_SECOND
from queuelens.operators.resolution import COMPLETED, REJECTED, TIMED_OUT
from queuelens.streaming.buckets import DEFAULT_BUCKETS, BucketProcessor, id_numbers, in_buckets, starts

# On-time replies can take this long from delivery to the log.
GRACE_SECONDS = 60
KEEP_SECONDS = 24 * 3_600
# Rows this far behind the newest one of their log are still taken in order.
DEFAULT_DELAY = "1 minute"

# A bucket with more tables than this has them joined into one.
MOST_TABLES = 16

ROWS = pa.schema(
    [
        ("request_id", pa.string()),
        ("is_reply", pa.bool_()),
        ("seen_us", pa.int64()),
        ("due_us", pa.int64()),
        ("submitted_us", pa.int64()),
        ("timeout_ms", pa.int32()),
        ("rejected", pa.bool_()),
        ("replied_us", pa.int64()),
        ("null_result", pa.bool_()),
        ("result", pa.float64()),
    ]
)
ANSWERS = pa.schema(
    [
        ("request_id", pa.string()),
        ("revision", pa.int32()),
        ("known_us", pa.int64()),
        ("status", pa.string()),
        ("null_result", pa.bool_()),
        ("result", pa.float64()),
        ("resolved_us", pa.int64()),
    ]
)


@dataclass
class Call:
    """What the logs have shown of one request so far. Times are microseconds since the epoch."""

    request: tuple | None = None
    firsts: list[tuple] = field(default_factory=list)
    answer: tuple | None = None
    revision: int = 0
    upto: int = 0

    def see_request(self, seen: int, submitted: int, timeout_ms: int, rejected: bool) -> None:
        if self.request is None or seen < self.request[0]:
            self.request = (seen, submitted, timeout_ms, rejected)

    def see_reply(self, seen: int, replied: int, result: float | None) -> None:
        """Keep the reply if it is the first of all that were logged by then."""
        order = (replied, result is None, result or 0.0)
        known = [(first, (first[1], first[2], first[3] or 0.0)) for first in self.firsts]
        if any(first[0] <= seen and other <= order for first, other in known):
            return
        later = [first for first, other in known if first[0] < seen or other < order]
        self.firsts = sorted([*later, (seen, replied, result is None, result)], key=lambda first: first[0])

    def deadline(self) -> int | None:
        _, submitted, timeout_ms, rejected = self.request
        return None if rejected or not timeout_ms else submitted + timeout_ms * 1_000

    def answer_at(self, time: int, grace: int) -> tuple | None:
        """Status, result and time of resolution that the rows logged by ``time`` show."""
        if self.request is None or self.request[0] > time:
            return None
        _, submitted, _, rejected = self.request
        if rejected:
            return REJECTED, None, submitted
        deadline = self.deadline()
        first = next((first for first in reversed(self.firsts) if first[0] <= time), None)
        if first is not None and (deadline is None or first[1] < deadline):
            return COMPLETED, first[3], first[1]
        if deadline is not None and time >= deadline + grace:
            return TIMED_OUT, None, max(deadline, submitted)
        return None

    def moments(self, grace: int) -> list[int]:
        """Times at which the answer can change."""
        times = {first[0] for first in self.firsts}
        if self.request is not None:
            times.add(self.request[0])
            due = self.deadline()
            if due is not None and not any(first[1] < due and first[0] <= due + grace for first in self.firsts):
                times.add(due + grace)
        return sorted(time for time in times if time > self.upto)

    def changes(self, upto: int, grace: int) -> Iterator[tuple]:
        """Answers that became known by ``upto`` and were not given yet: revision, time and answer."""
        for time in self.moments(grace):
            if time > upto:
                break
            answer = self.answer_at(time, grace)
            if answer is not None and answer != self.answer:
                self.answer, self.revision = answer, self.revision + 1
                yield self.revision, time, *answer
        self.upto = max(self.upto, upto)


class AnswerCalls(BucketProcessor):
    """Gives the answers of a bucket's ids that became known since the last look."""

    schema = ROWS

    def __init__(self, grace_seconds: int, keep_seconds: int) -> None:
        self.grace = grace_seconds * MICROS_PER_SECOND
        self.keep = keep_seconds * MICROS_PER_SECOND

    def first_moment(self, table: pa.Table) -> int:
        return int(table["seen_us"].to_numpy().min())

    def shrink(self, table: pa.Table) -> pa.Table:
        """Without copies of requests, and only with replies that were the first of their id when they were logged."""
        ids, seen, is_reply = id_numbers(table), table["seen_us"].to_numpy(), table["is_reply"].to_numpy()
        ranked = [table[name].to_numpy() for name in ("result", "null_result", "replied_us")]
        order = np.lexsort(ranked)
        rank = np.empty(len(order), dtype="int64")
        rank[order] = np.cumsum(starts(*(key[order] for key in ranked)))
        order = np.lexsort((rank, seen, is_reply, ids))
        ids, is_reply = ids[order], is_reply[order]
        least = pd.Series(rank[order]).groupby(ids * 2 + is_reply).cummin().to_numpy()
        new_id = starts(ids, is_reply)
        return table.take(order[new_id | (is_reply & starts(least))])

    def look(self, tables: list[pa.Table], upto: int, passed: int) -> tuple[pd.DataFrame, pa.Table | None, int | None]:
        table = pa.concat_tables(tables)
        ids, seen, due = id_numbers(table), table["seen_us"].to_numpy(), table["due_us"].to_numpy() + self.grace
        moved = np.zeros(ids.max() + 1, dtype=bool)
        for times in (seen, due):
            moved[ids[(times > upto) & (times <= passed)]] = True
        rows = np.flatnonzero(moved[ids])
        rows = rows[np.argsort(ids[rows], kind="stable")]
        found = pd.DataFrame(self.answers(table.take(rows), ids[rows], upto, passed), columns=ANSWERS.names)

        later = np.concatenate([times[times > passed] for times in (seen, due)])
        silent = np.ones(len(moved), dtype=bool)
        silent[ids[(seen + self.keep > passed) | (due > passed)]] = False
        kept = None
        if silent.all():
            return found, table.slice(0, 0), None
        if len(tables) > MOST_TABLES:
            kept = self.shrink(table.filter(pa.array(~silent[ids])))
        return found, kept, int(later.min() if len(later) else seen.max() + self.keep)

    def answers(self, table: pa.Table, ids: np.ndarray, upto: int, passed: int) -> Iterator[tuple]:
        columns = [table[name].to_pylist() for name in ROWS.names if name != "due_us"]
        last, call = None, Call()
        for number, row in zip([*ids.tolist(), None], [*zip(*columns), None]):
            if number != last:
                for revision, time, status, result, resolved in call.changes(passed, self.grace) if last is not None else ():
                    if time > upto:
                        yield request_id, revision, time, status, result is None, result or 0.0, resolved
                last, call = number, Call()
            if row is None:
                return
            request_id, is_reply, seen, submitted, timeout_ms, rejected, replied, null_result, result = row
            if is_reply:
                call.see_reply(seen, replied, None if null_result else result)
            else:
                call.see_request(seen, submitted, timeout_ms, rejected)


def live_answers(
    requests: DataFrame,
    replies: DataFrame,
    delay: str = DEFAULT_DELAY,
    grace_seconds: int = GRACE_SECONDS,
    keep_seconds: int = KEEP_SECONDS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Every answer of two log streams with the log time from which it was known (append mode).

    A request's ``revision`` counts its answers. The last one is its row among the outcomes of
    the whole logs; a request without one is still pending. ``completed`` and ``rejected`` are
    known as soon as they are logged, ``timed_out`` once the deadline is ``grace_seconds`` ago.

    The state needs Spark's RocksDB state store (see ``write_stream``). ``buckets`` is the number of
    parts in which ids are held (see :mod:`queuelens.streaming.buckets`). Rows more than
    ``delay`` behind the newest of their log are dropped and counted in the query's progress.
    """
    submitted, no_number = F.unix_micros("submitted_at"), F.lit(0).cast("bigint")
    has_deadline = ~F.col("rejected") & (F.col("timeout_ms") != 0)
    request_rows = requests.withWatermark("logged_at", delay).select(
        "request_id",
        "logged_at",
        F.lit(False).alias("is_reply"),
        F.unix_micros("logged_at").alias("seen_us"),
        F.when(has_deadline, submitted + F.col("timeout_ms").cast("bigint") * 1_000).otherwise(no_number).alias("due_us"),
        submitted.alias("submitted_us"),
        "timeout_ms",
        "rejected",
        no_number.alias("replied_us"),
        F.lit(True).alias("null_result"),
        F.lit(0.0).alias("result"),
    )
    reply_rows = replies.withWatermark("logged_at", delay).select(
        "request_id",
        "logged_at",
        F.lit(True).alias("is_reply"),
        F.unix_micros("logged_at").alias("seen_us"),
        no_number.alias("due_us"),
        no_number.alias("submitted_us"),
        F.lit(0).alias("timeout_ms"),
        F.lit(False).alias("rejected"),
        F.unix_micros("replied_at").alias("replied_us"),
        F.col("result").isNull().alias("null_result"),
        F.coalesce("result", F.lit(0.0)).alias("result"),
    )
    answers = in_buckets(request_rows.unionByName(reply_rows), buckets, AnswerCalls(grace_seconds, keep_seconds), ANSWERS)
    return answers.select(
        "request_id",
        "revision",
        F.timestamp_micros("known_us").alias("known_at"),
        "status",
        F.when(~F.col("null_result"), F.col("result")).alias("result"),
        F.timestamp_micros("resolved_us").alias("resolved_at"),
    )
