"""Incremental resolution: merge each hour of newly logged rows into a keyed outcomes table.

The table keeps one row per request seen so far: the request's fields and its first reply so
far, from which its outcome follows at any cut-off without looking at other rows. It is split by
the hour in which requests were submitted. A batch rewrites only the hours that its rows belong
to, the latest few in practice, however long the history is.

Replies are filed by the submit time that they echo. One that finds no request there may echo
another time than its request has, or come before it; such replies are kept apart and are matched by
``request_id`` alone whenever the table is read.

Merging takes the ``max`` of equal request fields and the ``min`` of the first-reply order, so
re-applying a batch changes nothing. Each merge writes a new folder and then records it, with the
hours it holds, in the batch log. A restart ignores folders that were not recorded and merges the
hours of log time that are new or have grown since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.columns import HOUR_US, floor_time, utc_timestamp
from queuelens.functions.sizing import scratch_path
from queuelens.operators.resolution import OUTCOME_COLUMNS, outcome_columns, status_columns
from queuelens.sources import read_table

KEY = ["request_id", "submit_hour"]
FIRST = "first struct<replied_at: timestamp, null_result: boolean, result: double>"
REQUEST = "req struct<submitted_at: timestamp, node: string, timeout_ms: int, rejected: boolean>"
STATE_SCHEMA = f"request_id string, submit_hour long, {REQUEST}, {FIRST}"
BATCH_SCHEMA = "hour_us long, version long, rows long, folder string, submit_hours array<long>"


@dataclass(frozen=True)
class Batch:
    """A merged batch: its hour of log time and number of rows, and where it wrote which submit hours."""

    hour_us: int
    version: int
    rows: int
    folder: str
    submit_hours: list[int]


def _first_order() -> Column:
    """Order of replies: earliest ``replied_at``, then lower result, null result last."""
    return F.struct("replied_at", F.col("result").isNull().alias("null_result"), "result")


def _submit_hour() -> Column:
    """Whole hours from 1970 to ``submitted_at``."""
    return F.floor(F.unix_micros("submitted_at") / HOUR_US).alias("submit_hour")


def _batch_groups(requests: DataFrame, replies: DataFrame) -> DataFrame:
    req = requests.groupBy("request_id", _submit_hour()).agg(
        F.max(F.struct("submitted_at", "node", "timeout_ms", "rejected")).alias("req")
    )
    rep = replies.groupBy("request_id", _submit_hour()).agg(F.min(_first_order()).alias("first"))
    return req.join(rep, KEY, "full")


def merge_batch(state: DataFrame | None, requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Fold one batch of request and reply rows into the state of the submit hours they belong to."""
    new = _batch_groups(requests, replies)
    if state is None:
        return new
    return state.unionByName(new).groupBy(*KEY).agg(F.max("req").alias("req"), F.min("first").alias("first"))


def outcomes_from_state(state: DataFrame, as_of=None) -> DataFrame:
    """Outcome rows for the ids whose request has arrived, resolved as of ``as_of``."""
    alone = state.where("req is null").groupBy("request_id").agg(F.min("first").alias("alone"))
    first = F.least("first", "alone")
    rows = (
        state.where("req is not null")
        .join(alone, "request_id", "left")
        .select(
            "request_id",
            "req.*",
            first["replied_at"].alias("first_replied_at"),
            first["result"].alias("first_result"),
        )
    )
    if as_of is not None:
        cut = utc_timestamp(as_of)
        seen = F.col("first_replied_at") <= cut
        rows = rows.filter(F.col("submitted_at") <= cut).withColumns(
            {c: F.when(seen, F.col(c)) for c in ("first_replied_at", "first_result")}
        )
    return rows.withColumns(status_columns(as_of)).withColumns(outcome_columns()).select(*OUTCOME_COLUMNS)


def _hours(requests: DataFrame, replies: DataFrame) -> list[tuple[int, int]]:
    """Hour starts (epoch micros) of ``logged_at`` in either log, in order, each with its number of rows."""
    hours = (
        requests.select(floor_time("logged_at", HOUR_US).alias("h"))
        .unionByName(replies.select(floor_time("logged_at", HOUR_US).alias("h")))
        .groupBy(F.unix_micros("h").alias("h"))
        .agg(F.count("*").alias("rows"))
        .orderBy("h")
    )
    return [(r["h"], r["rows"]) for r in hours.collect()]


def _logged_between(df: DataFrame, lo_us: int, hi_us: int) -> DataFrame:
    """Rows whose ``logged_at`` lies in ``[lo_us, hi_us)`` epoch microseconds."""
    return df.filter((F.col("logged_at") >= F.timestamp_micros(F.lit(lo_us))) & (F.col("logged_at") < F.timestamp_micros(F.lit(hi_us))))


def merged_batches(spark: SparkSession, job_dir: str) -> list[Batch]:
    """The batches merged under ``job_dir``, in the order of their merges."""
    # Creates the log on the first run and adds nothing.
    spark.createDataFrame([], BATCH_SCHEMA).write.mode("append").json(f"{job_dir}/batches")
    log = spark.read.schema(BATCH_SCHEMA).json(f"{job_dir}/batches")
    return sorted((Batch(**r.asDict()) for r in log.collect()), key=lambda b: b.version)


def _read_state(spark: SparkSession, job_dir: str, batches: list[Batch], submit_hours=None) -> DataFrame | None:
    """The newest rows of the given submit hours (default: all) after ``batches``; None if there are none."""
    newest = {hour: batch.folder for batch in batches for hour in batch.submit_hours}
    parts: dict[str, list[int]] = {}
    for hour in newest if submit_hours is None else newest.keys() & set(submit_hours):
        parts.setdefault(newest[hour], []).append(hour)
    state = None
    for folder, hours in parts.items():
        paths = [f"{job_dir}/state/{folder}/submit_hour={hour}" for hour in hours]
        rows = spark.read.schema(STATE_SCHEMA).option("basePath", f"{job_dir}/state/{folder}").parquet(*paths)
        state = rows if state is None else state.unionByName(rows)
    return state


def read_outcomes(spark: SparkSession, job_dir: str, as_of=None, version: int | None = None) -> DataFrame:
    """The outcomes table under ``job_dir``, resolved as of ``as_of`` (default: no cut-off).

    ``version`` reads it as it was after that many merges. Raises ``ValueError`` before the first one.
    """
    batches = [b for b in merged_batches(spark, job_dir) if version is None or b.version <= version]
    state = _read_state(spark, job_dir, batches)
    if state is None:
        raise ValueError("no rows were merged")
    return outcomes_from_state(state, as_of)


def upsert_outcomes_by_hour(spark: SparkSession, data_dir: str, job_dir: str, final: bool = True) -> DataFrame:
    """Merge the logs hour by hour of ``logged_at`` into the outcomes table under ``job_dir``.

    Returns the table after the last merge. With ``final`` it is resolved with no cut-off, which
    equals resolving the full logs; otherwise as of the end of the latest hour merged.
    """
    requests = read_table(spark, data_dir, "requests")
    replies = read_table(spark, data_dir, "replies")
    done = merged_batches(spark, job_dir)
    for hour, rows in _hours(requests, replies):
        # An hour that has grown since is merged again; rows merged before change nothing.
        if {b.hour_us: b.rows for b in done}.get(hour) == rows:
            continue
        logged = [_logged_between(log, hour, hour + HOUR_US) for log in (requests, replies)]
        touched = logged[0].select(_submit_hour()).union(logged[1].select(_submit_hour())).distinct()
        hours = [r.submit_hour for r in touched.collect()]
        batch = Batch(hour, done[-1].version + 1 if done else 1, rows, uuid.uuid4().hex, hours)
        merged = merge_batch(_read_state(spark, job_dir, done, hours), *logged)
        merged.write.partitionBy("submit_hour").parquet(f"{job_dir}/state/{batch.folder}")
        record = spark.createDataFrame([tuple(vars(batch).values())], BATCH_SCHEMA)
        record.write.mode("append").json(f"{job_dir}/batches")
        done.append(batch)
    latest = max((b.hour_us for b in done), default=0)
    return read_outcomes(spark, job_dir, None if final else hour_end(latest))


def hour_end(hour_us: int) -> dt.datetime:
    """End of the hour that starts at epoch microsecond ``hour_us``."""
    return dt.datetime.fromtimestamp((hour_us + HOUR_US) / 1e6, tz=dt.timezone.utc)


def upsert_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly merge over the whole logs in a new job folder and return the final table."""
    return upsert_outcomes_by_hour(spark, data_dir, scratch_path(spark, "upsert-outcomes"))


__all__ = ["merge_batch", "outcomes_from_state", "read_outcomes", "upsert_outcomes_by_hour", "upsert_request_outcomes"]
