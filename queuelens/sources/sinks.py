"""Sinks that deliver rows to folders exactly once.

Batch writes replace their target; stream writes go through Spark's file sink,
whose commit log in the target folder plus the query checkpoint make a restart
append nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch then saves what it changed, not all files of the store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows takes a lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
}

# Name of the metric in which jobs count late rows that they drop themselves.
LATE_ROWS = "late_rows"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a batch DataFrame as Parquet; the default replaces earlier output."""
    df.write.mode(mode).parquet(path)


def write_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    output_mode: str = "append",
    state_partitions: int | None = None,
    keyed_timers: bool = True,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start a stream that appends Parquet files to ``path``.

    ``trigger`` is a processing-time interval such as ``"10 seconds"``;
    ``available_now`` instead reads everything present and stops.
    ``state_partitions`` sets the number of shuffle and state partitions, and
    ``keyed_timers`` chooses the RocksDB state store, which jobs with timers per
    key need, such as the resolution of requests. ``state_on_disk`` chooses it as well,
    for state that outgrows the executors' memory. Without both, state is in memory. These hold for a query starting without a checkpoint (Spark
    fixes them at the first start and keeps them in the checkpoint); the session's
    settings are left unchanged.
    """
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if keyed_timers or state_on_disk:
        settings |= ROCKSDB
    if settings:
        conf = df.sparkSession.conf
        before = {key: conf.get(key, None) for key in settings}
        for key, value in settings.items():
            conf.set(key, value)
        try:
            return write_stream(df, path, checkpoint, query_name, trigger, available_now, output_mode, keyed_timers=False)
        finally:
            for key, value in before.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)
    writer = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def write_replies(
    replies: DataFrame,
    path: str,
    checkpoint: str | None = None,
    query_name: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery | None:
    """Deliver reply rows to ``path`` in Parquet, copies included.

    A batch DataFrame is appended as one job; a streaming one needs a
    ``checkpoint`` and returns the running query.
    """
    if replies.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming write needs a checkpoint folder")
        return write_stream(replies, path, checkpoint, query_name, trigger, available_now, keyed_timers=False)
    replies.write.mode("append").parquet(path)
    return None


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as later than the watermark (recent progress)."""
    dropped = 0
    for progress in query.recentProgress:
        if LATE_ROWS in progress["observedMetrics"]:
            dropped += progress["observedMetrics"][LATE_ROWS][LATE_ROWS] or 0
        for op in progress["stateOperators"]:
            dropped += int(op.get("numRowsDroppedByWatermark") or 0)
    return dropped
