"""Audits of the reply log: re-delivered copies, epochs and re-scoring across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.sources.schemas import REPLIES

REPLY_COLUMNS = [f.name for f in REPLIES.fields]


def dedupe_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct reply row, all columns compared (nulls equal nulls)."""
    return replies.select(*REPLY_COLUMNS).distinct()


def epoch_delivery_summary(replies: DataFrame) -> DataFrame:
    """Per run and delivery epoch: rows, distinct requests, partitions and time span."""
    return replies.groupBy("run_id", "epoch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("partition_id").alias("partitions"),
        F.min("replied_at").alias("first_replied_at"),
        F.max("replied_at").alias("last_replied_at"),
    )


def replayed_replies_by_run(replies: DataFrame) -> DataFrame:
    """Per run: reply rows, distinct rows, copies, and requests it scored after another run had.

    A request counts as re-scored by a run when another run replied to it
    before this run's latest reply to it.
    """
    rows = replies.select(*REPLY_COLUMNS)
    distinct_rows = (
        rows.groupBy(*REPLY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("reply_rows"))
    )
    per_run = rows.groupBy("request_id", "run_id").agg(
        F.min("replied_at").alias("first_at"), F.max("replied_at").alias("last_at")
    )
    # The earliest reply of any other run: the first in order, or the second for the first run itself.
    in_order = Window.partitionBy("request_id").orderBy("first_at", "run_id")
    before = F.min("first_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    elsewhere = F.coalesce(before, F.lead("first_at").over(in_order))
    rescored = (
        per_run.withColumn("elsewhere", elsewhere)
        .groupBy("run_id")
        .agg(F.count_if(F.col("last_at") > F.col("elsewhere")).alias("rescored"))
    )
    return distinct_rows.join(rescored, "run_id").select(
        "run_id",
        F.col("reply_rows").cast("long").alias("reply_rows"),
        "distinct_rows",
        (F.col("reply_rows") - F.col("distinct_rows")).cast("long").alias("copy_rows"),
        "rescored",
    )
