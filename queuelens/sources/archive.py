"""An archive of logs, filed by the hour in which things happened.

Each log has a folder with one subfolder per day and UTC hour, so readers of single hours skip
the rest. Filing only ever adds files: rows that the archive already holds are left out, which
makes a repeated or interrupted run harmless, and late rows join their hour without touching others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import HOUR_US

HOUR = ["event_day", "event_hour"]
LIST_SCHEMA = "table_name string, hour timestamp, rows long, copies long, ids long"


def _hour_folder(event_time: str) -> dict[str, Column]:
    """Day and hour of ``event_time`` in UTC, whatever the session's time zone."""
    hours = F.floor(F.unix_micros(event_time) / HOUR_US)
    return {"event_day": F.date_from_unix_date(F.floor(hours / 24).cast("int")), "event_hour": F.pmod(hours, F.lit(24)).cast("int")}


def read_archive(like: DataFrame, folder: str) -> DataFrame:
    """The rows archived in ``folder``, with the columns of ``like`` and their day and hour."""
    spark = like.sparkSession
    schema = like.limit(0).withColumns({"event_day": F.current_date(), "event_hour": F.lit(0)}).schema
    return spark.read.schema(schema).parquet(folder)


def file_by_hour(rows: DataFrame, event_time: str, folder: str) -> DataFrame:
    """Add the rows that ``folder`` lacks to their hours; return what each hour of ``rows`` then holds.

    Rows equal in all columns are copies, nulls being equal; one of them is kept. Returns ``hour``,
    ``rows``, ``copies`` (rows given beyond those archived) and ``ids`` (distinct ``request_id``).
    """
    columns = rows.columns
    given = rows.withColumns(_hour_folder(event_time))
    # Creates the folder on the first run and adds nothing.
    given.limit(0).write.mode("append").partitionBy(*HOUR).parquet(folder)
    counts = given.groupBy(*HOUR).agg(F.count("*").alias("given"))
    # One row for each hour of traffic.
    days = [r.event_day for r in counts.select("event_day").distinct().collect()]
    held = read_archive(rows, folder).where(F.col("event_day").isin(days))
    new = (
        given.withColumn("held", F.lit(False))
        .unionByName(held.withColumn("held", F.lit(True)))
        .groupBy(*columns, *HOUR)
        .agg(F.max("held").alias("held"))
        .where("not held")
        .drop("held")
    )
    # Whole files per hour, several for a busy one.
    new.hint("rebalance", *HOUR).write.mode("append").partitionBy(*HOUR).parquet(folder)
    per_id = read_archive(rows, folder).where(F.col("event_day").isin(days)).groupBy(*HOUR, "request_id").agg(F.count("*").alias("n"))
    filed = per_id.groupBy(*HOUR).agg(F.sum("n").alias("rows"), F.count("*").alias("ids"))
    start = (F.unix_date("event_day").cast("long") * 24 + F.col("event_hour")) * HOUR_US
    return counts.join(filed, HOUR).select(
        F.timestamp_micros(start).alias("hour"),
        "rows",
        F.greatest(F.col("given") - F.col("rows"), F.lit(0)).alias("copies"),
        "ids",
    )


def archive_logs(logs: dict[str, tuple[DataFrame, str]], folder: str) -> DataFrame:
    """File each named log, given with its column of event times, and list what each hour holds.

    The list is kept in ``folder/hours`` by adding to it: counts of an hour only grow, so the
    largest ones are current. Give each log as it stands, or only its new rows; ``copies`` is the
    most that one run has shown.
    """
    for name, (rows, event_time) in logs.items():
        listed = file_by_hour(rows, event_time, f"{folder}/{name}").select(
            F.lit(name).alias("table_name"), "hour", "rows", "copies", "ids"
        )
        listed.coalesce(1).write.mode("append").parquet(f"{folder}/hours")
    lists = next(iter(logs.values()))[0].sparkSession.read.schema(LIST_SCHEMA).parquet(f"{folder}/hours")
    return lists.groupBy("table_name", "hour").agg(*(F.max(c).alias(c) for c in ("rows", "copies", "ids")))
