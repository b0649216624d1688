"""Sums by task ahead of a stateful step, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from queuelens.streaming import sums


def test_few_rows_are_left_and_none_is_lost(spark, monkeypatch):
    rows = spark.range(0, 50_000, 1, 3).select(
        F.when(F.col("id") % 5 > 0, (F.col("id") % 5).cast("string")).alias("node"),
        F.lit(1).cast("bigint").alias("n"),
        F.timestamp_seconds("id").alias("at"),
    )
    whole = rows.groupBy("node").agg(F.sum("n").alias("n"), F.max("at").alias("at"))
    # With 4 held rows, adding up does not help, and all goes on in parts.
    for held, most in ((20_000, 15), (4, 50_000)):
        monkeypatch.setattr(sums, "HELD_ROWS", held)
        found = sums.summed_by_task(rows, ["node"], ["n"], ["at"])
        assert found.count() <= most
        again = found.groupBy("node").agg(F.sum("n").alias("n"), F.max("at").alias("at"))
        assert sorted(again.collect(), key=str) == sorted(whole.collect(), key=str)
