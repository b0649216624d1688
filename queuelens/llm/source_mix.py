"""Mix the sources of a corpus to target weights by hash thresholds.

Every source gets a number of words from its weight. Which documents supply them is decided
by a hash of the document: sizes are summed by source and hash bucket, the bucket in which
a source's budget runs out is found from the running sum, and only that bucket is split
further. A document is then taken if its hash lies below its source's threshold. Nothing is
sorted, and the same documents are taken in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10
LEVELS = 3


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Append ``size`` (words of the text, 0 if null) and ``place`` (a hash of id and text, 30 bits)."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col, text_col), 64 - BUCKET_BITS * LEVELS)
    return docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "place", place
    )


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source: columns of ``sizes`` plus ``target``.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``. Together the
    targets make ``share`` of all words, split by weight. A source gives at most ``most``
    times its words; what it cannot give goes to the others by weight. The sources that
    reach their limit come first when ordered by limit over weight, so one running sum
    finds them all.
    """
    limit = most * F.col("source_size")
    before = Window.orderBy("ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("ratio", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    each = F.col("left") / F.col("weights_left")
    return (
        sizes.withColumn("ratio", limit / F.col("weight"))
        .withColumn("left", left)
        .withColumn("weights_left", F.sum("weight").over(after))
        .withColumn("full", each >= F.col("ratio"))
        .withColumn("rate", F.max(F.when(~F.col("full"), F.struct(-F.col("ratio"), each.alias("each")))).over(everywhere)["each"])
        .withColumn("target", F.when(F.col("full"), limit).otherwise(F.col("rate") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def mix_thresholds(measured: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its size, its target, and which hashes to take how often.

    ``measured`` has ``source``, ``size`` and ``place``; ``weights`` has ``source`` and
    ``weight``. In the result, ``whole`` is how often every document is taken, ``cut`` the
    hash below which documents are taken once more, and ``part`` the share of its words
    that a document exactly at the cut gives.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    plan = (
        source_targets(sizes, share, most)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("cut", F.lit(0).cast("long"))
        .withColumn("part", F.lit(0.0))
    )
    for level in range(1, LEVELS + 1):
        plan = written(plan, "mix").withColumnRenamed("source", "name")
        rows, shift = measured, BUCKET_BITS * (LEVELS - level)
        if level > 1:
            here = F.col("source").eqNullSafe(F.col("name")) & (
                F.shiftright("place", shift + BUCKET_BITS) == F.col("cut")
            )
            rows = measured.join(plan.select("name", "cut"), here)
        buckets = rows.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        found = (
            buckets.withColumn("upto", upto)
            .join(plan.select("name", "rest"), F.col("source").eqNullSafe(F.col("name")))
            .where("upto > rest")
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "upto", "words")).alias("at"))
        )
        rest = F.col("rest") - (F.col("at.upto") - F.col("at.words"))
        plan = plan.join(found, F.col("source").eqNullSafe(F.col("name")) & F.col("at").isNotNull(), "left").select(
            F.col("name").alias("source"),
            "source_size",
            "weight",
            "target",
            "whole",
            F.coalesce(rest, F.lit(0.0)).alias("rest"),
            F.coalesce("at.bucket", F.lit(0)).cast("long").alias("cut"),
            F.coalesce(rest / F.col("at.words"), F.lit(0.0)).alias("part"),
        )
    return written(plan, "mix")


def taken_words() -> Column:
    """Words that the mix takes from a document joined with its source's thresholds."""
    once_more = (
        F.when(F.col("place") < F.col("cut"), F.col("size"))
        .when(F.col("place") == F.col("cut"), F.floor(F.col("size") * F.col("part")))
        .otherwise(0)
    )
    return (F.col("size") * F.col("whole") + once_more).cast("long")


def mix_sources(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Append ``source_size``, ``target`` and ``taken`` (words to take, repeats counted) to measured documents.

    Documents of a source without a weight are left out. Sources are matched with null as a
    source of its own.
    """
    plan = thresholds.withColumnRenamed("source", "name").drop("weight", "rest")
    return (
        measured.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("taken", taken_words())
        .drop("name", "whole", "cut", "part")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Turn ``taken`` into rows: each document as often as it is taken, rounded to whole times."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.withColumn("turn", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).drop("turn")


def rotating_weights(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights for a corpus without a mixing table: sources in code point order, null last, take turns."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().withColumn("weight", F.element_at(table, turn % len(weights) + 1))
