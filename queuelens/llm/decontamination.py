"""Find training documents that contain benchmark items, also where some words were replaced.

Spaced seeds: a mask selects four words out of a window and ignores the rest. Training and
benchmark windows that agree on the selected words meet in a join on one hash. Around each
hit the two texts are then compared word by word at the same offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.tables import written

# Words that count (1) and are ignored (0). Wherever the replaced words are, a stretch of which
# ``OVERLAP_SHARE`` agrees holds at least one of these in full.
MASKS = ("1111", "11011", "1100011")
# Words of the shortest item that is searched for.
LEAST_WORDS = 8
# Words compared around a hit, and the share of them that must agree.
OVERLAP_WORDS = 16
OVERLAP_SHARE = 0.75
# Bytes of benchmark windows and texts broadcast at a time; a larger benchmark is joined in blocks.
BROADCAST_BYTES = 64 << 20
WINDOW_BYTES = 64


def words_of(text: str) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(rows: DataFrame) -> DataFrame:
    """One row for each mask and word position of ``words``: appends ``at`` and ``seed``."""
    shortest = min(map(len, MASKS))
    last = F.size("words") - shortest
    placed = rows.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    seeds = []
    for number, mask in enumerate(MASKS):
        picked = [F.get("words", F.col("at") + i) for i, c in enumerate(mask) if c == "1"]
        # A window that runs over the end of the text has no hash and meets nothing.
        seeds.append(F.when(F.col("at") + len(mask) <= F.size("words"), F.xxhash64(F.lit(number), *picked)))
    return placed.withColumn("seed", F.explode(F.array(*seeds))).where("seed is not null")


def _around(at: Column) -> Column:
    """Where the words that a hit at ``at`` can be compared with begin."""
    return F.greatest(F.lit(0), at - OVERLAP_WORDS)


def _agreeing_words() -> Column:
    """Most words that agree in a stretch around the hit, both texts read at the same offset."""
    width = F.least(F.lit(OVERLAP_WORDS), F.size("item_words"))
    shift = F.col("at") - F.col("item_at") - _around(F.col("at"))
    same = F.transform(
        F.sequence(F.lit(0), F.size("item_words") - 1),
        lambda i: F.coalesce(
            (F.get("item_words", i) == F.when(i + shift >= 0, F.get("near", i + shift))).cast("int"), F.lit(0)
        ),
    )
    first = F.greatest(F.lit(0), F.col("item_at") + min(map(len, MASKS)) - width)
    last = F.least(F.col("item_at"), F.size("item_words") - width)
    return F.array_max(
        F.transform(
            F.sequence(first, F.greatest(first, last)),
            lambda s: F.aggregate(F.slice(same, s + 1, width), F.lit(0), lambda a, b: a + b),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that overlap a benchmark item, one row for each such pair.

    Returns ``id_col``, ``item_col``, ``first_word`` (where the item begins in the document,
    counted in words, negative if its start is missing), ``n_agreeing`` and ``n_compared``
    (words of the best stretch). A stretch has 16 words, or all of a shorter item, and
    three quarters of them must agree.

    Items under eight words say nothing about where a text comes from and are never found.
    Null and empty texts on either side match nothing. Repeated rows count once.
    """
    items = written(
        benchmark.select(F.col(item_col).alias("item"), words_of(item_text_col).alias("words"))
        .where(F.size("words") >= LEAST_WORDS)
        .distinct(),
        "items",
    )
    n_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-n_words * len(MASKS) * WINDOW_BYTES // BROADCAST_BYTES) or 1
    texts = docs.select(F.col(id_col).alias("doc"), words_of(text_col).alias("words"))
    # Spark holds all hits of a text at once, so each takes only the words around it along.
    near = F.slice("words", _around(F.col("at")) + 1, F.lit(2 * OVERLAP_WORDS)).alias("near")
    windows = _windows(texts).select("doc", "at", "seed", near)
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        part = part.select(F.xxhash64("item", "words").alias("text_key"), "item", "words")
        seeds = _windows(part).select("seed", "text_key", F.col("at").alias("item_at"))
        whole = part.select("text_key", "item", F.col("words").alias("item_words"))
        hits = windows.join(F.broadcast(seeds), "seed").join(F.broadcast(whole), "text_key")
        found.append(
            hits.withColumn("n_agreeing", _agreeing_words())
            .withColumn("n_compared", F.least(F.lit(OVERLAP_WORDS), F.size("item_words")))
            .where(F.col("n_agreeing") >= OVERLAP_SHARE * F.col("n_compared"))
            .select("doc", "item", (F.col("at") - F.col("item_at")).alias("first_word"), "n_agreeing", "n_compared")
        )
    best = F.max(F.struct("n_agreeing", -F.col("first_word"), "first_word", "n_compared")).alias("best")
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc", "item")
        .agg(best)
        .select(
            F.col("doc").alias(id_col),
            F.col("item").alias(item_col),
            "best.first_word",
            "best.n_agreeing",
            "best.n_compared",
        )
    )
