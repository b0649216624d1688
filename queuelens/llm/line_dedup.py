"""Drop lines that many documents share, such as menus, footers and cookie notices.

Every long line becomes a hash. The hashes are range-partitioned and sorted by document and
position, so that one pass over a sorted run meets a line's first document, which keeps it,
and then all others, which lose it. What comes back is not text but, for each document that
loses lines, a keep bitmap compressed to its runs of kept lines.

A line that a large part of all documents hold would put its whole run into one task. Lines
are therefore counted by hash range first; a crowded range is sliced by document, each slice
is streamed by itself, and only the slices' first documents and counts are brought together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.tables import thinned, written

SPACES = " \t\n\x0b\x0c\r"
# Bits of a hash that name its range when lines are counted.
RANGE_BITS = 16
# A range is sliced beyond this many lines and this many times the mean of all ranges.
CROWDED_LINES = 2_000
CROWDED_TIMES = 4

LINES = "array<struct<first:int,lines:int>>"


def line_key(line: str) -> Column:
    """The line without white space around it and with A to Z as lower case."""
    bare = F.btrim(F.col(line), F.lit(SPACES))
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(texts: DataFrame, least_chars: int) -> DataFrame:
    """One row for each line of ``least_chars`` or more; ``texts`` has ``id`` and ``text``.

    ``key`` and ``check`` are two hashes of the line, ``version`` is one of the whole text:
    rows that repeat an id with another text are told apart by it.
    """
    # Everything about the whole text is worked out before there is a row for each line.
    parts = texts.select("id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("parts"))
    lines = parts.withColumn("n_lines", F.size("parts")).select("id", "version", "n_lines", F.posexplode("parts").alias("line", "words"))
    # No line has more characters than bytes.
    keyed = lines.where(F.octet_length("words") >= least_chars).withColumn("words", line_key("words"))
    return keyed.where(F.length("words") >= least_chars).select(
        "id", "version", "n_lines", "line", F.xxhash64("words").alias("key"), F.xxhash64(F.lit("check"), "words").alias("check")
    )


def with_slices(lines: DataFrame) -> DataFrame:
    """Append ``slices``, how many parts the line's hash range is cut into, and ``slice``, the document's part."""
    place = F.shiftright("key", 64 - RANGE_BITS)
    counts = lines.groupBy(place.alias("range")).agg(F.count("*").alias("n"))
    mean = F.sum("n").over(Window.partitionBy()) / (1 << RANGE_BITS)
    crowded = counts.withColumn("slices", F.ceil(F.col("n") / F.greatest(F.lit(CROWDED_LINES), mean * CROWDED_TIMES)))
    # At most one row for each range.
    crowded = F.broadcast(crowded.where("slices > 1").select("range", "slices"))
    return (
        lines.withColumn("range", place)
        .join(crowded, "range", "left")
        .drop("range")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("slice", F.when(F.col("slices") > 1, F.pmod(F.xxhash64("id"), "slices")).otherwise(0))
    )


def repeated_lines(lines: DataFrame, least_docs: int) -> DataFrame:
    """Lines to drop: those found in ``least_docs`` documents, except in the one with the largest id."""
    run = Window.partitionBy("key", "check", "slice")
    stream = run.orderBy(F.col("id").desc_nulls_last(), "version", "line")
    seen = F.row_number().over(stream) > 1
    streamed = (
        with_slices(lines)
        .repartitionByRange("key", "slice")
        .withColumn("first", F.first("id").over(stream))
        .withColumn("opens", (~(seen & F.lag("id").over(stream).eqNullSafe(F.col("id")))).cast("int"))
        .withColumn("docs", F.sum("opens").over(run))
    )
    loses = ~F.col("id").eqNullSafe(F.col("first"))
    found = written(streamed.where((F.col("slices") > 1) | ((F.col("docs") >= least_docs) & loses)), "line-runs")
    sliced = found.where("slices > 1")
    # One row for each slice of a line: their number is bounded, whatever the line's frequency.
    whole = Window.partitionBy("key", "check")
    totals = (
        sliced.groupBy("key", "check", "slice")
        .agg(F.max("first").alias("first"), F.max("docs").alias("docs"))
        .select("key", "check", "slice", F.max("first").over(whole).alias("first"), F.sum("docs").over(whole).alias("docs"))
        .where(F.col("docs") >= least_docs)
    )
    rejoined = sliced.drop("first", "docs").join(totals, ["key", "check", "slice"]).where(loses)
    columns = ["id", "version", "n_lines", "line"]
    return found.where("slices = 1").select(columns).union(rejoined.select(columns))


def keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Runs of kept lines between sorted positions of dropped ones."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(n_lines))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("lines")))
    return F.filter(runs, lambda run: run["lines"] > 0)


def line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5
) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``id``, ``version``, ``n_lines``, ``keep``.

    Lines are compared without white space around them and with A to Z as lower case. Those
    of at least ``least_chars`` characters that ``least_docs`` documents hold are kept only in
    the document with the largest id, there as often as they stand. ``keep`` lists runs of
    kept lines by first line and length. ``version`` is the hash of the text.

    Null texts have no long line. Rows that repeat an id count as one document, and a null
    id as one that comes before all others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    lines = written(hashed_lines(texts, least_chars), "lines")
    lost = repeated_lines(lines, least_docs).groupBy("id", "version", "n_lines").agg(F.sort_array(F.collect_set("line")).alias("lost"))
    return written(lost.select("id", "version", "n_lines", keep_runs(F.col("lost"), F.col("n_lines")).alias("keep")), "line-bitmaps")


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5
) -> DataFrame:
    """All documents with repeated lines taken out of their text.

    Appends ``n_lines`` (before), ``n_dropped`` and ``keep`` (runs of kept lines; null if all
    are kept), replacing columns of these names. See :func:`line_bitmaps` for what is dropped.
    A null text becomes an empty one, which has one line.
    """
    bitmaps = line_bitmaps(docs, id_col, text_col, least_chars, least_docs)
    text = F.coalesce(text_col, F.lit(""))
    marked = docs.drop("n_lines", "n_dropped", "keep").withColumn(text_col, text).withColumn("__version", F.xxhash64(text_col))
    keep = bitmaps.select(F.col("id").alias("__id"), F.col("version").alias("__of"), F.col("keep").alias("__keep"))
    same = (F.col("__version") == F.col("__of")) & F.col(id_col).eqNullSafe(F.col("__id"))
    # Only texts that may lose a line are shuffled.
    hit = thinned(marked, bitmaps.select(F.col("version").alias("__version")), "__version").join(keep, same, "left").drop("__id", "__of")
    miss = thinned(marked, bitmaps.select(F.col("version").alias("__version")), "__version", hit=False)
    rows = hit.unionByName(miss.withColumn("__keep", F.lit(None).cast(LINES)))
    parts = F.split(text_col, "\n")
    kept = F.flatten(F.transform("__keep", lambda run: F.slice(parts, run["first"] + 1, run["lines"])))
    n_kept = F.aggregate("__keep", F.lit(0), lambda n, run: n + run["lines"])
    return (
        rows.withColumn("n_lines", F.size(parts).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.col("n_lines") - n_kept, F.lit(0)).cast("long"))
        .withColumn(text_col, F.when(F.col("__keep").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .withColumnRenamed("__keep", "keep")
        .drop("__version")
    )
