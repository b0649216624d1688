"""Corpus tables: readers with declared schemas, and intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.sizing import scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, survives lost executors, and tells Spark the table's size
    in bytes, from which it decides by itself whether a later join may broadcast it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# 64-bit words of the bitmap that thins a table before a join: at most 2 to the 18th rows.
BITMAP_WORDS = 1 << 18


def thinned(df: DataFrame, ids: DataFrame, id_col: str, hit: bool = True) -> DataFrame:
    """Rows of ``df`` whose id may be in ``ids`` (``hit``), or is surely not in it.

    A broadcast bitmap of fixed size, over a hash of the ids, keeps the texts of rows that
    cannot match out of the shuffle of an exact join that follows. With very many ids the
    bitmap fills up and thins less, but never loses a match. A null id is surely not in it.
    """
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(64 * BITMAP_WORDS))
    marks = ids.where(F.col(id_col).isNotNull()).select(
        F.shiftright(place, 6).alias("__word"), place.bitwiseAND(63).cast("int").alias("bit")
    )
    bits = marks.groupBy("__word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("__bits"))
    spot = F.when(F.col(id_col).isNotNull(), F.shiftright(place, 6))
    joined = df.withColumn("__word", spot).join(F.broadcast(bits), "__word", "left")
    found = F.coalesce(F.getbit("__bits", place.bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return joined.where(found if hit else ~found).select(df.columns)
