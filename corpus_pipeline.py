"""The corpus pipeline: raw documents in, sharded training documents out.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, data_dir)`` that
returns the documents it keeps, with the columns they came with; the last adds ``shard``.
Columns beyond the known ones pass through unchanged, whatever their names. Rows with a null
``doc_id`` cannot be named in a result: stages 2 and 3 let them pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.decontamination import find_leaks
from queuelens.llm.near_duplicates import near_duplicates
from queuelens.llm.quality_rules import fit_rules, judge_quality, with_signals
from queuelens.llm.queries import SHARDS
from queuelens.llm.sharding import shard_documents
from queuelens.llm.source_mix import (
    measure_documents,
    mix_sources,
    mix_thresholds,
    repeat_documents,
    rotating_weights,
)
from queuelens.llm.tables import read_corpus, thinned, written


# Training documents that share this much of their five-word shingles count as one.
SIMILARITY = 0.8


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``ids``; only texts that may be in it are shuffled."""
    maybe = thinned(docs, ids, "doc_id").join(ids, "doc_id", "left_anti").select(docs.columns)
    return thinned(docs, ids, "doc_id", hit=False).unionByName(maybe)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    measured = with_signals(docs.select("text", F.struct("*").alias("row")))
    return judge_quality(measured, fit_rules(measured)).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each repeated id."""
    groups = near_duplicates(docs, similarity=SIMILARITY)
    found = groups.groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
    marked = written(found.where("doc_id is not null and (not kept or copies > 1)"), "marked")
    again = marked.where("kept").select("doc_id")
    repeated = thinned(docs, again, "doc_id").join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(docs, marked.select("doc_id")).unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    return without(docs, written(leaks.select("doc_id").distinct(), "leaks"))


def mix_sources_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each one whole."""
    measured = measure_documents(docs.select("doc_id", "source", "text", F.struct("*").alias("row")))
    sizes = written(measured.select("source", "size", "place"), "measured")
    return repeat_documents(mix_sources(measured, mix_thresholds(sizes, rotating_weights(sizes)))).select("row.*")


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the shard that holds them."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources_to_weights),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
