"""Named corpus jobs: functions of ``(spark, data_dir)`` that apply one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.sizing import scratch_path
from queuelens.llm.decontamination import find_leaks
from queuelens.llm.language_id import fit_languages, with_language
from queuelens.llm.licenses import find_licenses
from queuelens.llm.line_dedup import without_repeated_lines
from queuelens.llm.merkle import merkle_manifest, row_digest
from queuelens.llm.near_duplicates import near_duplicates
from queuelens.llm.personal_data import BASE_KINDS, span_list, with_personal_data
from queuelens.llm.quality_rules import SIGNALS, fit_rules, judge_quality, with_signals
from queuelens.llm.sharding import shard_documents
from queuelens.llm.source_mix import measure_documents, mix_sources, mix_thresholds, rotating_weights
from queuelens.llm.tables import read_corpus, written
from queuelens.llm.url_filter import ALLOW, BLOCK, judge_urls
from queuelens.llm.vector_codes import compress_vectors
from queuelens.llm.warc import read_archives, write_archives

SHARDS = [f"shard-{i:03d}" for i in range(64)]
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that the sources reach their weights at 150% of all words."""
    docs = read_corpus(spark, data_dir, "documents")
    measured = written(measure_documents(docs).select("doc_id", "source", "size", "place"), "measured")
    mixed = mix_sources(measured, mix_thresholds(measured, rotating_weights(measured)))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data: counts by kind, a digest of the fixed formats, and all spans."""
    found = with_personal_data(read_corpus(spark, data_dir, "documents")).select("doc_id", "personal")
    fixed = F.filter("personal", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("personal", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(fixed), 256).alias("base_sha256"), span_list(F.col("personal")).alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how well the words agree."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts, the quality that the rules agree on, and whether to keep it."""
    docs = read_corpus(spark, data_dir, "documents")
    measured = written(with_signals(docs).select("doc_id", "signals"), "signals")
    judged = judge_quality(measured, fit_rules(measured))
    return judged.select("doc_id", *(f"signals.{name}" for name in SIGNALS), "quality", "base_failed", "kept")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the shard that holds it."""
    return shard_documents(read_corpus(spark, data_dir, "documents"), SHARDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records read back from them."""
    files = write_archives(read_corpus(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    records = read_archives(files, payloads=False)
    return records.select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the rule that fits and whether to allow or block it."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the documents outside the held-out quarter."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_languages(docs.where(~held_out))
    return with_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"),
        F.col("language.spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in documents, one row for each document and licence."""
    return find_licenses(read_corpus(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines that it shares with many others: counts, digest of the rest, kept runs."""
    kept = without_repeated_lines(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "keep")


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """Merkle manifest of documents, checked against their texts as they are found now (``found_text``).

    Returns for each document its leaf, the roots of its source and of everything, a digest of
    its proof, the root that the found text leads to, and whether the document is unchanged.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    changed = F.when(~F.col("found_text").eqNullSafe(F.col("text")), row_digest(*fields, "found_text"))
    leaves = docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), row_digest(*fields, "text").alias("digest"), changed.alias("claimed")
    )
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return merkle_manifest(leaves).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's code with its error, the error of all vectors with its label, and the codebooks' digest."""
    codes, codebooks = compress_vectors(read_corpus(spark, data_dir, "embeddings"))
    labels = codes.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("name"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )
