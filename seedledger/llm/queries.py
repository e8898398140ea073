"""Corpus reports: each applies one operator to a landed table and returns one row per
document or page.

Every function takes the session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedledger.llm import (decontaminate, line_dedup, minhash, mixing, quality_rules, secret_scan, sharding,
                            shingle_join, toxicity, url_rules, warc, whitening)
from seedledger.llm.storage import new_folder
from seedledger.sources.tables import read_table

MIX_WEIGHTS = (5.0, 2.0, 1.0)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Toxicity labels of one id class in four are kept out of training.
HELD_OUT_CLASS = 2
TOXIC_FROM = 0.3


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def mix_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's target."""
    plan = mixing.plan_mix(_documents(spark, base_dir).select("doc_id", "source", "text"), MIX_WEIGHTS)
    rows = plan.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("n"))))
    copies = mixing.copies_of_row(F.col("place"))
    return rows.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
                       "source", copies.alias("copies"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to (four-word shingles, 85 per cent)."""
    return shingle_join.link_documents(_documents(spark, base_dir), shingle_join.Similarity(4, 85))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document and its text bytes."""
    return (sharding.assign_shards(_documents(spark, base_dir).select("doc_id", "text"))
            .select("row.doc_id", "n_bytes", "shard"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the WARC files written from all pages say about each page when read back."""
    files = warc.write_archives(read_table(spark, base_dir, "pages"), new_folder(spark, "warc"))
    return (warc.read_archives(files, with_data=False).where("is_last")
            .select("page_id", F.col("n_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                    "record_type", "refers_to"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because others hold them, and a digest of the rest."""
    cleaned = line_dedup.dedup_lines(_documents(spark, base_dir).select("doc_id", "text"))
    return cleaned.select("row.doc_id", "clean.n_lines", "clean.n_dropped",
                          F.sha2("clean.kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures and verdict of the quality rules for each document."""
    return quality_rules.apply_rules(_documents(spark, base_dir).select("doc_id", "text", "lang", "source")).select(
        "row.doc_id", "m.*", "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items each document holds passages of."""
    found = decontaminate.find_overlaps(_documents(spark, base_dir).select("doc_id", "text"),
                                        read_table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("row.doc_id", "found.n_words", decontaminate.n_hit(F.col("found")).alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        decontaminate.contaminated(F.col("found")).alias("contaminated"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the listed rule that says so.

    Pages whose id is labelled as poor or toxic teach which other URLs to block.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    labels = read_table(spark, base_dir, "labels")
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return url_rules.judge_urls(pages, URL_RULES, labelled).select("row.page_id", "host", "path", "rule", "verdict")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT_CLASS, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labels that are not held out."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~_held_out(F.col("doc_id")))
    found = docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.fit(docs, labels)).alias("found"))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "found.score",
                        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.passages")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = _documents(spark, base_dir).select("doc_id", secret_scan.secrets(F.col("text")).alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    counts = [secret_scan.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    found = whitening.whiten(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("row.vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"),
                        "whitened", "explained", "identity_error")


def minhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of each document, found by MinHash (four-word shingles, 80 per cent)."""
    return minhash.near_copies(_documents(spark, base_dir), shingle_join.Similarity(4, 80))
