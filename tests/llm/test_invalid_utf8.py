"""Every operator takes texts with bytes that are not UTF-8."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seedledger.llm import (decontaminate, line_dedup, minhash, mixing, quality_rules, secret_scan, sharding, shingle_join,
                            toxicity, url_rules, warc)
from seedledger.llm.storage import new_folder

from .small import DOCS, prose


@pytest.fixture(scope="module")
def docs(spark):
    """Sixty words of prose with the byte FF in the middle of one, twice, and a clean text."""
    rows = [(i, prose(min(i, 2), 60), "en", "a", "x") for i in (1, 2, 3)]
    broken = F.concat(F.col("text").cast("binary"), F.unhex(F.lit("FF")), F.lit(" a line that is long enough\nend").cast("binary"))
    return spark.createDataFrame(rows, DOCS).withColumn("text", F.when(F.col("doc_id") > 1, broken.cast("string")).otherwise(F.col("text")))


def test_text_operators(spark, docs):
    assert {r.doc_id: r.component_id for r in shingle_join.link_documents(docs).collect()} == {1: 1, 2: 2, 3: 2}
    assert {r.doc_id: r.component_id for r in minhash.near_copies(docs).collect()} == {1: 1, 2: 2, 3: 2}
    assert all("�" in r.clean.kept for r in line_dedup.dedup_lines(docs).where("row.doc_id > 1").collect())
    assert docs.select(secret_scan.secrets(F.col("text")).alias("s")).where("size(s) > 0").count() == 0
    assert quality_rules.apply_rules(docs).count() == decontaminate.find_overlaps(docs, docs.select(
        F.col("doc_id").alias("item_id"), "text")).count() == sharding.assign_shards(docs).count() == 3
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    assert docs.select(toxicity.toxicity(F.col("text"), toxicity.fit(docs, labels)).alias("t")).where("t.score >= 0").count() == 3
    assert mixing.mix(docs, (5.0, 2.0, 1.0)).count() > 0


def test_page_operators(spark, docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.concat(F.lit("http://example.com/"), "text").alias("url"),
                        F.col("text").alias("html"))
    files = warc.write_archives(pages, new_folder(spark, "warc"))
    assert warc.read_archives(files, with_data=False).where("is_last").count() == 3
    labelled = pages.select("url", F.lit(True).alias("blocked"))
    assert url_rules.judge_urls(pages.select("page_id", "url"), [("allow", "com", "/")], labelled).count() == 3


def test_pipeline_stages(spark, docs, tmp_path):
    docs.select(F.col("doc_id").alias("item_id"), F.lit("other words").alias("text")).write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() > 0
