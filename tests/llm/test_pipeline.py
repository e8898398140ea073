"""The corpus pipeline end to end, and each stage on odd rows."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from .small import no_documents, odd_documents, prose


def test_every_stage_takes_effect(spark, root):
    base = os.path.join(root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = corpus_pipeline.run(spark, base)
    assert out.columns == [*docs.columns, "shard"]
    ids = out.groupBy("doc_id").count()
    assert 0 < ids.count() < docs.count()
    assert ids.agg(F.max("count")).first()[0] <= 3


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path, name, stage):
    benchmark = spark.createDataFrame([(1, None), (None, prose(9, 20)), (3, "")], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd_documents(spark)
    out = stage(spark, docs, str(tmp_path))
    assert out.columns == docs.columns + (["shard"] if name == "shard" else [])
    assert out.select(docs.columns).exceptAll(docs.withColumn("n", F.explode(F.array_repeat(F.lit(1), 3)))
                                              .select(docs.columns)).count() == 0
    assert stage(spark, no_documents(spark), str(tmp_path)).count() == 0
