"""Source shares, rounding and shards."""

import pytest
from pyspark.sql import functions as F

from seedledger.llm import mixing, sharding

from .small import no_documents, odd_documents, prose


def corpus(spark):
    rows = [(i, prose(i, 5 + i % 50), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(1500)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_share_the_budget_under_the_limit(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 900, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)],
                                    "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.share_budget(sources).collect()}
    # a is full at 300; b and c share the other 1700 by 2 to 1.
    assert got == pytest.approx({"a": 300, "b": 1700 * 2 / 3, "c": 1700 / 3, "d": 0})


def test_taken_words_meet_targets_and_reruns_agree(spark):
    docs = corpus(spark)
    plan = mixing.plan_mix(docs, (5, 2, 1))
    per_source = plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                            F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 54 for r in per_source)  # one document
    assert plan.where("copies > 3 * n or copies < 0").count() == 0
    again = mixing.plan_mix(docs.repartition(5), (5, 2, 1))
    assert plan.exceptAll(again).count() == 0
    mixed = mixing.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_a_long_document_does_not_keep_a_source_from_its_target(spark):
    # One document holds half of its source's words.
    rows = [(i, "w " * (4000 if i == 0 else 1 + i % 9), "a") for i in range(800)] + [(i, "w " * 50, "b") for i in range(800, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, (1, 2))
    per_source = plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                            F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= max(50, 0.02 * r.target) for r in per_source)
    assert plan.where("copies > 3 * n or copies < 0").count() == 0


def test_rounding_is_fair(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 2 = 0, 'w', 'w w w') as text", "if(id < 3000, 'a', 'b') source")
    plan = mixing.plan_mix(docs, (1, 1), seed=5).where("source = 'a'")
    share = {r["size"]: r["c"] for r in plan.groupBy("size").agg(F.avg("copies").alias("c")).collect()}
    assert share[1] == pytest.approx(4000 / 6000, abs=0.05) and share[3] == pytest.approx(4000 / 6000, abs=0.05)


def test_mix_of_odd_rows(spark):
    plan = mixing.plan_mix(odd_documents(spark), (5, 2, 1))
    assert plan.agg(F.sum("n")).first()[0] == odd_documents(spark).count()
    assert mixing.mix(odd_documents(spark), (5, 2, 1)).columns == odd_documents(spark).columns
    assert mixing.mix(no_documents(spark), (5, 2, 1)).count() == 0


def test_shards_fit_and_only_large_ones_split(spark):
    docs = corpus(spark)
    limit = 4000
    got = sharding.shard_documents(docs, limit)
    sizes = {r.shard: r.b for r in got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("b")).collect()}
    assert got.count() == docs.count() and max(sizes.values()) <= limit
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    for name in sizes:  # the bucket that a shard was split from was too large
        assert sum(b for other, b in sizes.items() if other.startswith(name[:-1])) > limit


def test_one_repeated_key_is_split_by_position(spark):
    docs = spark.range(0, 3000, 1, 4).selectExpr("if(id < 2000, 7, id) as doc_id", "repeat('x', 100) as text")
    sizes = sharding.shard_documents(docs, 9000).groupBy("shard").count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) <= 90


def test_shards_of_odd_rows(spark, tmp_path):
    got = sharding.shard_documents(odd_documents(spark), 1000)
    assert got.count() == 9 and got.where("shard is null").count() == 0
    assert sharding.shard_documents(no_documents(spark)).count() == 0
    assert sharding.shard_documents(got, 1 << 30).where("shard = ''").count() == 9
    sharding.write_shards(got, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 9
