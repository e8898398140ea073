"""Turns raw documents into the shards of a training corpus.

Every stage reads the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedledger.llm import decontaminate, mixing, quality_rules, sharding, shingle_join
from seedledger.llm.queries import MIX_WEIGHTS
from seedledger.llm.storage import stored
from seedledger.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return shingle_join.keep_one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their shares."""
    return mixing.mix(docs, MIX_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return sharding.shard_documents(docs)


STAGES = [("quality", quality), ("near_copies", near_copies), ("benchmark_passages", benchmark_passages),
          ("mix", mix), ("shard", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
