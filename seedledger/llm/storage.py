"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seedledger.session import checkpoint_dir, work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that nothing uses yet."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """The table written once and read back.

    Its readers survive lost executors, and Spark knows its true size when it
    chooses between a broadcast and a shuffle.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cuts the lineage with a checkpoint in the session's folder."""
    checkpoint_dir(df.sparkSession)  # a local session without a folder gets one
    return df.checkpoint()
