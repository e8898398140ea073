"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _least_neighbour(links: DataFrame, emit: str) -> DataFrame:
    """Joins each link ``(u, v)`` with ``m``, the least of ``u`` and its neighbours.

    The minimum is combined before the shuffle, and the join can split hot nodes.
    """
    least = links.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
    return (links.join(least, F.col("u") == F.col("of")).withColumn("m", F.least("u", "low"))
            .select(F.expr(emit).alias("out")).select(F.inline("out")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node), for every linked node but the least.

    ``links`` has ``a`` and ``b``.  Alternates large-star and small-star steps: links
    are turned towards the least neighbour until they form one star a component.
    Each step is checkpointed.
    """
    checkpoint_dir(links.sparkSession)  # a local session without a folder gets one
    state = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both, "if(v > u, array(struct(v as u, m as v)), array())").where("u != v").distinct()
        small = _least_neighbour(large, "array(struct(v as u, m as v), struct(u, m as v))").where("u != v").distinct()
        state = small.checkpoint()
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
